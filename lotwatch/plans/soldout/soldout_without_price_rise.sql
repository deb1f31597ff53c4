WITH charged AS (
    SELECT lot_id, avail_date, max(current_price) AS top_price
    FROM rolling_availability JOIN owners USING (schedule_id)
    LEFT JOIN current_prices USING (schedule_id)
    WHERE end_time <> '23:59:00' AND avail_date >= '2025-03-10'
    GROUP BY ALL
)
SELECT lot_id, avail_date, base_price, top_price
FROM soldout_days JOIN charged USING (lot_id, avail_date) JOIN base_prices USING (lot_id)
WHERE top_price IS NULL OR top_price <= base_price
