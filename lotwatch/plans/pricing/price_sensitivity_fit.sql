WITH fills AS (
    SELECT schedule_id, sum(booked) / sum(capacity) AS fill
    FROM (SELECT DISTINCT * FROM rolling_availability)
    WHERE avail_date < '2025-03-10' AND end_time <> '23:59:00' AND capacity > 1 AND booked >= 0
    GROUP BY ALL
),
points AS (
    SELECT near_id, fill, (100 * current_price)::BIGINT / (100 * base_price)::BIGINT AS ratio
    FROM fills JOIN current_prices USING (schedule_id) JOIN owners USING (schedule_id)
    JOIN base_prices USING (lot_id) JOIN lot_airports USING (lot_id)
    WHERE fill > 0 AND current_price > 0
)
SELECT near_id, count(*) AS n_points, regr_slope(ln(fill), ln(ratio)) AS slope,
       regr_intercept(ln(fill), ln(ratio)) AS intercept
FROM points GROUP BY near_id HAVING n_points >= 5 AND count(DISTINCT ratio) > 1
