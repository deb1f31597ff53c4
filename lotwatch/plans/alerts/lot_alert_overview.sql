WITH sold_out AS (
    SELECT lot_id, count(DISTINCT soldout_date) AS n_dates, min(soldout_date) AS first_soldout_date
    FROM soldout_detail_report GROUP BY ALL
),
flags AS (
    SELECT lot_id, location_id,
           lot_id IN (SELECT lot_id FROM deactivation_report) AS deactivated,
           lot_id IN (SELECT lot_id FROM price_summary_report) AS repriced,
           coalesce(n_dates, 0) AS n_soldout_dates, first_soldout_date
    FROM pairs LEFT JOIN sold_out USING (lot_id)
)
SELECT *, deactivated::INT + repriced::INT + (n_soldout_dates > 0)::INT AS n_alerts
FROM flags WHERE n_alerts > 0
