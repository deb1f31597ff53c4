WITH covered AS (
    SELECT lot_id, avail_date, count(*) AS n_schedules
    FROM on_sale JOIN listings ON listing_id = lot_id
    WHERE lower(status) = 'active' GROUP BY ALL
)
SELECT lot_id, avail_date, n_schedules, count(schedule_id) AS n_unusable_rows
FROM covered
LEFT JOIN (rolling_availability JOIN owners USING (schedule_id)) USING (lot_id, avail_date)
GROUP BY lot_id, avail_date, n_schedules
HAVING count(*) FILTER (end_time <> '23:59:00' AND capacity IS NOT NULL AND booked IS NOT NULL) = 0
