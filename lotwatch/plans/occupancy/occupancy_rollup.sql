SELECT CASE grouping(week_start, location_id, lot_id)
           WHEN 0 THEN 'lot' WHEN 1 THEN 'location' WHEN 3 THEN 'week' ELSE 'total' END AS grain,
       week_start, location_id, lot_id, count(*) AS n_lot_days,
       sum(capacity)::BIGINT AS capacity, sum(occupied)::BIGINT AS occupied,
       100 * sum(occupied) / sum(capacity) AS utilization
FROM (
    SELECT *, date_trunc('week', avail_date)::DATE AS week_start, parent_listing_id AS location_id
    FROM counted_days JOIN listings ON listing_id = lot_id
    WHERE parent_listing_id IS NOT NULL
)
GROUP BY ROLLUP (week_start, location_id, lot_id) HAVING count(*) > 0
