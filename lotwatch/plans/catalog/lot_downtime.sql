WITH versions AS (
    SELECT * FROM (FROM listing_updates UNION ALL BY NAME FROM listings)
    WHERE last_modified < '2025-03-13 13:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, last_modified ORDER BY update_id DESC NULLS FIRST) = 1
), periods AS (
    SELECT listing_id, parent_listing_id, coalesce(lower(status) = 'in-active', false) AS closed,
           last_modified AS since,
           lead(last_modified, 1, '2025-03-13 13:00:00')
               OVER (PARTITION BY listing_id ORDER BY last_modified) AS till
    FROM versions
), pieces AS (
    SELECT listing_id AS lot_id, parent_listing_id AS location_id, first_day::DATE AS month_start,
           closed, greatest(since, first_day) AS a, least(till, first_day + INTERVAL 1 MONTH) AS b
    FROM (
        SELECT *, unnest(range(date_trunc('month', since)::TIMESTAMP, till, INTERVAL 1 MONTH))
                      AS first_day
        FROM periods WHERE parent_listing_id IS NOT NULL
    )
), measured AS (
    SELECT lot_id, location_id, month_start, pieces.closed, epoch_us(b) - epoch_us(a) AS observed,
           coalesce(sum(epoch_us(least(b, till)) - epoch_us(greatest(a, since)))
                        FILTER (since IS NOT NULL), 0) AS location_down
    FROM pieces LEFT JOIN periods
      ON listing_id = location_id AND periods.closed AND since < b AND a < till
    GROUP BY lot_id, location_id, month_start, pieces.closed, a, b
)
SELECT lot_id, location_id, month_start, sum(observed) / 1e6 AS observed_seconds,
       sum(location_down) / 1e6 AS location_down_seconds,
       sum(if(closed, observed - location_down, 0)) / 1e6 AS lot_down_seconds
FROM measured GROUP BY ALL
