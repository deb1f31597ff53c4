WITH versions AS (
    SELECT DISTINCT *, coalesce(lower(status) = 'in-active', false) AS closed FROM listing_updates
),
deactivations AS (
    SELECT update_id, listing_id, last_modified AS deactivated_at,
           min(last_modified) FILTER (NOT closed)
               OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS undone_at,
           (SELECT min(run_gmt) FROM runs WHERE run_gmt >= last_modified) AS run_gmt
    FROM versions
    WINDOW in_order AS (PARTITION BY listing_id ORDER BY last_modified, update_id)
    QUALIFY closed AND service_id = 45 AND NOT lag(closed) OVER in_order
)
SELECT *, date_sub('second', deactivated_at, run_gmt) AS delay_seconds,
       CASE WHEN run_gmt IS NULL THEN 'pending'
            WHEN undone_at <= run_gmt THEN 'missed'
            ELSE 'seen' END AS outcome
FROM deactivations
