WITH committed AS (
    SELECT run_id, committed_at, run_ts FROM readable_runs
    UNION ALL
    SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM run_state),
           TIMESTAMP '2025-03-10 13:01:00', TIMESTAMP '2025-03-10 06:00:00'
    WHERE NOT EXISTS (SELECT 1 FROM readable_runs WHERE run_ts = '2025-03-10 06:00:00')
)
SELECT run_id, coalesce(lag(run_ts) OVER in_order, run_ts) AS from_ts, run_ts AS to_ts,
       lead(run_id) OVER in_order IS NULL AS is_current
FROM committed
WINDOW in_order AS (ORDER BY committed_at, run_id)
