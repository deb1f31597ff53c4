SELECT run_ts, lot_id, count(*) AS n_updates,
       min(last_modified) AS first_modified, max(last_modified) AS last_modified
FROM schedule_prices JOIN owners USING (schedule_id)
JOIN runs ON last_modified > last_run - INTERVAL 12 HOUR AND last_modified <= run_gmt
GROUP BY ALL
