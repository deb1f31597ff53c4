SELECT near_id, iata, isodow(local)::INT AS weekday, hour(local)::INT AS local_hour,
       count(*) AS n_updates, count(DISTINCT lot_id) AS n_lots
FROM (
    SELECT DISTINCT *, last_modified AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles' AS local
    FROM schedule_prices WHERE last_modified IS NOT NULL
)
JOIN owners USING (schedule_id) JOIN lot_airports USING (lot_id)
GROUP BY ALL
