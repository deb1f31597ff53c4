WITH known AS (
    SELECT * FROM availability_updates
    JOIN runs ON received_at <= run_gmt AND avail_date >= run_ts::DATE
    WHERE end_time <> '23:59:00'
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, schedule_id, avail_date, end_time
        ORDER BY changed_at DESC, update_id DESC) = 1
), judged AS (
    SELECT *, if(optimistic, min_booked, max_booked) AS booked
    FROM (
        SELECT run_ts, last_run, lot_id, avail_date, max(capacity) AS capacity,
               min(booked) AS min_booked, max(booked) AS max_booked
        FROM known JOIN owners USING (schedule_id) GROUP BY ALL
    )
    JOIN counting_rules USING (lot_id) JOIN pairs USING (lot_id)
), alerts AS (
    SELECT DISTINCT run_ts, last_run, lot_id, avail_date, capacity, min_booked, max_booked
    FROM judged
    WHERE lower(location_status) = 'active' AND capacity <> 1
      AND 100 * booked::DOUBLE / nullif(greatest(booked, capacity), 0) >= 90
)
SELECT run_ts, lot_id, avail_date, capacity, min_booked, max_booked,
       lag(run_ts) OVER (PARTITION BY lot_id, avail_date ORDER BY run_ts)
           IS DISTINCT FROM last_run AS is_new,
       CASE WHEN avail_date < '2025-03-10' THEN in_the_end IS NOT NULL END AS came_true
FROM alerts LEFT JOIN (
    SELECT DISTINCT lot_id, avail_date, true AS in_the_end FROM soldout_rows WHERE basis = 'readings'
) USING (lot_id, avail_date)
