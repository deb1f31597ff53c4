SELECT if(avail_date < '2025-03-10', 'archive', 'live') AS store, avail_date, count(*) AS n_rows,
       count(DISTINCT schedule_id) AS n_schedules, sum(booked)::BIGINT AS total_booked
FROM rolling_availability GROUP BY ALL
