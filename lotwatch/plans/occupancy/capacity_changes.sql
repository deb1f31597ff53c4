WITH compared AS (
    SELECT *, lag(avail_date) OVER by_date AS previous_date,
           lag(capacity) OVER by_date AS previous_capacity
    FROM lot_days WHERE capacity IS NOT NULL
    WINDOW by_date AS (PARTITION BY lot_id ORDER BY avail_date)
)
SELECT *,
       coalesce(booked > 0 AND booked >= 0.9 * capacity AND booked < 0.9 * previous_capacity, false)
           AS full_by_cut
FROM compared WHERE capacity <> previous_capacity
