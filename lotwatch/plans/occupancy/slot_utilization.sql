SELECT schedule_id, avail_date, end_time, capacity, booked,
       coalesce(100 * booked::DOUBLE / nullif(if(capacity < booked, booked, capacity), 0), 0)
           AS utilization
FROM rolling_availability
