SELECT DISTINCT lot_id, avail_date, optimistic, capacity, booked, available, utilization
FROM ruled_days WHERE basis = 'snapshot'
