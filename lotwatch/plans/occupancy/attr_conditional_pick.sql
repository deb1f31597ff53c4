SELECT DISTINCT lot_id, avail_date, optimistic, booked, available,
       max_booked::BIGINT - booked AS hidden_bookings
FROM ruled_days WHERE basis = 'snapshot'
