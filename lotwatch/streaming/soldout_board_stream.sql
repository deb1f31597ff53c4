SELECT DISTINCT lot_id, avail_date, capacity, min_booked, max_booked, changed_at
FROM soldout_rows WHERE basis = 'readings'
