SELECT lot_id, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY lot_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT lot_id, received_at FROM availability_updates JOIN owners USING (schedule_id))
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM availability_updates))
            > silent_from + INTERVAL 24 HOUR
