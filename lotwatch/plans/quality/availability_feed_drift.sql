WITH readings AS (
    SELECT schedule_id, avail_date, end_time, changed_at, capacity, booked, available
    FROM availability_updates
    WHERE changed_at <= '2025-03-10 13:00:00' AND avail_date IS NOT NULL AND end_time <> '23:59:00'
    QUALIFY row_number() OVER (
        PARTITION BY schedule_id, avail_date, end_time ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT readings.*, if(count(slot.schedule_id) = 0, 'missing', 'differs') AS drift
FROM readings LEFT JOIN rolling_availability slot USING (schedule_id, avail_date, end_time)
GROUP BY ALL
HAVING count(slot.schedule_id) FILTER (
    (slot.capacity, slot.booked, slot.available)
        IS NOT DISTINCT FROM (readings.capacity, readings.booked, readings.available)) = 0
