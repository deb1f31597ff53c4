WITH readings AS (
    SELECT * FROM usable_readings
    QUALIFY update_id = max(update_id) OVER (PARTITION BY schedule_id, changed_at)
)
SELECT edits.*, update_id, changed_at, avail_date,
       100 * least(booked, capacity)::DOUBLE / capacity AS utilization
FROM edits ASOF LEFT JOIN readings
  ON readings.schedule_id = edits.schedule_id AND last_modified >= changed_at
