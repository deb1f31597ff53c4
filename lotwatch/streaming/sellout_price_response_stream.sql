WITH sellouts AS (
    SELECT schedule_id, avail_date, min(changed_at) AS soldout_at
    FROM usable_readings WHERE is_full GROUP BY ALL
)
SELECT sellouts.*, last_modified AS responded_at, new_price
FROM sellouts LEFT JOIN edits
  ON edits.schedule_id = sellouts.schedule_id
 AND last_modified > soldout_at AND last_modified <= soldout_at + INTERVAL 12 HOUR
QUALIFY row_number() OVER (
    PARTITION BY sellouts.schedule_id, avail_date ORDER BY last_modified, new_price DESC) = 1
