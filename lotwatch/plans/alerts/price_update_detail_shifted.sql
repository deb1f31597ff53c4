SELECT * EXCLUDE (schedule_id, last_modified, near_id)
FROM described_edits
WHERE last_modified > '2025-03-09 10:00:00'
