WITH periods AS (
    SELECT * FROM schedules LEFT JOIN current_prices USING (schedule_id)
    WHERE start_ts < coalesce(end_ts, 'infinity')
)
SELECT listing_id AS lot_id, a.schedule_id AS schedule_a, b.schedule_id AS schedule_b,
       greatest(a.start_ts, b.start_ts) AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end,
       a.current_price AS price_a, b.current_price AS price_b,
       coalesce(price_a <> price_b, false) AS price_conflict
FROM periods a JOIN periods b USING (listing_id)
WHERE a.schedule_id < b.schedule_id AND overlap_start < coalesce(overlap_end, 'infinity')
