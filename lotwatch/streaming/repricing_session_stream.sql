WITH paused AS (
    SELECT *, last_modified > INTERVAL 30 MINUTE
                  + lag(last_modified) OVER (PARTITION BY lot_id ORDER BY last_modified) AS breaks
    FROM schedule_prices JOIN owners USING (schedule_id) WHERE last_modified IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY lot_id ORDER BY last_modified) AS sitting
    FROM paused
)
SELECT lot_id, min(last_modified) AS first_edit, max(last_modified) AS last_edit,
       count(*) AS n_edits, min(listing_price) AS min_price, max(listing_price) AS max_price
FROM numbered GROUP BY lot_id, sitting
