WITH versions AS (
    SELECT listing_id, last_modified, lower(last(status ORDER BY update_id)) AS status
    FROM listing_updates GROUP BY ALL
),
periods AS (
    SELECT listing_id, status, min(last_modified) AS valid_from, count(*) AS n_versions
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY listing_id ORDER BY last_modified)
               - row_number() OVER (PARTITION BY listing_id, status ORDER BY last_modified) AS island
        FROM versions
    )
    GROUP BY listing_id, status, island
)
SELECT listing_id, valid_from,
       lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) AS valid_to,
       status, n_versions
FROM periods
