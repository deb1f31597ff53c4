WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.near_id, b.near_id AS other FROM links a JOIN links b USING (location_id)
),
reachable AS (
    SELECT near_id, other FROM neighbours
    UNION
    SELECT reachable.near_id, neighbours.other
    FROM reachable JOIN neighbours ON neighbours.near_id = reachable.other
),
markets AS (
    SELECT near_id, min(other) AS market_id FROM reachable GROUP BY ALL
)
SELECT DISTINCT location_id, market_id,
       count(DISTINCT near_id) OVER (PARTITION BY market_id) AS n_airports,
       count(DISTINCT location_id) OVER (PARTITION BY market_id) AS n_locations
FROM links JOIN markets USING (near_id)
