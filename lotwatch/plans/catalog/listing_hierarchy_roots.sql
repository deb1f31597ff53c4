WITH RECURSIVE descent AS (
    SELECT listing_id, if(parent_listing_id IS NULL, 'rooted', 'orphan') AS outcome,
           listing_id AS root_id, 0 AS depth
    FROM listings WHERE listing_id NOT IN (SELECT lot_id FROM pairs)
    UNION ALL
    SELECT child.listing_id, outcome, root_id, depth + 1
    FROM descent JOIN listings child ON child.parent_listing_id = descent.listing_id
)
SELECT listing_id, coalesce(outcome, 'cycle') AS outcome, root_id, depth
FROM listings LEFT JOIN descent USING (listing_id)
