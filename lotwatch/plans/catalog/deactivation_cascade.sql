WITH RECURSIVE descent AS (
    SELECT listing_id, status, listing_id AS ancestor_id, 0 AS distance,
           last_modified AS deactivated_at
    FROM listings WHERE lower(status) = 'in-active'
    UNION ALL
    SELECT child.listing_id, child.status, ancestor_id, distance + 1, deactivated_at
    FROM descent JOIN listings child ON child.parent_listing_id = descent.listing_id
    WHERE lower(child.status) IS DISTINCT FROM 'in-active'
)
SELECT * EXCLUDE (status) FROM descent WHERE lower(status) = 'active'
