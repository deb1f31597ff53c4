WITH closures AS (
    SELECT DISTINCT * FROM listing_updates WHERE lower(status) = 'in-active' AND service_id = 45
)
SELECT update_id, 'location' AS cause, closures.listing_id AS location_id, lot.listing_id AS lot_id,
       closures.listing_name AS listing, closures.last_modified AS deactivated_at
FROM closures JOIN listings lot ON lot.parent_listing_id = closures.listing_id
UNION ALL
SELECT update_id, 'lot', loc.listing_id, closures.listing_id,
       loc.listing_name || ' -  ' || closures.listing_name, closures.last_modified
FROM closures JOIN listings loc ON loc.listing_id = closures.parent_listing_id
WHERE lower(loc.status) <> 'in-active'
