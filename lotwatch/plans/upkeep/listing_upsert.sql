SELECT listing_id, parent_listing_id, listing_name, status, service_id, last_modified,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN listing_id IN (SELECT listing_id FROM listings) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM (SELECT * FROM listings UNION ALL BY NAME SELECT * FROM listing_updates)
QUALIFY row_number() OVER (
    PARTITION BY listing_id ORDER BY last_modified DESC NULLS LAST, update_id DESC NULLS FIRST) = 1
