SELECT listing_id, parent_listing_id, listing_name, status, service_id, last_modified FROM listings
