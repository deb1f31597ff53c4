SELECT listing_id, listing_name,
       regexp_replace(listing_name, '[^\x00-\x7F]', '?', 'g') AS ascii_name,
       coalesce(strlen(listing_name) > length(listing_name), false) AS garbled
FROM listings
