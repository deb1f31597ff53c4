SELECT lot_id, lot.parent_listing_id AS location_id,
       if(lower(loc.status) = 'in-active', 'location', 'lot') AS cause,
       count(*) AS n_days, min(avail_date) AS first_date, max(avail_date) AS last_date,
       sum(booked)::BIGINT AS booked_space_days
FROM lot_days JOIN listings lot ON lot.listing_id = lot_id
LEFT JOIN listings loc ON loc.listing_id = lot.parent_listing_id
WHERE avail_date >= '2025-03-10' AND booked > 0
  AND 'in-active' IN (lower(lot.status), lower(loc.status))
GROUP BY ALL
