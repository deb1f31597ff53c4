SELECT parent_listing_id AS location_id, date_trunc('month', avail_date)::DATE AS month_start,
       count(*) AS n_lot_days, count(*) - count(base_price) AS n_unpriced,
       coalesce(sum(booked * base_price::DECIMAL(24, 2)), 0)::DECIMAL(38, 2) AS booked_value,
       coalesce(sum((capacity - occupied) * base_price::DECIMAL(24, 2)), 0)::DECIMAL(38, 2)
           AS unsold_value
FROM counted_days LEFT JOIN base_prices USING (lot_id) JOIN listings ON listing_id = lot_id
WHERE parent_listing_id IS NOT NULL
GROUP BY ALL
