SELECT near_id, lot_id, base_price, count(*) OVER (PARTITION BY near_id) AS n_lots,
       median(base_price::DOUBLE) OVER (PARTITION BY near_id) AS median_price,
       rank() OVER (PARTITION BY near_id ORDER BY base_price) AS price_rank,
       100 * base_price::DOUBLE / median_price AS price_index
FROM lot_airports JOIN base_prices USING (lot_id) JOIN listings ON listing_id = lot_id
WHERE lower(status) = 'active'
