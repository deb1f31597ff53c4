WITH counted AS (
    SELECT lot_id, location_id,
           (SELECT count(*) FROM listing_prices WHERE listing_id = p.lot_id) AS n_base_prices,
           (SELECT count(*) FROM counting_rules WHERE lot_id = p.lot_id) AS n_rule_attrs,
           (SELECT count(*) FROM owners WHERE lot_id = p.lot_id) AS n_schedules,
           (SELECT count(*) FROM links WHERE location_id = p.location_id) AS n_links,
           (SELECT count(*) FROM lot_airports WHERE lot_id = p.lot_id) AS n_airports
    FROM pairs p WHERE lower(lot_status) = 'active' AND lower(location_status) = 'active'
)
SELECT *, 0 IN (n_base_prices, n_rule_attrs, n_schedules, n_links) AS dropped,
       n_base_prices > 1 OR n_rule_attrs > 1 OR n_links > n_airports AS multiplied
FROM counted WHERE dropped OR multiplied
