SELECT lot_id, location_id, listing, listing_ascii, count(DISTINCT near_id) AS n_airports,
       string_agg(DISTINCT iata, ', ' ORDER BY iata) AS iata_codes
FROM pairs LEFT JOIN links USING (location_id)
GROUP BY ALL
