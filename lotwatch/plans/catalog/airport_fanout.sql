SELECT lot_id, location_id, near_id, iata, airport FROM pairs JOIN links USING (location_id)
