SELECT location_id, lot_id, location_name, lot_name, location_status, lot_status FROM pairs
