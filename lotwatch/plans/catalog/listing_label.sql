SELECT lot_id, listing FROM pairs
