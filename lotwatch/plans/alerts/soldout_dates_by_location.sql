SELECT location_id, soldout_dates FROM soldout_locations
