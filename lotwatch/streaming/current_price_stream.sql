SELECT schedule_id, current_price, last_modified FROM current_prices
