SELECT lot_id, optimistic FROM counting_rules
