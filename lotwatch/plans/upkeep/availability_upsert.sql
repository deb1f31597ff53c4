SELECT * FROM updated_slots
