"""Follow-up reports on lots that are sold out, overbooked or deactivated with bookings."""
