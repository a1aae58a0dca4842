"""Jobs that join incidents to their subsequent arrest bookings."""
