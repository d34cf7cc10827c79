"""Models trained on cleaned trips, and graph algorithms over zone-to-zone flows."""
