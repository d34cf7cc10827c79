SELECT * FROM routes WHERE trip_count >= 10
