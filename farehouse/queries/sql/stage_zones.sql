SELECT * FROM zones
