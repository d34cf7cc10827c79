SELECT location_id, borough, zone, service_zone, release_date FROM newest_zones
