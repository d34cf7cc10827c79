SELECT VendorID AS vendor_id, * EXCLUDE (VendorID) RENAME (
    RatecodeID AS ratecode_id, PULocationID AS pulocation_id, DOLocationID AS dolocation_id, Airport_fee AS airport_fee)
FROM (
    SELECT if(COLUMNS(*)::VARCHAR SIMILAR TO '-?nan' AND typeof(COLUMNS(*)) = 'DOUBLE', NULL, COLUMNS(*)) AS '\0'
    FROM raw_trips
)
