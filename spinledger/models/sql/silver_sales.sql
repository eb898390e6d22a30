SELECT * EXCLUDE (raw_id, timestampextraction, payload)
FROM landed_sales
