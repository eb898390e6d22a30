SELECT * EXCLUDE (raw_id, timestampextraction)
FROM landed_settlements
QUALIFY row_number() OVER (PARTITION BY stoneid ORDER BY timestampextraction DESC, raw_id DESC) = 1
