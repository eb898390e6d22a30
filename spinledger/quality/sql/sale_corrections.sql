WITH texts AS (
    SELECT
        idvenda, raw_id, timestampextraction,
        COLUMNS(* EXCLUDE (idvenda, raw_id, timestampextraction, payload))::VARCHAR
    FROM landed_sales
    WHERE idvenda IS NOT NULL
),
corrected AS (
    SELECT column_name, (max(timestampextraction)::DATE - min(timestampextraction)::DATE)::INTEGER AS days_later
    FROM texts
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (idvenda, raw_id, timestampextraction))))
    GROUP BY idvenda, column_name
    HAVING first(cell ORDER BY timestampextraction, raw_id)
        IS DISTINCT FROM last(cell ORDER BY timestampextraction, raw_id)
)
SELECT column_name, count(*) AS sales, avg(days_later) AS mean_days_later, max(days_later) AS max_days_later
FROM corrected
GROUP BY column_name
