WITH dated (source, company, landed_at, day) AS (
    SELECT 'pos', documentoempresa, timestampextraction, data FROM landed_sales
    UNION ALL SELECT 'bank1', NULL, timestampextraction, day_first(field(payload, '$.data'))::DATE FROM raw_bank1
    UNION ALL SELECT 'bank2', NULL, timestampextraction, datavencimento FROM landed_settlements
),
marked AS (
    SELECT *, max(day) OVER (
        PARTITION BY source, company ORDER BY landed_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) AS mark
    FROM dated
    WHERE day IS NOT NULL
)
SELECT
    *,
    sum(records) OVER (PARTITION BY source ORDER BY days_behind) / sum(records) OVER (PARTITION BY source)
        AS share_caught
FROM (
    SELECT source, greatest(ceil(epoch(mark - day) / 86400), 0)::INTEGER AS days_behind, count(*) AS records
    FROM marked
    WHERE mark IS NOT NULL
    GROUP BY 1, 2
)
