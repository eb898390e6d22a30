WITH sources (source, first_day, overlap, ahead, high_water_mark) AS (
    SELECT 'bank1', DATE '2023-12-14', 0, 2, max(day_first(field(payload, '$.data')))::DATE FROM raw_bank1
    UNION ALL
    SELECT 'bank2', DATE '2024-03-27', 60, 90, max(day_first(field(payload, '$.data_de_vencimento')))::DATE
    FROM raw_bank2
),
ranges (source, run_mode, high_water_mark, opens, closes) AS (
    SELECT source, 'foundation', high_water_mark, first_day, DATE '2025-12-31' FROM sources
    UNION ALL
    SELECT
        source, 'incremental', high_water_mark, coalesce(high_water_mark - overlap, first_day),
        DATE '2026-05-01' + ahead
    FROM sources
)
SELECT
    source, run_mode,
    (elapsed // 150)::INTEGER AS window_no,
    min(opens + elapsed::INTEGER) AS window_start,
    max(opens + elapsed::INTEGER) AS window_end,
    high_water_mark
FROM (SELECT *, unnest(generate_series(0, closes - opens)) AS elapsed FROM ranges)
GROUP BY ALL
