WITH RECURSIVE marks AS (
    SELECT documentoempresa AS cnpj, max(data) + INTERVAL 3 HOUR AS mark
    FROM silver_sales
    WHERE cnpj IS NOT NULL
    GROUP BY 1
),
ranges (cnpj, run_mode, mark, opens, closes) AS (
    SELECT cnpj, 'foundation', mark, TIMESTAMP '2024-04-01', TIMESTAMP '2025-12-31 23:59:59' FROM marks
    UNION ALL
    SELECT cnpj, 'incremental', mark, coalesce(mark - INTERVAL 5 SECOND, TIMESTAMP '2024-04-01'), TIMESTAMP '2026-05-01'
    FROM marks
),
steps AS (
    SELECT *, 0 AS window_no FROM ranges WHERE opens <= closes
    UNION ALL
    SELECT cnpj, run_mode, mark, opens + INTERVAL '89 days 1 second', closes, window_no + 1
    FROM steps
    WHERE opens + INTERVAL '89 days 1 second' <= closes
)
SELECT
    cnpj, run_mode, window_no,
    opens AS window_start,
    least(opens + INTERVAL 89 DAY, closes)::DATE + TIME '23:59:59.999999' AS window_end,
    mark AS high_water_mark
FROM steps
