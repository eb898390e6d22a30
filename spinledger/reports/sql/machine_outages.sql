WITH used AS (
    SELECT cd_lavanderia, cd_maquina, dh_ciclo::DATE AS day, count(*) AS sold
    FROM fact_cycles
    WHERE fl_status AND cd_maquina IS NOT NULL AND dh_ciclo IS NOT NULL
    GROUP BY ALL
),
pauses AS (
    SELECT
        cd_lavanderia, cd_maquina, day AS last_used,
        lead(day) OVER (PARTITION BY cd_lavanderia, cd_maquina ORDER BY day) AS next_used,
        sum(sold) OVER (PARTITION BY cd_lavanderia, cd_maquina) AS machine_sold,
        sum(sold) OVER (PARTITION BY cd_lavanderia) AS store_sold
    FROM used
)
SELECT
    cd_lavanderia, cd_maquina, last_used, next_used, store_cycles,
    store_cycles * machine_sold / (store_sold - store_cycles) AS missed_cycles,
    missed_cycles >= 8 AS likely_broken
FROM (
    SELECT *, (
        SELECT coalesce(sum(sold), 0)::BIGINT
        FROM used
        WHERE used.cd_lavanderia = pauses.cd_lavanderia AND day > last_used AND (day < next_used OR next_used IS NULL)
    ) AS store_cycles
    FROM pauses
)
QUALIFY row_number() OVER (PARTITION BY cd_lavanderia, cd_maquina ORDER BY store_cycles DESC, last_used DESC) = 1
