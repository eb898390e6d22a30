SELECT
    cd_lavanderia, cd_maquina, successes, failures,
    failures / nullif(successes + failures, 0) AS failure_rate,
    successes / nullif(sum(successes) OVER (PARTITION BY cd_lavanderia), 0) AS store_share,
    active_days, last_used
FROM (
    SELECT
        cd_lavanderia, cd_maquina,
        tally(fl_status) AS successes,
        tally(NOT fl_status) AS failures,
        count(DISTINCT dh_ciclo::DATE) FILTER (fl_status) AS active_days,
        max(dh_ciclo) FILTER (fl_status) AS last_used
    FROM (SELECT DISTINCT cd_lavanderia, cd_maquina FROM dim_machines)
    LEFT JOIN fact_cycles USING (cd_lavanderia, cd_maquina)
    WHERE cd_lavanderia IS NOT NULL AND cd_maquina IS NOT NULL
    GROUP BY 1, 2
)
