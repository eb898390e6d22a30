SELECT
    idlavanderia, day, ds_lavanderia AS store_name, successes, failures, cycles, customers, revenue,
    cents(sum(revenue) OVER (
        PARTITION BY idlavanderia ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
    )) AS revenue_7d
FROM (
    SELECT
        idlavanderia,
        data::DATE AS day,
        tally(status = 'SUCESSO') AS successes,
        tally(status = 'FALHA') AS failures,
        sum(if(status = 'SUCESSO', cycles, 0))::BIGINT AS cycles,
        count(DISTINCT cpf) FILTER (status = 'SUCESSO') AS customers,
        total(if(status = 'SUCESSO', valor, 0)) AS revenue
    FROM current_sales
    WHERE idlavanderia IS NOT NULL AND data IS NOT NULL
    GROUP BY 1, 2
)
LEFT JOIN dim_stores ON cd_lavanderia = idlavanderia
