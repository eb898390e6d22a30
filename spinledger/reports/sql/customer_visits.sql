WITH marked AS (
    SELECT *, data > lag(data) OVER (PARTITION BY cpf, idlavanderia ORDER BY data) + INTERVAL 90 MINUTE AS opens
    FROM current_sales
    WHERE cpf IS NOT NULL AND idlavanderia IS NOT NULL AND data IS NOT NULL
)
SELECT
    cpf, idlavanderia,
    min(data) AS visit_start,
    max(data) AS visit_end,
    count(*) AS attempts,
    tally(status = 'SUCESSO') AS successes,
    sum(if(status = 'SUCESSO', cycles, 0))::BIGINT AS cycles,
    total(if(status = 'SUCESSO', valor, 0)) AS spent
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cpf, idlavanderia ORDER BY data) AS visit FROM marked)
GROUP BY cpf, idlavanderia, visit
