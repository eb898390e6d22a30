SELECT
    coderro, tipopagamento,
    count(*) AS failures,
    count(wait) AS recovered,
    sum(wait) / 1e6 / count(wait) AS mean_wait_seconds,
    total(if(wait IS NULL, valor, 0)) AS lost_amount
FROM (
    SELECT *, (
        SELECT epoch_us(min(retry.data)) - epoch_us(failure.data)
        FROM purchases AS retry
        WHERE retry.cpf = failure.cpf AND retry.idlavanderia = failure.idlavanderia
            AND retry.data BETWEEN failure.data AND failure.data + INTERVAL 15 MINUTE
    ) AS wait
    FROM current_sales AS failure
    WHERE status = 'FALHA'
)
GROUP BY 1, 2
