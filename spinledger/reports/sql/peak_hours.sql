SELECT
    idlavanderia,
    row_number() OVER (PARTITION BY idlavanderia ORDER BY cycles DESC, weekday, hour)::INTEGER AS place,
    weekday, hour, cycles,
    cycles / sum(cycles) OVER (PARTITION BY idlavanderia) AS share
FROM (
    SELECT idlavanderia, isodow(data)::INTEGER AS weekday, hour(data)::INTEGER AS hour, sum(cycles)::BIGINT AS cycles
    FROM current_sales AS sale
    WHERE status = 'SUCESSO' AND idlavanderia IS NOT NULL AND data IS NOT NULL AND sale.cycles > 0
    GROUP BY 1, 2, 3
)
QUALIFY place <= 3
