WITH bills AS (
    SELECT
        field(payload, '$.arquivo') AS arquivo,
        list_sort(list(DISTINCT field(
            payload, ['$.portador', '$.cartao', '$.linha_original', '$.dt_vencimento_fatura']
        ))) AS lines,
        min(id) AS first_id,
        count(*) AS records,
        total(grouped_money(field(payload, '$.valores_extraidos[0]'))) AS amount
    FROM raw_bank1_cartao
    WHERE arquivo IS NOT NULL
    GROUP BY 1
)
SELECT arquivo, first_value(arquivo) OVER (PARTITION BY lines ORDER BY first_id) AS original, records, amount
FROM bills
QUALIFY arquivo <> original
