WITH latest AS (
    SELECT *
    FROM card_ledger
    WHERE fl_parcelado AND dt_fatura IS NOT NULL AND vl_transacao IS NOT NULL
        AND 1 <= nr_parcela AND nr_parcela <= nr_totalparcelas AND nr_totalparcelas <= 99
    QUALIFY row_number() OVER (
        PARTITION BY cd_transacao, ds_portador, nr_cartao, nr_totalparcelas
        ORDER BY nr_parcela DESC, dt_fatura DESC, vl_transacao DESC
    ) = 1
)
SELECT
    ds_portador, nr_cartao, month_of(dt_fatura + to_months(ahead::INTEGER)) AS month,
    count(*) AS instalments,
    total(vl_transacao) AS amount
FROM (SELECT *, unnest(generate_series(1, nr_totalparcelas - nr_parcela)) AS ahead FROM latest)
GROUP BY 1, 2, 3
