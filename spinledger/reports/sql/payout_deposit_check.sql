SELECT *, cents(sum(difference) OVER (ORDER BY day)) AS running_difference
FROM (
    SELECT day, total(net) AS paid_out, total(deposit) AS deposited, cents(deposited - paid_out) AS difference
    FROM (
        SELECT datavencimento AS day, net FROM settlement_status_history WHERE is_current AND ultimostatus = 'Pago'
        UNION ALL BY NAME
        SELECT dt_transacao AS day, vl_transacao AS deposit
        FROM labelled_transactions
        WHERE source = 'account' AND NOT fl_debito AND final_label = 'Repasse de Cartões'
    )
    WHERE day IS NOT NULL
    GROUP BY day
)
