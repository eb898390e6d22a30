SELECT *
FROM (
    SELECT 'account' AS source, month_of(dt_transacao) AS month, cd_detalhetransacao, cents(vl_transacao) AS amount
    FROM fact_account
    WHERE fl_debito
    UNION ALL
    SELECT 'card', month_of(dt_fatura), cd_detalhetransacao, cents(vl_transacao) FROM fact_card WHERE fl_debito
)
LEFT JOIN category_catalog ON cd_descricao = cd_detalhetransacao
