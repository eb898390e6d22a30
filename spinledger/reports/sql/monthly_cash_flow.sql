SELECT
    month_of(dt_transacao) AS month, cd_banco, cd_detalhetransacao, descricao,
    count(*) AS transactions,
    total(if(NOT fl_debito, vl_transacao, 0)) AS money_in,
    total(if(fl_debito, vl_transacao, 0)) AS money_out,
    cents(money_in - money_out) AS net
FROM fact_account
LEFT JOIN category_catalog ON cd_descricao = cd_detalhetransacao
GROUP BY 1, 2, 3, 4
