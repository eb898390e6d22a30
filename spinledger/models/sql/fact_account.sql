SELECT
    cd_transacao, cd_banco, dt_transacao, fl_debito,
    cd_descricao AS cd_detalhetransacao,
    try_cast(cents(vl_transacao) AS DECIMAL(14, 2)) AS vl_transacao
FROM labelled_transactions
LEFT JOIN dim_banks USING (ds_banco)
LEFT JOIN category_catalog ON descricao = final_label
WHERE source = 'account'
