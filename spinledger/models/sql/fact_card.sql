SELECT
    cd_transacao, cd_banco, ds_portador, nr_cartao, dt_transacao, dt_fatura, fl_parcelado, nr_parcela,
    nr_totalparcelas, fl_debito, cd_descricao AS cd_detalhetransacao, vl_transacao
FROM labelled_transactions
LEFT JOIN dim_banks USING (ds_banco)
LEFT JOIN category_catalog ON descricao = final_label
WHERE source = 'card'
