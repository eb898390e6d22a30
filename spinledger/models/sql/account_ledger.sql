SELECT
    ds_banco,
    datatransacao AS dt_transacao,
    coalesce(debito, credito) AS vl_transacao,
    debito IS NOT NULL AS fl_debito,
    folded(historico) AS ds_historico,
    NULL::VARCHAR AS ds_descricao_origem,
    folded(concat(documento, ' ', historico, ' ', descricao)) AS texto_busca,
    saldo
FROM silver_bank1
UNION ALL
SELECT
    ds_banco, datatransacao, if(saida = 0, entrada, saida), saida <> 0, NULL, folded(descricao),
    folded(concat(titulo, ' ', descricao, ' ')), saldo_do_dia
FROM silver_bank3
