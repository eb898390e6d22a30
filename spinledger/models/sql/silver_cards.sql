SELECT
    'bank1' AS ds_banco,
    day_first(field(payload, '$.data_transacao'))::DATE AS data_transacao,
    day_first(field(payload, '$.dt_vencimento_fatura'))::DATE AS dt_vencimento_fatura,
    field(payload, '$.portador') AS portador,
    field(payload, '$.cartao') AS cartao,
    field(payload, '$.descricao') AS descricao,
    grouped_money(field(payload, '$.valores_extraidos[0]')) AS valores_extraidos
FROM raw_bank1_cartao
