SELECT
    month,
    (3 - grouping(ds_grupo) - grouping(ds_categoria) - grouping(ds_detalhe))::INTEGER AS depth,
    ds_grupo, ds_categoria, ds_detalhe,
    count(*) AS transactions,
    total(if(source = 'account', amount, 0)) AS account_amount,
    total(if(source = 'card', amount, 0)) AS card_amount,
    total(if(fl_fixo, amount, 0)) AS fixed_amount
FROM categorized_debits
WHERE month IS NOT NULL
GROUP BY month, ROLLUP (ds_grupo, ds_categoria, ds_detalhe)
