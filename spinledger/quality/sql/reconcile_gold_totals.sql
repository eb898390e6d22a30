WITH categories AS (SELECT descricao AS final_label, count(*) AS hits FROM category_catalog GROUP BY 1),
coupons AS (SELECT lookup_key(ds_cupom) AS code, count(*) AS hits FROM dim_coupons GROUP BY 1),
methods AS (
    SELECT lookup_key(ds_tipo) AS kind, [ds_bandeiracartao, ds_tipopagamento] AS card, count(*) AS hits
    FROM dim_payment_methods GROUP BY 1, 2
),
machines AS (
    SELECT cd_lavanderia, lookup_key(ds_maquina) AS machine, lookup_key(ds_servico) AS service, count(*) AS hits
    FROM dim_machines GROUP BY 1, 2, 3
),
sales AS (
    SELECT data, valor, requisicao, coalesce(methods.hits, 1) * coalesce(coupons.hits, 1) AS reach
    FROM silver_sales
    LEFT JOIN methods ON kind = lookup_key(tipopagamento) AND card IS NOT DISTINCT FROM [bandeiracartao, tipocartao]
    LEFT JOIN coupons ON code = lookup_key(cupom)
),
followed(flow, month, amount, reach) AS (
    SELECT
        if(source = 'card', 'cards', ds_banco), month_of(if(source = 'card', dt_fatura, dt_transacao)),
        cents(vl_transacao), coalesce(hits, 1)
    FROM labelled_transactions LEFT JOIN categories USING (final_label)
    UNION ALL
    SELECT 'cards', month_of(dt_vencimento_fatura), valores_extraidos, 0
    FROM silver_cards WHERE descricao IS NULL OR contains(descricao, 'Pag de Fatura Via Deb Aut')
    UNION ALL
    SELECT 'sales', month_of(data), cents(valor), reach FROM sales
    UNION ALL
    SELECT 'cycles', month_of(data), NULL, coalesce(methods.hits, 1) * coalesce(machines.hits, 1)
    FROM silver_cycles
    LEFT JOIN methods ON kind = lookup_key(tipopagamento) AND card IS NOT DISTINCT FROM [bandeiracartao, tipocartao]
    LEFT JOIN machines
        ON cd_lavanderia = idlavanderia AND machine = lookup_key(maquina) AND service = lookup_key(tiposervico)
    UNION ALL
    SELECT 'settlements', month_of(datavencimento), cents(valorliquido), coalesce(reach, 0)
    FROM silver_settlements
    LEFT JOIN (
        SELECT regexp_replace(trim(requisicao, ' '), '\.\d+$', '') AS request, sum(reach)::BIGINT AS reach
        FROM sales GROUP BY 1
    ) ON request = stoneid::VARCHAR
)
SELECT
    flow, month,
    count(*) AS silver_rows,
    tally(reach = 0) AS dropped,
    sum(greatest(reach - 1, 0))::BIGINT AS extra,
    sum(reach)::BIGINT AS gold_rows,
    total(amount) AS silver_amount,
    total(amount * reach) AS gold_amount
FROM followed
GROUP BY flow, month
