SELECT
    data AS dh_venda,
    datavencimento AS dt_compensacaopagamento,
    ultimostatus AS ds_statuspagamento,
    idvenda AS cd_venda,
    idlavanderia AS cd_lavanderia,
    status = 'SUCESSO' AS fl_status,
    as_bigint(cpfcliente) AS nr_cpfcliente,
    cd_modalidadepagamento,
    as_int(coderro) AS cd_erro,
    cd_cupom,
    nullif(voucher, '') AS cd_voucher,
    valor AS vl_bruto,
    descontomdr AS vl_custooperacional,
    valorsemdesconto AS vl_brutosemdesconto,
    valorliquido AS vl_liquido
FROM silver_sales
LEFT JOIN dim_payment_methods
    ON lookup_key(ds_tipo) = lookup_key(tipopagamento)
    AND [ds_bandeiracartao, ds_tipopagamento] IS NOT DISTINCT FROM [bandeiracartao, tipocartao]
LEFT JOIN dim_coupons ON lookup_key(ds_cupom) = lookup_key(cupom)
LEFT JOIN silver_settlements ON stoneid::VARCHAR = regexp_replace(trim(requisicao, ' '), '\.\d+$', '')
