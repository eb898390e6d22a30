SELECT
    data AS dh_ciclo,
    idvenda AS cd_venda,
    idlavanderia AS cd_lavanderia,
    cd_maquina,
    status = 'SUCESSO' AS fl_status,
    as_int(coderro) AS cd_erro,
    cd_modalidadepagamento,
    as_bigint(cpfcliente) AS nr_cpfcliente
FROM silver_cycles
LEFT JOIN dim_machines AS machine
    ON machine.cd_lavanderia = idlavanderia
    AND lookup_key(ds_maquina) = lookup_key(maquina)
    AND lookup_key(ds_servico) = lookup_key(tiposervico)
LEFT JOIN dim_payment_methods
    ON lookup_key(ds_tipo) = lookup_key(tipopagamento)
    AND [ds_bandeiracartao, ds_tipopagamento] IS NOT DISTINCT FROM [bandeiracartao, tipocartao]
