SELECT
    id AS raw_id,
    timestampextraction,
    payload,
    as_bigint(field(payload, '$.idLavanderia')) AS idlavanderia,
    field(payload, '$.lavanderia') AS lavanderia,
    field(payload, '$.documentoEmpresa.identificador') AS documentoempresa,
    as_bigint(field(payload, '$.idVenda')) AS idvenda,
    iso_time(field(payload, '$.data')) - INTERVAL 3 HOUR AS data,
    field(payload, '$.status') AS status,
    field(payload, '$.tipoPagamento') AS tipopagamento,
    field(payload, '$.codigoAutorizacaoEmissor') AS codigoautorizacaoemissor,
    field(payload, '$.codErro') AS coderro,
    field(payload, '$.erro') AS erro,
    field(payload, '$.cupom') AS cupom,
    field(payload, '$.voucher') AS voucher,
    field(payload, '$.nomeCategoriaVoucher') AS nomecategoriavoucher,
    as_number(field(payload, '$.valor')) AS valor,
    as_number(field(payload, '$.valorSemDesconto')) AS valorsemdesconto,
    field(payload, '$.provedor') AS provedor,
    field(payload, '$.adquirente') AS adquirente,
    field(payload, '$.bandeiraCartao') AS bandeiracartao,
    field(payload, '$.tipoCartao') AS tipocartao,
    field(payload, '$.requisicao') AS requisicao,
    field(payload, '$.cpfCliente') AS cpfcliente,
    field(payload, '$.nomeCliente') AS nomecliente,
    field(payload, '$.telefoneCliente') AS telefonecliente,
    field(payload, '$.emailCliente') AS emailcliente
FROM raw_pos
WHERE basename = 'vendas'
