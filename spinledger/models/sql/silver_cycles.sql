SELECT
    idlavanderia, lavanderia, documentoempresa, idvenda, data, status, tipopagamento, bandeiracartao, tipocartao,
    codigoautorizacaoemissor, coderro, erro, valor, valorsemdesconto,
    field(item, '$.maquina') AS maquina,
    field(item, '$.tipoServico') AS tiposervico,
    field(item, '$.servico') AS servico,
    cpfcliente, nomecliente, telefonecliente, emailcliente
FROM (
    SELECT *, unnest(field(payload, '$.pedido.itens[*]')) AS item
    FROM landed_sales
    WHERE raw_id IN (
        SELECT min(raw_id)
        FROM landed_sales
        GROUP BY field(payload, ['$.idVenda', '$.data', '$.requisicao', '$.idLavanderia', '$.valor'])
    )
)
