SELECT
    idvenda, idlavanderia, data, status, tipopagamento, coderro, cupom,
    cents(valor) AS valor,
    cents(valorsemdesconto) AS valorsemdesconto,
    as_bigint(cpfcliente) AS cpf,
    as_bigint(regexp_replace(trim(requisicao, ' '), '\.\d+$', '')) AS stoneid,
    coalesce(json_array_length(payload, '$.pedido.itens'), 0)::INTEGER AS cycles,
    count(*) OVER (PARTITION BY idvenda) AS versions
FROM landed_sales
WHERE idvenda IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY idvenda ORDER BY timestampextraction DESC, raw_id DESC) = 1
