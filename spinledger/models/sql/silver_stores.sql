SELECT
    store_id AS id,
    field(payload, '$.nome') AS nome,
    field(payload, '$.empresa') AS empresa,
    field(payload, '$.documentoEmpresa.identificador') AS cnpj,
    concat_ws(
        ' ',
        field(payload, '$.endereco.logradouro'),
        field(payload, '$.endereco.numero'),
        field(payload, '$.endereco.complemento')
    ) AS endereco,
    field(payload, '$.endereco.nomeCidade') AS cidade,
    field(payload, '$.endereco.cidade.uf') AS uf
FROM (
    SELECT as_bigint(field(payload, '$.id')) AS store_id, last(payload ORDER BY timestampextraction, id) AS payload
    FROM raw_pos
    WHERE basename = 'lavanderias'
    GROUP BY 1
)
