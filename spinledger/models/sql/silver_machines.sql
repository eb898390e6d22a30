SELECT DISTINCT
    as_bigint(field(payload, '$.id')) AS id,
    as_bigint(field(payload, '$.idLavanderia')) AS idlavanderia,
    field(payload, '$.nome') AS nome,
    field(payload, '$.tipo') AS tipo
FROM raw_pos
WHERE basename = 'maquinas'
