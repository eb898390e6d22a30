SELECT * EXCLUDE (raw_id)
FROM (
    SELECT
        landed.id AS raw_id,
        as_bigint(field(payload, '$.id')) AS id,
        as_bigint(field(payload, '$.cpf')) AS cpf,
        field(payload, '$.nome') AS nome,
        field(payload, '$.email') AS email,
        field(payload, '$.genero') AS genero,
        field(payload, '$.telefone') AS telefone,
        iso_time(field(payload, '$.dataCadastro')) AS datacadastro,
        iso_time(field(payload, '$.primeiraCompra')) AS primeiracompra,
        iso_time(field(payload, '$.ultimaCompra')) AS ultimacompra,
        iso_time(field(payload, '$.dataNascimento')) AS datanascimento
    FROM raw_pos AS landed
    WHERE basename = 'clientes'
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ultimacompra DESC NULLS FIRST, raw_id DESC) = 1
