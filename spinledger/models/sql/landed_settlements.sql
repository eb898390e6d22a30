SELECT
    id AS raw_id,
    timestampextraction,
    field(payload, '$.documento') AS documento,
    as_bigint(field(payload, '$.stonecode')) AS stonecode,
    field(payload, '$.categoria') AS categoria,
    day_first(field(payload, '$.data_da_venda')) AS datavenda,
    day_first(field(payload, '$.data_de_vencimento'))::DATE AS datavencimento,
    day_first(field(payload, '$.data_de_vencimento_original'))::DATE AS datavencimentooriginal,
    field(payload, '$.bandeira') AS bandeira,
    field(payload, '$.produto') AS produto,
    as_bigint(field(payload, '$.stone_id')) AS stoneid,
    as_int(field(payload, '$.qtd_de_parcelas')) AS qtdparcelas,
    as_int(field(payload, '$.no_da_parcela')) AS noparcela,
    comma_number(field(payload, '$.valor_bruto')) AS valorbruto,
    comma_number(field(payload, '$.valor_liquido')) AS valorliquido,
    comma_number(field(payload, '$.desconto_de_mdr')) AS descontomdr,
    comma_number(field(payload, '$.desconto_de_antecipacao')) AS descontoantecipacao,
    comma_number(field(payload, '$.desconto_unificado')) AS descontounificado,
    field(payload, '$.ultimo_status') AS ultimostatus,
    day_first(field(payload, '$.data_do_ultimo_status')) AS dataultimostatus
FROM raw_bank2
