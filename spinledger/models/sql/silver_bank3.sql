SELECT DISTINCT
    'bank3' AS ds_banco,
    coalesce(day_first(regexp_extract(posted, '^ *\d\d/\d\d/\d{4} *$')), iso_time(posted))::DATE AS datatransacao,
    coalesce(day_first(regexp_extract(booked, '^ *\d\d/\d\d/\d{4} *$')), iso_time(booked))::DATE AS datacontabil,
    trim(field(payload, '$.titulo'), ' ') AS titulo,
    trim(field(payload, '$.descricao'), ' ') AS descricao,
    comma_number(field(payload, '$.entrada')) AS entrada,
    comma_number(field(payload, '$.saida')) AS saida,
    comma_number(field(payload, '$.saldo_do_dia')) AS saldo_do_dia
FROM (
    SELECT payload, field(payload, '$.data_lancamento') AS posted, field(payload, '$.data_contabil') AS booked
    FROM raw_bank3
)
WHERE posted IS NOT NULL AND coalesce(field(payload, '$.entrada'), field(payload, '$.saida')) IS NOT NULL
