SELECT DISTINCT *
FROM (
    SELECT
        'bank1' AS ds_banco,
        day_first(field(payload, '$.data'))::DATE AS datatransacao,
        trim(field(payload, '$.documento'), ' ') AS documento,
        trim(coalesce(field(payload, '$.histrico'), field(payload, '$.historico')), ' ') AS historico,
        comma_number(coalesce(field(payload, '$.dbito'), field(payload, '$.debito'))) AS debito,
        comma_number(coalesce(field(payload, '$.crdito'), field(payload, '$.credito'))) AS credito,
        comma_number(field(payload, '$.saldo')) AS saldo,
        trim(coalesce(field(payload, '$.descrio'), field(payload, '$.descricao')), ' ') AS descricao
    FROM raw_bank1
)
WHERE datatransacao IS NOT NULL AND (debito IS NOT NULL OR credito IS NOT NULL)
