SELECT
    documento,
    CASE
        WHEN datavencimento IS NULL THEN 'undated'
        WHEN datavencimento > as_of + 30 THEN 'later'
        WHEN datavencimento > as_of + 7 THEN 'due_in_30'
        WHEN datavencimento >= as_of THEN 'due_in_7'
        WHEN datavencimento >= as_of - 30 THEN 'overdue'
        ELSE 'overdue_over_30'
    END AS bucket,
    as_of,
    count(*) AS instalments,
    total(net) AS net
FROM (SELECT *, (SELECT max(timestampextraction)::DATE FROM raw_bank2) AS as_of FROM settlement_status_history)
WHERE is_current AND ultimostatus = 'Pendente'
GROUP BY 1, 2, 3
