SELECT
    month_of(datavenda) AS month, bandeira, produto,
    count(*) AS instalments,
    total(paid.gross) AS gross,
    total(paid.gross - net) AS fees,
    fees::DOUBLE / total(paid.gross)::DOUBLE AS fee_rate,
    median(datavencimento - datavenda::DATE) AS median_wait
FROM settlement_status_history AS paid
WHERE is_current AND ultimostatus = 'Pago' AND paid.gross > 0
    AND net IS NOT NULL AND datavenda IS NOT NULL AND datavencimento IS NOT NULL
GROUP BY 1, 2, 3
