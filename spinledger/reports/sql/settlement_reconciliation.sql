SELECT
    stoneid, idvenda, idlavanderia, instalments, valor AS sold, settled,
    cents(settled - valor) AS difference,
    CASE
        WHEN instalments IS NULL THEN 'no_settlement'
        WHEN idvenda IS NULL THEN 'no_sale'
        WHEN difference = 0 THEN 'matched'
        ELSE 'amount_differs'
    END AS outcome
FROM (SELECT * FROM current_sales WHERE status = 'SUCESSO' AND stoneid IS NOT NULL)
FULL JOIN (
    SELECT stoneid, count(*) AS instalments, cents(sum(gross)) AS settled
    FROM settlement_status_history
    WHERE is_current
    GROUP BY stoneid
) USING (stoneid)
