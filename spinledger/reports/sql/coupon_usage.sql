SELECT
    lookup_key(cupom) AS coupon,
    count(*) AS uses,
    count(DISTINCT cpf) AS customers,
    tally(idvenda IN (SELECT first(idvenda ORDER BY data, idvenda) FROM purchases GROUP BY cpf)) AS new_customers,
    total(valor) AS revenue,
    total(valorsemdesconto - valor) AS discount
FROM current_sales
WHERE status = 'SUCESSO' AND coupon <> ''
GROUP BY 1
