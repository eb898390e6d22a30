SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY customer.purchases) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        cpf,
        (max(max(data::DATE)) OVER () - max(data::DATE))::INTEGER AS recency_days,
        count(*) AS purchases,
        total(valor) AS spent
    FROM purchases
    GROUP BY cpf
) AS customer
