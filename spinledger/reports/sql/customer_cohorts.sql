WITH bought AS (
    SELECT *, month_of(min(data) OVER (PARTITION BY cpf)) AS cohort FROM purchases
)
SELECT
    cohort,
    date_diff('month', cohort, month_of(data))::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT cpf) AS active,
    active / cohort_size AS retention,
    total(valor) AS revenue
FROM bought
JOIN (SELECT cohort, count(DISTINCT cpf) AS cohort_size FROM bought GROUP BY 1) USING (cohort)
GROUP BY 1, 2, 3
