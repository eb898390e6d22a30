SELECT month, total(amount) AS cost, tally(is_cycle) AS cycles, cost::DOUBLE / nullif(cycles, 0) AS cost_per_cycle
FROM (
    SELECT month, amount, false AS is_cycle FROM categorized_debits WHERE fl_custociclo
    UNION ALL
    SELECT month_of(data), NULL, true FROM silver_cycles WHERE status = 'SUCESSO'
)
WHERE month IS NOT NULL
GROUP BY month
