WITH entries (month, kind, amount) AS (
    SELECT month_of(data), 'revenue', valor FROM current_sales WHERE status = 'SUCESSO'
    UNION ALL
    SELECT month_of(datavenda), 'fee', gross - net
    FROM settlement_status_history
    WHERE is_current AND ultimostatus IN ('Pago', 'Pendente')
    UNION ALL
    SELECT month, if(fl_fixo, 'fixed', 'variable'), amount
    FROM categorized_debits
    WHERE fl_operacional AND fl_diluivel IS NOT TRUE
    UNION ALL
    SELECT month_of(month + to_months(later::INTEGER)), if(later = 0, 'spread', 'carried'),
        (whole // 12 + if(later = 0, whole % 12, 0)) * 0.01
    FROM (
        SELECT month, (total(amount) * 100)::BIGINT AS whole, unnest(range(12)) AS later
        FROM categorized_debits
        WHERE fl_operacional AND fl_diluivel
        GROUP BY source, month, cd_detalhetransacao
    )
)
SELECT
    month,
    total(if(kind = 'revenue', amount, 0)) AS revenue,
    total(if(kind = 'fee', amount, 0)) AS card_fees,
    total(if(kind = 'fixed', amount, 0)) AS fixed_costs,
    total(if(kind = 'variable', amount, 0)) AS variable_costs,
    total(if(kind IN ('spread', 'carried'), amount, 0)) AS spread_costs,
    total(if(kind = 'revenue', amount, -amount)) AS result,
    bool_and(kind = 'carried') AS spread_only
FROM entries
WHERE month IS NOT NULL
GROUP BY month
