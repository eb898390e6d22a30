WITH sizes (layer, table_name, row_count) AS (
    SELECT 'silver', 'silver_bank1', count(*) FROM silver_bank1
    UNION ALL SELECT 'silver', 'silver_bank3', count(*) FROM silver_bank3
    UNION ALL SELECT 'silver', 'silver_cards', count(*) FROM silver_cards
    UNION ALL SELECT 'silver', 'silver_settlements', count(*) FROM silver_settlements
    UNION ALL SELECT 'silver', 'silver_stores', count(*) FROM silver_stores
    UNION ALL SELECT 'silver', 'silver_machines', count(*) FROM silver_machines
    UNION ALL SELECT 'silver', 'silver_customers', count(*) FROM silver_customers
    UNION ALL SELECT 'silver', 'silver_sales', count(*) FROM silver_sales
    UNION ALL SELECT 'silver', 'silver_cycles', count(*) FROM silver_cycles
    UNION ALL SELECT 'rules', 'category_overrides', count(*) FROM category_overrides
    UNION ALL SELECT 'rules', 'category_rules', count(*) FROM category_rules
    UNION ALL SELECT 'rules', 'category_catalog', count(*) FROM category_catalog
    UNION ALL SELECT 'gold', 'dim_banks', count(*) FROM dim_banks
    UNION ALL SELECT 'gold', 'dim_stores', count(*) FROM dim_stores
    UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM dim_customers
    UNION ALL SELECT 'gold', 'dim_machines', count(*) FROM dim_machines
    UNION ALL SELECT 'gold', 'dim_payment_methods', count(*) FROM dim_payment_methods
    UNION ALL SELECT 'gold', 'dim_failures', count(*) FROM dim_failures
    UNION ALL SELECT 'gold', 'dim_vouchers', count(*) FROM dim_vouchers
    UNION ALL SELECT 'gold', 'dim_coupons', count(*) FROM dim_coupons
    UNION ALL SELECT 'gold', 'fact_account', count(*) FROM fact_account
    UNION ALL SELECT 'gold', 'fact_card', count(*) FROM fact_card
    UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales
    UNION ALL SELECT 'gold', 'fact_cycles', count(*) FROM fact_cycles
)
SELECT layer, table_name, sizes.row_count, count(kind) AS violations
FROM sizes
LEFT JOIN check_constraints USING (table_name)
GROUP BY ALL
