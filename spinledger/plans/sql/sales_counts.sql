SELECT 'sales_by_status' AS model, status AS group_value, count(*) AS row_count FROM silver_sales GROUP BY 2
UNION ALL SELECT 'large_sales', tipopagamento, count(*) FROM silver_sales WHERE valor >= 50 GROUP BY 2
UNION ALL SELECT 'cycles_by_service', tiposervico, count(*) FROM silver_cycles GROUP BY 2
