WITH checked (table_name, column_name, is_key, key_value) AS (
    SELECT 'dim_banks', 'cd_banco', true, cd_banco::VARCHAR FROM dim_banks
    UNION ALL SELECT 'dim_stores', 'cd_lavanderia', true, cd_lavanderia::VARCHAR FROM dim_stores
    UNION ALL SELECT 'dim_customers', 'nr_cpfcliente', true, nr_cpfcliente::VARCHAR FROM dim_customers
    UNION ALL SELECT 'dim_machines', 'cd_maquina', true, cd_maquina::VARCHAR FROM dim_machines
    UNION ALL SELECT 'dim_failures', 'cd_erro', true, cd_erro::VARCHAR FROM dim_failures
    UNION ALL SELECT 'dim_vouchers', 'cd_voucher', true, cd_voucher FROM dim_vouchers
    UNION ALL SELECT 'dim_coupons', 'cd_cupom', true, cd_cupom::VARCHAR FROM dim_coupons
    UNION ALL
    SELECT
        'fact_account', unnest(['cd_transacao', 'cd_banco', 'dt_transacao']),
        false, unnest([cd_transacao, cd_banco::VARCHAR, dt_transacao::VARCHAR])
    FROM fact_account
    UNION ALL
    SELECT
        'fact_card', unnest(['cd_transacao', 'cd_banco', 'dt_transacao', 'ds_portador', 'dt_fatura']),
        false, unnest([cd_transacao, cd_banco::VARCHAR, dt_transacao::VARCHAR, ds_portador, dt_fatura::VARCHAR])
    FROM fact_card
)
SELECT table_name, column_name, if(key_value IS NULL, 'null', 'duplicate') AS kind, key_value, count(*) AS row_count
FROM checked
GROUP BY table_name, column_name, is_key, key_value
HAVING key_value IS NULL OR is_key AND count(*) > 1
