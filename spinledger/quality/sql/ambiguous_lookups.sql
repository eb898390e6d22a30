WITH lookups (table_name, key_1, key_2, key_3) AS (
    SELECT 'dim_payment_methods', lookup_key(ds_tipo), ds_bandeiracartao, ds_tipopagamento FROM dim_payment_methods
    UNION ALL SELECT 'dim_coupons', lookup_key(ds_cupom), NULL, NULL FROM dim_coupons
    UNION ALL SELECT 'category_catalog', descricao, NULL, NULL FROM category_catalog
    UNION ALL
    SELECT 'dim_machines', cd_lavanderia::VARCHAR, lookup_key(ds_maquina), lookup_key(ds_servico)
    FROM dim_machines
    WHERE ds_maquina IS NOT NULL AND ds_servico IS NOT NULL
)
SELECT table_name, key_1, key_2, key_3, count(*) AS members
FROM lookups
WHERE key_1 IS NOT NULL
GROUP BY ALL
HAVING members > 1
