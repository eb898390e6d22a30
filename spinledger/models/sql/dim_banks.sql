SELECT row_number() OVER (ORDER BY ds_banco)::INTEGER AS cd_banco, ds_banco
FROM (SELECT ds_banco FROM silver_bank1 UNION SELECT ds_banco FROM silver_bank3)
