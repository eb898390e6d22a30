SELECT id AS cd_lavanderia, nome AS ds_lavanderia, cnpj AS cd_cnpj
FROM silver_stores
