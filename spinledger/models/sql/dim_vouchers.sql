SELECT DISTINCT voucher AS cd_voucher, coalesce(nomecategoriavoucher, 'Voucher não cadastrado no sistema') AS ds_nome
FROM silver_sales
WHERE voucher <> ''
