SELECT row_number() OVER (ORDER BY cupom)::INTEGER AS cd_cupom, cupom AS ds_cupom
FROM silver_sales
WHERE cupom IS NOT NULL
GROUP BY cupom
