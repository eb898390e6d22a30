SELECT
    row_number() OVER (ORDER BY min(data::DATE), tipopagamento, bandeiracartao, tipocartao)::INTEGER
        AS cd_modalidadepagamento,
    tipopagamento AS ds_tipo,
    bandeiracartao AS ds_bandeiracartao,
    tipocartao AS ds_tipopagamento
FROM silver_sales
GROUP BY tipopagamento, bandeiracartao, tipocartao
