SELECT row_number() OVER (ORDER BY cd_erroapi, ds_erro)::INTEGER AS cd_erro, *
FROM (
    SELECT DISTINCT as_int(coderro) AS cd_erroapi, erro AS ds_erro
    FROM silver_sales
    WHERE status = 'FALHA' AND coderro <> ''
)
