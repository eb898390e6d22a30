SELECT *
FROM current_sales
WHERE status = 'SUCESSO' AND cpf IS NOT NULL AND data IS NOT NULL
