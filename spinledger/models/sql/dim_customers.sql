SELECT
    cpf AS nr_cpfcliente,
    COLUMNS('^(nome|email|genero|telefone)$') AS 'ds_\1',
    datanascimento::DATE AS dt_nascimento,
    datacadastro::DATE AS dt_cadastro
FROM silver_customers
