WITH checks (feed, kind, json_keys) AS (
    VALUES
        ('raw_bank1', 'day_first', ['data']),
        ('raw_bank1', 'comma', ['dbito', 'debito', 'crdito', 'credito', 'saldo']),
        ('raw_bank3', 'comma', ['entrada', 'saida', 'saldo_do_dia']),
        ('raw_bank1_cartao', 'day_first', ['data_transacao', 'dt_vencimento_fatura']),
        ('raw_bank1_cartao', 'grouped', ['valores_extraidos']),
        ('raw_bank2', 'bigint', ['stonecode', 'stone_id']),
        ('raw_bank2', 'int', ['qtd_de_parcelas', 'no_da_parcela']),
        ('raw_bank2', 'day_first', ['data_da_venda', 'data_do_ultimo_status']),
        ('raw_bank2', 'day_first', ['data_de_vencimento', 'data_de_vencimento_original']),
        ('raw_bank2', 'comma', ['valor_bruto', 'valor_liquido']),
        ('raw_bank2', 'comma', ['desconto_de_mdr', 'desconto_de_antecipacao', 'desconto_unificado']),
        ('lavanderias', 'bigint', ['id']),
        ('maquinas', 'bigint', ['id', 'idLavanderia']),
        ('clientes', 'bigint', ['id', 'cpf']),
        ('clientes', 'iso', ['dataCadastro', 'primeiraCompra', 'ultimaCompra', 'dataNascimento']),
        ('vendas', 'bigint', ['idVenda', 'idLavanderia', 'cpfCliente']),
        ('vendas', 'int', ['codErro']),
        ('vendas', 'iso', ['data']),
        ('vendas', 'number', ['valor', 'valorSemDesconto'])
),
texts AS (
    SELECT *, field(payload, '$.' || json_key || if(kind = 'grouped', '[0]', '')) AS raw_value
    FROM all_raw_rows
    JOIN (SELECT feed, kind, unnest(json_keys) AS json_key FROM checks) ON feed = coalesce(basename, raw_table)
)
SELECT raw_table, id, json_key AS field, raw_value
FROM texts
WHERE stripped(raw_value) <> '' AND CASE kind
    WHEN 'bigint' THEN as_bigint(raw_value) IS NULL
    WHEN 'int' THEN as_int(raw_value) IS NULL
    WHEN 'number' THEN as_number(raw_value) IS NULL
    WHEN 'comma' THEN comma_number(raw_value) IS NULL
    WHEN 'grouped' THEN grouped_money(raw_value) IS NULL
    WHEN 'day_first' THEN day_first(raw_value) IS NULL
    WHEN 'iso' THEN iso_time(raw_value) IS NULL
END
