SELECT
    md5(concat_ws('|', data_transacao, words_only(texto_busca, '[^a-z0-9 ]'))) AS cd_transacao,
    portador AS ds_portador,
    as_int(cartao) AS nr_cartao,
    data_transacao AS dt_transacao,
    dt_vencimento_fatura AS dt_fatura,
    ending <> '' AS fl_parcelado,
    if(ending = '', 1, as_int(split_part(ending[4:], '/', 1))) AS nr_parcela,
    if(ending = '', 1, as_int(split_part(ending, '/', 2))) AS nr_totalparcelas,
    valores_extraidos::DOUBLE AS vl_transacao,
    texto_busca
FROM (
    SELECT
        *,
        regexp_extract(descricao, ' - \d+/\d+$') AS ending,
        left(descricao, length(descricao) - length(ending)) AS merchant,
        folded(concat(trim(portador, ' '), ' ', trim(cartao, ' '), ' ', trim(merchant, ' '))) AS texto_busca
    FROM silver_cards
    WHERE NOT contains(descricao, 'Pag de Fatura Via Deb Aut')
)
