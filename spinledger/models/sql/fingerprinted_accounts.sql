SELECT
    *,
    words_only(texto_busca, '[^a-z0-9 ]') AS canonical_text,
    md5(concat_ws(
        '|', dt_transacao, plain_number(vl_transacao), if(fl_debito, 'True', 'False'), canonical_text,
        plain_number(saldo)
    )) AS cd_transacao
FROM account_ledger
