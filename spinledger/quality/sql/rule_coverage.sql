SELECT
    book.rule_no, book.nr_prioridade, book.ds_regex, book.ds_categoria,
    count(entry.cd_transacao) AS matches,
    tally(entry.rule_no = book.rule_no) AS wins,
    tally(entry.rule_no = book.rule_no AND manual_label IS NOT NULL) AS overridden,
    CASE
        WHEN NOT usable THEN 'unusable' WHEN matches = 0 THEN 'dead' WHEN wins = 0 THEN 'shadowed' ELSE 'active'
    END AS state
FROM rule_book AS book
LEFT JOIN rule_hits AS hit ON hit.rule_no = book.rule_no
LEFT JOIN labelled_transactions AS entry ON entry.texto_busca = hit.texto_busca
GROUP BY book.rule_no, book.nr_prioridade, book.ds_regex, book.ds_categoria, usable
