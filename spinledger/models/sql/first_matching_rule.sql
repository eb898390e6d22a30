SELECT source, cd_transacao, texto_busca, nr_prioridade, ds_regex, rule_label AS label
FROM labelled_transactions
