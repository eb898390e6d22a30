SELECT
    cd_transacao,
    manual_label AS label,
    count(*) AS transactions,
    tally(rule_label = manual_label) AS same_as_rule,
    tally(final_label <> manual_label) AS overruled,
    EXISTS (SELECT 1 FROM category_catalog WHERE descricao = manual_label) AS in_catalog
FROM labelled_transactions
WHERE cd_transacao IN (SELECT cd_transacao FROM category_overrides)
GROUP BY cd_transacao, manual_label
