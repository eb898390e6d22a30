SELECT texto_busca, rule_no
FROM (SELECT DISTINCT texto_busca FROM both_ledgers)
JOIN rule_book ON regexp_matches(texto_busca, CASE WHEN usable THEN ds_regex END)
