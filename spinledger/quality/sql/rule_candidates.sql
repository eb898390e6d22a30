WITH uses AS (
    SELECT manual_label, unnest(list_distinct(regexp_extract_all(texto_busca, '[\pL\pN_]+'))) AS word
    FROM labelled_transactions
    WHERE rule_no IS NULL
)
SELECT
    '\b' || word || '\b' AS ds_regex, manual_label AS ds_categoria,
    overrides, overrides / labelled AS agreement, unlabelled
FROM (SELECT word, manual_label, count(*) AS overrides FROM uses WHERE manual_label IS NOT NULL GROUP BY 1, 2)
JOIN (SELECT word, count(manual_label) AS labelled, tally(manual_label IS NULL) AS unlabelled FROM uses GROUP BY 1)
    USING (word)
WHERE regexp_full_match(word, '[a-z]{3,}') AND overrides >= 3 AND agreement >= 0.8
