SELECT
    source,
    words_only(texto_busca, '[^a-z ]') AS wording,
    count(*) AS transactions,
    total(vl_transacao) AS amount,
    min(dt_transacao) AS first_date,
    max(dt_transacao) AS last_date,
    min(cd_transacao) AS example
FROM labelled_transactions
WHERE final_label = 'Transação não Identificada - Avaliar'
GROUP BY 1, 2
