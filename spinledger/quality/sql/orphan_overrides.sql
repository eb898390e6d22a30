SELECT cd_transacao, texto_busca AS label
FROM category_overrides
WHERE cd_transacao NOT IN (SELECT cd_transacao FROM both_ledgers)
