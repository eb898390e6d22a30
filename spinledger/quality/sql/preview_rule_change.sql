WITH proposed AS (
    SELECT nr_prioridade, ds_regex, ds_categoria FROM rule_book
    WHERE usable AND ds_categoria IS DISTINCT FROM 'Vigilância'
    UNION ALL
    VALUES (4, 'lote diario', 'Repasse de Cartões'), (50, 'oficina|eletromecanica', 'Manutenção de Máquinas')
),
winners AS (
    SELECT texto_busca, first(ds_categoria ORDER BY nr_prioridade, ds_regex, ds_categoria) AS proposed_label
    FROM (SELECT DISTINCT texto_busca FROM both_ledgers) JOIN proposed ON regexp_matches(texto_busca, ds_regex)
    GROUP BY texto_busca
),
relabelled AS (
    SELECT
        source, cd_transacao, vl_transacao, final_label AS old_label,
        CASE
            WHEN manual_label IS NOT NULL
                OR source = 'account' AND contains(texto_busca, 'deb cartao') AND vl_transacao = 0.01
                OR fl_debito AND ds_historico = 'doc/tedinternet' AND vl_transacao = 8
                OR ds_descricao_origem = 'net servicos'
                THEN final_label
            WHEN proposed_label IS NULL OR vl_transacao >= 80 AND if(
                source = 'account',
                proposed_label = 'Estorno ciclos PIX',
                proposed_label IN ('Pagamento de Cliente via PIX', 'Estorno para Cliente via PIX')
            )
                THEN 'Transação não Identificada - Avaliar'
            ELSE proposed_label
        END AS new_label
    FROM labelled_transactions LEFT JOIN winners USING (texto_busca)
)
SELECT source, cd_transacao, old_label, new_label, count(*) AS transactions, total(vl_transacao) AS amount
FROM relabelled
WHERE old_label <> new_label
GROUP BY 1, 2, 3, 4
