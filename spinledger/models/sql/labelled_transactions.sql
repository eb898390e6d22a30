SELECT
    entry.*,
    winner.rule_no,
    winner.nr_prioridade,
    winner.ds_regex,
    winner.ds_categoria AS rule_label,
    manual.texto_busca AS manual_label,
    coalesce(manual_label, rule_label) AS picked,
    CASE
        WHEN source = 'account' AND contains(entry.texto_busca, 'deb cartao') AND vl_transacao = 0.01
            THEN 'Ciclo Interno Lavanderia'
        WHEN manual_label IS NULL AND fl_debito AND ds_historico = 'doc/tedinternet' AND vl_transacao = 8
            THEN 'Tarifa DOC/TED Sisprime'
        WHEN manual_label IS NULL AND ds_descricao_origem = 'net servicos'
            THEN 'Conta de Internet'
        WHEN picked IS NULL OR vl_transacao >= 80 AND if(
            source = 'account',
            picked = 'Estorno ciclos PIX',
            picked IN ('Pagamento de Cliente via PIX', 'Estorno para Cliente via PIX')
        )
            THEN 'Transação não Identificada - Avaliar'
        ELSE picked
    END AS final_label
FROM both_ledgers AS entry
LEFT JOIN (SELECT texto_busca, min(rule_no) AS rule_no FROM rule_hits GROUP BY 1) AS best
    ON best.texto_busca = entry.texto_busca
LEFT JOIN rule_book AS winner ON winner.rule_no = best.rule_no
LEFT JOIN category_overrides AS manual ON manual.cd_transacao = entry.cd_transacao
