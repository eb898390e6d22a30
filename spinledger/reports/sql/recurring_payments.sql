WITH months AS (
    SELECT
        source,
        words_only(texto_busca, '[^a-z ]') AS wording,
        month_of(dt_transacao) AS month,
        count(*) AS paid,
        total(vl_transacao) AS amount,
        tally(NOT EXISTS (FROM category_catalog WHERE fl_recorrente AND descricao = final_label)) AS unknown
    FROM labelled_transactions
    WHERE fl_debito AND fl_parcelado IS NOT TRUE AND dt_transacao IS NOT NULL AND wording <> ''
    GROUP BY 1, 2, 3
),
stretches AS (
    SELECT *, count(*) OVER (
        PARTITION BY source, wording ORDER BY 12 * year(month) + month(month) RANGE 5 PRECEDING
    ) AS in_a_row
    FROM months
)
SELECT
    source, wording,
    sum(paid)::BIGINT AS payments,
    min(month) AS first_month,
    max(month) AS last_month,
    (date_diff('month', min(month), max(month)) + 1 - count(*))::INTEGER AS missed_months,
    quantile_disc(amount, 0.5) AS usual_total,
    arg_max(amount, month) AS last_total,
    sum(unknown)::BIGINT AS unflagged
FROM stretches
GROUP BY source, wording
HAVING max(in_a_row) = 6
