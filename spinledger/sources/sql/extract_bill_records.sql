SELECT
    file_name AS arquivo, line_no, portador, cartao, data_transacao,
    stripped(list_reduce(
        [linha_original, data_transacao] || valores_extraidos, lambda rest, piece: replace(rest, piece, '')
    )) AS descricao,
    valores_extraidos, linha_original, dt_vencimento_fatura
FROM (
    SELECT
        *,
        stripped(line) AS linha_original,
        regexp_extract(line, '\d\d/\d\d/\d{4}') AS data_transacao,
        regexp_extract_all(line, '-?\d{1,3}(\.\d{3})*,\d{2}') AS valores_extraidos
    FROM bill_sections
    JOIN bill_lines USING (file_name, line_no)
    WHERE captured AND ends_with(lower(file_name), '.pdf')
)
WHERE data_transacao <> ''
