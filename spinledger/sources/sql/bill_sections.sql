WITH classified AS (
    SELECT
        *,
        CASE
            WHEN line ILIKE '%sisprime%' AND line ILIKE '%master%' THEN 'holder'
            WHEN line ILIKE '%data%' AND line ILIKE '%descri%' THEN 'header'
            WHEN regexp_matches(line, 'Total|\*Valor|Saldo') THEN 'stop'
            ELSE 'text'
        END AS kind,
        if(line ILIKE '%venc%', nullif(regexp_extract(line, '\d\d/\d\d/\d{4}'), ''), NULL) AS due
    FROM bill_lines
),
carried AS (
    SELECT
        *,
        last_value(if(kind = 'holder', line, NULL) IGNORE NULLS) OVER so_far AS holder,
        last_value(nullif(kind, 'text') IGNORE NULLS) OVER so_far AS latest_mark
    FROM classified
    WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no)
)
SELECT
    file_name,
    line_no,
    kind,
    stripped(string_split(holder, '|')[1]) AS portador,
    nullif(regexp_extract(holder, '-[\s\v\x{85}\pZ]*(\d+)', 1), '') AS cartao,
    kind = 'text' AND holder IS NOT NULL AND latest_mark = 'header' AS captured,
    arg_min(due, line_no) FILTER (due IS NOT NULL) OVER (PARTITION BY file_name) AS dt_vencimento_fatura
FROM carried
