WITH lines AS (
    SELECT file_id, generate_subscripts(parts, 1)::INTEGER AS line_no, unnest(parts) AS whole
    FROM (
        SELECT file_id, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS parts
        FROM landing_files
        JOIN route_files USING (file_id)
        WHERE source = 'bank3_contacorrente' AND decision = 'read'
    )
)
SELECT file_id, line_no, stripped(whole) AS line
FROM lines
QUALIFY line <> ''
    AND line_no < min(line_no) FILTER (contains(whole, 'Data Lançamento')) OVER (PARTITION BY file_id)
