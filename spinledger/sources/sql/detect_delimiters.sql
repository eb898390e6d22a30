WITH files AS (
    SELECT * FROM landing_files WHERE ends_with(lower(file_name), '.csv')
),
counted AS (
    SELECT file_id, candidate, length(line) - length(replace(line, candidate, '')) AS times
    FROM (
        SELECT
            file_id,
            regexp_replace(whole, '"[^"]*("|$)', '', 'g') AS line,
            unnest([';', ',', chr(9), '|']) AS candidate
        FROM (SELECT file_id, unnest(string_split(content, chr(10))[1:5]) AS whole FROM files)
    )
),
winners AS (
    SELECT file_id, candidate
    FROM counted
    WHERE times > 0
    GROUP BY file_id, candidate, times
    QUALIFY row_number() OVER (
        PARTITION BY file_id ORDER BY count(*) DESC, times DESC, list_position([';', ',', chr(9), '|'], candidate)
    ) = 1
)
SELECT file_id, coalesce(candidate, ';') AS delimiter, candidate IS NULL AS fallback
FROM files
LEFT JOIN winners USING (file_id)
