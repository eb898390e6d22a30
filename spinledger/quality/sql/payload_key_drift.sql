SELECT
    raw_table,
    basename,
    entry.key AS field,
    count(*) AS rows_with_key,
    tally(entry.type <> 'NULL') AS rows_filled,
    any_value(feed_rows) AS rows_total,
    min(timestampextraction) AS first_seen,
    max(timestampextraction) AS last_seen
FROM
    (SELECT *, count(*) OVER (PARTITION BY raw_table, basename) AS feed_rows FROM all_raw_rows),
    LATERAL json_each(CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END) AS entry
GROUP BY raw_table, basename, entry.key
