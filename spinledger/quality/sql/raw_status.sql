SELECT
    raw_table,
    count(id) AS row_count,
    count(id) > 0 AS has_rows,
    count(DISTINCT timestampextraction) AS loads,
    max(timestampextraction) AS last_extraction,
    if(min(count(id)) OVER () > 0, 'incremental', 'foundation') AS run_mode
FROM (SELECT unnest(['raw_pos', 'raw_bank1', 'raw_bank1_cartao', 'raw_bank2', 'raw_bank3']) AS raw_table)
LEFT JOIN all_raw_rows USING (raw_table)
GROUP BY raw_table
