SELECT
    file_id,
    file_name,
    CASE
        WHEN regexp_matches(lower(file_name), 'bank3') THEN 'bank3_contacorrente'
        WHEN regexp_matches(lower(file_name), 'bank1|contacorrente') THEN 'bank1_contacorrente'
        WHEN regexp_matches(lower(file_name), 'bank2|recebimentos') THEN 'bank2_recebimentos'
    END AS source,
    CASE
        WHEN contains(folder, '/') THEN 'subfolder'
        WHEN regexp_matches(lower(file_name), '\.(crdownload|part|tmp)$') THEN 'unfinished'
        WHEN NOT regexp_matches(lower(file_name), '\.(csv|xlsx?)$') THEN 'unsupported'
        WHEN source IS NULL THEN 'unrouted'
        ELSE 'read'
    END AS decision
FROM landing_files
