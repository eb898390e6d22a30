SELECT
    row_number() OVER (ORDER BY nr_prioridade, ds_regex, ds_categoria)::INTEGER AS rule_no,
    nr_prioridade, ds_regex, ds_categoria,
    count(*) AS copies,
    try(regexp_matches('', ds_regex)) IS NOT NULL AND NOT regexp_matches(ds_regex, '\[\[:|\\[ymM]') AS usable
FROM category_rules
GROUP BY nr_prioridade, ds_regex, ds_categoria
