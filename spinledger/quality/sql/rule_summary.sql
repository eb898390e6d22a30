SELECT
    book.*,
    (SELECT count(*) FROM category_catalog WHERE descricao = book.ds_categoria) AS catalog_keys,
    (SELECT count(*) FROM category_overrides WHERE texto_busca = book.ds_categoria) AS overrides
FROM rule_book AS book
