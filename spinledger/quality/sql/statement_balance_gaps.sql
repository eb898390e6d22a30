WITH lines AS MATERIALIZED (
    SELECT
        row_number() OVER () AS line_no, datatransacao, documento, historico,
        try_cast(cents(saldo) + cents(coalesce(debito, 0)) - cents(coalesce(credito, 0)) AS DECIMAL(18, 2)) AS opening,
        cents(saldo) AS closing
    FROM silver_bank1
    WHERE saldo IS NOT NULL
)
SELECT * EXCLUDE (line_no)
FROM lines AS own
WHERE NOT EXISTS (
    FROM lines AS other
    WHERE other.closing = own.opening AND other.line_no <> own.line_no
        AND own.datatransacao - other.datatransacao BETWEEN 0 AND 31
)
