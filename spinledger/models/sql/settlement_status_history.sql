WITH marked AS (
    SELECT
        *,
        row_number() OVER arrival AS version_no,
        row_number() OVER arrival = 1 OR ultimostatus IS DISTINCT FROM lag(ultimostatus) OVER arrival AS opens
    FROM landed_settlements
    WHERE stoneid IS NOT NULL
    WINDOW arrival AS (PARTITION BY stoneid, noparcela ORDER BY timestampextraction, raw_id)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY stoneid, noparcela ORDER BY version_no)::INTEGER AS period_no
    FROM marked
),
periods AS (
    SELECT *, min(timestampextraction) OVER span AS valid_from, count(*) OVER span AS versions
    FROM numbered
    WINDOW span AS (PARTITION BY stoneid, noparcela, period_no)
    QUALIFY version_no = max(version_no) OVER span
)
SELECT
    stoneid, noparcela, period_no, ultimostatus, valid_from,
    lead(valid_from) OVER history AS valid_to,
    lead(valid_from) OVER history IS NULL AS is_current,
    versions, documento, bandeira, produto, datavenda, datavencimento,
    cents(valorbruto) AS gross,
    cents(valorliquido) AS net
FROM periods
WINDOW history AS (PARTITION BY stoneid, noparcela ORDER BY period_no)
