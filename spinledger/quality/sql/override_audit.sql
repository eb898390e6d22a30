SELECT
    (SELECT count(DISTINCT cd_transacao) FROM both_ledgers) AS live_fingerprints,
    count(*) AS overrides,
    tally(cd_transacao IN (SELECT cd_transacao FROM both_ledgers)) AS matched,
    (SELECT count(*) FROM orphan_overrides) AS orphaned
FROM category_overrides
