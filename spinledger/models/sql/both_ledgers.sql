SELECT 'account' AS source, * FROM fingerprinted_accounts
UNION ALL BY NAME
SELECT 'card' AS source, 'bank1' AS ds_banco, vl_transacao > 0 AS fl_debito, * FROM card_ledger
