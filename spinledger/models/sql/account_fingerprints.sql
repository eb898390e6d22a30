SELECT ds_banco, dt_transacao, vl_transacao, canonical_text, cd_transacao
FROM fingerprinted_accounts
