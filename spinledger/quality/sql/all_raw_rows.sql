SELECT 'raw_pos' AS raw_table, * FROM raw_pos
UNION ALL BY NAME SELECT 'raw_bank1' AS raw_table, * FROM raw_bank1
UNION ALL BY NAME SELECT 'raw_bank1_cartao' AS raw_table, * FROM raw_bank1_cartao
UNION ALL BY NAME SELECT 'raw_bank2' AS raw_table, * FROM raw_bank2
UNION ALL BY NAME SELECT 'raw_bank3' AS raw_table, * FROM raw_bank3
