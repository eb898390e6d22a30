"""Read-only data quality checks and audits for raw records, gold tables, rules and overrides."""
