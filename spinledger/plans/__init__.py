"""Batch jobs that update the warehouse: extraction planning, raw ingestion and downstream layer rebuilds."""
