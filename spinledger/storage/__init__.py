"""Table storage: Parquet directories on the cluster file system, and a database for dashboards."""
