"""Sources and sinks: Parquet tables, landed JSON files, the paginated HTTP API and relational databases."""
