"""Sources and sinks: Parquet tables, legacy CSV, label exports, snapshots and JDBC."""
