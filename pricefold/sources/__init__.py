"""Sources and sinks: zip archives, quote CSV, Parquet datasets and JDBC tables."""
