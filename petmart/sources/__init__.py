"""Sources and sinks: Parquet tables, landing CSV files, JDBC and sorted publishing."""
