"""Table sources and sinks: named tables, Parquet folders, JDBC and text exports."""
