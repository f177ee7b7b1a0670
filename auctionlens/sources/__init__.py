"""Table sources and sinks: Parquet tables, CSV files and versioned histories."""
