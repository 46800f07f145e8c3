"""Table sources: Parquet exports, JDBC reads of the call database."""
