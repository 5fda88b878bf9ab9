"""Writers: CSV result folders, Parquet tables, topic messages (JSON or reading lines)."""
