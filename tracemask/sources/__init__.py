"""Sources and sinks: Parquet tables, text folders, saved pick lists."""
