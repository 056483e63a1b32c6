"""Data sources and sinks: landing folders, Parquet tables, the warehouse and exports."""
