"""Input sources: Parquet tables and message topics, read in batch or streaming mode."""
