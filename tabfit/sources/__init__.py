"""I/O for Parquet tables, CSV files, scratch space and transactional tables."""
