"""Readers and writers: Parquet tables, raw text logs, the stored access table,
file report tables and JDBC report tables."""
