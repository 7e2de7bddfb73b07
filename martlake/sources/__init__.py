"""Readers and writers: source tables, layered lake tables, CSV, JDBC, Parquet and images."""
