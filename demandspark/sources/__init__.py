"""Readers and writers: Parquet tables, CSV exports, JDBC, parameter sheets and stage tables."""
