"""Readers and writers: Parquet tables, delimited raw files, registry snapshots."""

from collectorlink.sources.tables import read_table

__all__ = ["read_table"]
