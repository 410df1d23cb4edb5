"""Sources and sinks: raw tables, JSON feeds, JDBC and the Parquet lake."""

from tapeworks.sources.tables import read_table

__all__ = ["read_table"]
