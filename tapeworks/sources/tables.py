"""Readers for the raw tables of a market-data landing zone.

A landing zone is a folder holding one Parquet dataset per table:

* ``listing_files`` -- one row per landed ticker-listing page, records in ``results``
* ``bar_files`` -- one row per landed daily-bar envelope
* ``bar_records`` -- one row per bar record of a bar file
* ``loaded_files`` -- ledger of listing files already staged
* ``loaded_dates`` -- ledger of trading days already extracted
* ``ticker_snapshot`` -- ticker dimension exported by an earlier run
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "listing_files",
    "bar_files",
    "bar_records",
    "loaded_files",
    "loaded_dates",
    "ticker_snapshot",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a landing-zone folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the landing zone; Spark prunes unused columns at the scan."""
    return spark.read.parquet(table_path(root, name))
