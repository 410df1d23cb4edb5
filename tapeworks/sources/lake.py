"""Lake sinks: dated exports, versioned snapshots, published tables, catalog tables.

All writes are Parquet.  There is no table format with transactions here,
so each sink is made repeatable instead: exports append only rows whose key
was never exported, snapshots are written as a new version folder, and published
tables are replaced whole by a copy that readers switch to once it is complete.  Rows about to be written
are first materialised with ``checkpoint()`` so that a plan never reads the
folder it writes to.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeworks.functions import date_string
from tapeworks.session import hadoop_path, materialize


logger = logging.getLogger(__name__)


def path_exists(spark: SparkSession, path: str) -> bool:
    filesystem, found = hadoop_path(spark, path)
    return filesystem.exists(found)


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and has no file in it."""
    filesystem, found = hadoop_path(spark, path)
    return filesystem.exists(found) and not filesystem.listStatusIterator(found).hasNext()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    filesystem, found = hadoop_path(spark, path)
    if not filesystem.exists(found):
        return []
    return [entry.getPath().getName() for entry in filesystem.listStatus(found) if entry.isDirectory()]


def export_schema(df: DataFrame, partition: str = "run_date") -> T.StructType:
    """Schema of an export of ``df``: dates as text plus the string partition column."""
    fields = [
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.DateType) else f.dataType)
        for f in df.schema.fields
    ]
    return T.StructType(fields + [T.StructField(partition, T.StringType())])


def _as_export(df: DataFrame) -> DataFrame:
    return df.select(
        *[date_string(f.name).alias(f.name) if isinstance(f.dataType, T.DateType) else F.col(f.name)
          for f in df.schema.fields]
    )


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back; the run-date partition keeps its text type."""
    return spark.read.schema(schema).parquet(path)


def export_increment(df: DataFrame, path: str, run_date: str, keys: list[str]) -> int:
    """Append a run's rows to ``path/run_date=<run_date>``, dates written as ``yyyy-MM-dd``.

    Rows whose key was exported before, under whatever run date, are skipped: a
    repeated export adds no duplicates, also if an interrupted run is repeated on
    a later day, and an empty increment deletes nothing.  Returns the number of
    rows appended.
    """
    spark = df.sparkSession
    rows = materialize(_as_export(df).dropDuplicates(keys))
    if path_exists(spark, path):
        present = read_export(spark, path, export_schema(df))
        if "date" in keys:  # only exports of the same dates can hold the rows
            first, last = rows.agg(F.min("date"), F.max("date")).first()
            present = present.where(F.col("date").between(first, last))
        rows = materialize(rows.join(present.select(*keys), keys, "left_anti"))
    n = rows.count()
    if n:
        rows.withColumn("run_date", F.lit(run_date)).write.mode("append").partitionBy("run_date").parquet(path)
    return n


_VERSION = re.compile(r"^version=(\d+)$")


def latest_version(path: str) -> int | None:
    """Highest ``version=<n>`` folder under ``path``, or None when there is none."""
    versions = [int(m.group(1)) for d in list_dirs(SparkSession.getActiveSession(), path) if (m := _VERSION.match(d))]
    return max(versions) if versions else None


def read_latest_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    v = latest_version(path)
    if v is None:
        return None
    return spark.read.schema(schema).parquet(f"{path}/version={v}")


def write_new_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next ``version=<n>`` folder under ``path``; returns its location."""
    v = latest_version(path)
    target = f"{path}/version={0 if v is None else v + 1}"
    df.write.mode("errorifexists").parquet(target)
    return target


def union_distinct(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union by column name, then one row per distinct whole row (nulls compare equal)."""
    return old.unionByName(new, allowMissingColumns=True).distinct()


def merge_snapshot(current: DataFrame, previous: DataFrame, versions_path: str) -> DataFrame:
    """Merge ``current`` into ``previous`` (whole-row distinct) and store it as a new version.

    Returns the merged snapshot read back from the written version.
    """
    merged = union_distinct(previous.select(*current.columns), current)
    target = write_new_version(merged, versions_path)
    return current.sparkSession.read.schema(merged.schema).parquet(target)


# A published dataset has up to two copies; readers take the one completed last.
COPIES = ("copy-a", "copy-b")


def published_copy(spark: SparkSession, lake_root: str, name: str) -> str | None:
    """Folder of the newest complete copy of a published dataset, or None if there is none.

    Spark marks a folder as complete after its last file, so the mark switches readers
    to a new copy at once, and a copy that failed half-way is never read.
    """
    complete = []
    for copy in COPIES:
        filesystem, mark = hadoop_path(spark, f"{lake_root.rstrip('/')}/{name}/{copy}/_SUCCESS")
        if filesystem.exists(mark):
            complete.append((filesystem.getFileStatus(mark).getModificationTime(), copy))
    return f"{lake_root.rstrip('/')}/{name}/{max(complete)[1]}" if complete else None


def publish_tables(tables: dict[str, DataFrame], lake_root: str,
                   partition_by: dict[str, list[str]] | None = None,
                   order_by: dict[str, list[str]] | None = None) -> DataFrame:
    """Publish each dataset under ``lake_root/<name>``, replacing what readers find there.

    ``partition_by`` names the columns that a dataset gets folders by, ``order_by`` those
    that its rows are spread over the files and sorted by.

    The new copy is written beside the current one, in place of the copy before that.
    A write that fails leaves the current copy complete and readable, logs its cause,
    and does not stop the other datasets.  Returns one status row per dataset:
    ``dataset``, ``status`` ('ok' or 'failed') and ``rows`` read back.
    """
    partition_by, order_by = partition_by or {}, order_by or {}
    report = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        current = published_copy(spark, lake_root, name)
        target = f"{lake_root.rstrip('/')}/{name}/{COPIES[1] if current and current.endswith(COPIES[0]) else COPIES[0]}"
        parts = partition_by.get(name, [])
        order = [*parts, *order_by.get(name, [])]
        try:
            if order:
                df = df.repartitionByRange(*order).sortWithinPartitions(*order)
            df.write.mode("overwrite").partitionBy(*parts).parquet(target)
            report.append((name, "ok", spark.read.parquet(target).count()))
        except Exception:
            logger.exception("publishing %s to %s failed; readers keep the earlier copy", name, target)
            report.append((name, "failed", None))
    return spark.createDataFrame(report, "dataset string, status string, rows bigint")


def register_external_tables(spark: SparkSession, lake_root: str, names: list[str],
                             database: str = "lake") -> DataFrame:
    """Register the current copy of each published dataset as an external Parquet table ``database.name``.

    Partition folders are discovered with ``recoverPartitions``.  Registering
    again changes nothing; a table that points elsewhere, or whose folder is partitioned
    otherwise by now, is made anew (dropping an external table keeps its files).  Returns ``table_name, rows``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = []
    for name in names:
        location = published_copy(spark, lake_root, name)
        if location is None:
            raise FileNotFoundError(f"{lake_root} has no complete copy of {name}")
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified):
            described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
            current = [r.data_type for r in described if r.col_name == "Location"]
            moved = not current or current[0].rstrip("/").removeprefix("file:") != location.removeprefix("file:")
            has_folders = any("=" in folder for folder in list_dirs(spark, location))
            if moved or has_folders != any(r.col_name == "# Partition Information" for r in described):
                spark.sql(f"DROP TABLE {qualified}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{location}'")
        if spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = '# Partition Information'").count():
            spark.catalog.recoverPartitions(qualified)
        # the folder may have been replaced since the table was registered: drop cached listings
        spark.catalog.refreshTable(qualified)
        counts.append((name, spark.sql(f"SELECT count(*) AS n FROM {qualified}").first()["n"]))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
