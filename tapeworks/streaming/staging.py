"""Stream landed daily-bar files into the staged bars table exactly once.

The file source logs which files each micro-batch read in the checkpoint, so
a restart never reads a file twice; staged files are moved to an archive
folder outside the inbox.  Each batch appends its
deduplicated rows to ``staging/batch_id=<n>`` and the envelope fields of its
files to a manifest beside it; the staged table as readers see
it is one row per ``(ticker, t)`` over all batches (``read_staged_bars``), so a
record re-sent in a later file still competes with the earlier one.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.functions import epoch_ms_to_second, int32_or_null
from tapeworks.operators.bars import TIE_BREAK_FIELDS
from tapeworks.schemas import BAR_FEED, STAGED_BAR_COLUMNS
from tapeworks.session import files_listed_in_groups, hadoop_path
from tapeworks.sources.feeds import BAR_JSON_OPTIONS, landed_file_names, typed_bar_records
from tapeworks.sources.lake import is_empty_folder, path_exists
from tapeworks.streaming.common import batch_folder, run_to_completion

STAGED_WITH_MS = "ticker string, t bigint, volume double, vwap double, open double, close double, " \
                 "high double, low double, timestamp timestamp, transactions int"

MOVES_AT_ONCE = 16


def staged_rows(records: DataFrame) -> DataFrame:
    """One row per ``(ticker, t)`` (ms), nulls equal: most trades, then largest v, c, h, l, o, vw."""
    return (
        records.withColumn("n32", int32_or_null("n"))
        .groupBy("ticker", "t")
        .agg(F.max(F.struct("n32", *TIE_BREAK_FIELDS)).alias("w"))
        .select(
            "ticker", "t",
            F.col("w.v").alias("volume"), F.col("w.vw").alias("vwap"), F.col("w.o").alias("open"),
            F.col("w.c").alias("close"), F.col("w.h").alias("high"), F.col("w.l").alias("low"),
            F.timestamp_seconds(epoch_ms_to_second("t")).alias("timestamp"),
            F.col("w.n32").alias("transactions"),
        )
    )


def stage_bars_stream(spark: SparkSession, inbox: str, staging: str, checkpoint: str, archive: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream the bar files in ``inbox`` (multi-line JSON envelopes) into ``staging``.

    With ``available_now`` the call ends when all files are staged and moved to
    ``archive``; a call after a stop stages what is left, then moves all of them.  An
    empty inbox has nothing left, so no query is started and None is returned.  A
    query that keeps running moves the files of a batch while it reads later ones.
    """
    if available_now and is_empty_folder(spark, inbox):
        return None
    reader = spark.readStream.schema(BAR_FEED).options(**BAR_JSON_OPTIONS)
    if not available_now:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    envelopes = reader.json(inbox).select(F.col("_metadata.file_name").alias("file_name"), "*")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        staged_rows(typed_bar_records(batch)).write.mode("overwrite").parquet(batch_folder(staging, batch_id))
        batch.select("file_name", "status", "count", F.col("resultsCount").alias("results_count")).write.mode(
            "overwrite"
        ).parquet(batch_folder(manifest_path(staging), batch_id))
        batch.unpersist()

    with files_listed_in_groups(spark):
        query = run_to_completion(envelopes.writeStream.foreachBatch(write_batch), checkpoint, available_now)
    if available_now:
        archive_staged_files(spark, inbox, staging, archive)
    return query


def archive_staged_files(spark: SparkSession, inbox: str, staging: str, archive: str) -> list[str]:
    """Moves the files in ``inbox`` that are staged to ``archive``, each under its own name; returns the names.

    Call it while no stream reads the inbox: a batch that is not committed yet is read again.
    A file whose name is archived already stays where it is.
    """
    if not path_exists(spark, manifest_path(staging)):
        return []
    filesystem, target = hadoop_path(spark, archive)
    filesystem.mkdirs(target)
    staged = landed_file_names(spark, inbox).join(read_staged_files(spark, staging), "file_name", "left_semi")
    names = sorted(row["file_name"] for row in staged.collect())  # names of one run's files
    path = spark._jvm.org.apache.hadoop.fs.Path

    def move(name: str) -> bool:
        destination = path(f"{archive}/{name}")
        return not filesystem.exists(destination) and filesystem.rename(path(f"{inbox}/{name}"), destination)

    # a move is a request to the file system, and most of its time is spent waiting
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        return [name for name, moved in zip(names, pool.map(move, names), strict=True) if moved]


def manifest_path(staging: str) -> str:
    """Folder of the staged-file manifest kept beside a staged bars table."""
    return f"{staging.rstrip('/')}_files"


def read_staged_files(spark: SparkSession, staging: str) -> DataFrame:
    """One row per staged bar file: ``file_name, status, count, results_count``."""
    rows = spark.read.schema("file_name string, status string, count int, results_count int").parquet(
        manifest_path(staging)
    )
    return rows.dropDuplicates(["file_name"])


def read_staged_rows(spark: SparkSession, staging: str, batches: Iterable[int] | None = None) -> DataFrame:
    """Staged rows as the batches (all, or those given) wrote them (a ``(ticker, t)`` may recur across batches).

    Daily winners can be taken straight from these rows -- the latest bar of a
    day over all rows is the latest over the per-key winners -- so a load can
    filter them to its dates before any aggregation.
    """
    rows = spark.read.schema(STAGED_WITH_MS + ", batch_id int").parquet(staging)
    return rows if batches is None else rows.where(F.col("batch_id").isin(list(batches)))


def read_staged_bars(spark: SparkSession, staging: str, up_to_batch: int | None = None) -> DataFrame:
    """The staged bars table: one row per distinct ``(ticker, t)`` over every batch
    (or over batches ``<= up_to_batch``, pruned by folder)."""
    rows = spark.read.schema(STAGED_WITH_MS + ", batch_id int").parquet(staging)
    if up_to_batch is not None:
        rows = rows.where(F.col("batch_id") <= up_to_batch)
    best = F.max(F.struct(F.col("transactions").alias("n32"), F.col("volume").alias("v"),
                          F.col("close").alias("c"), F.col("high").alias("h"), F.col("low").alias("l"),
                          F.col("open").alias("o"), F.col("vwap").alias("vw"))).alias("w")
    # timestamp is derived from the grouping key, so filters on it (and on dates
    # derived from it) can be pushed below the dedupe
    return rows.groupBy("ticker", "t").agg(best).select(
        "ticker",
        F.col("w.v").alias("volume"), F.col("w.vw").alias("vwap"), F.col("w.o").alias("open"),
        F.col("w.c").alias("close"), F.col("w.h").alias("high"), F.col("w.l").alias("low"),
        F.timestamp_seconds(epoch_ms_to_second("t")).alias("timestamp"), F.col("w.n32").alias("transactions"),
    ).select(*STAGED_BAR_COLUMNS)
