"""Incremental, restartable star-schema loads.

A load run reads the staged tickers and bars and appends to three Parquet
tables under a warehouse folder:

1. ``dim_ticker`` -- tickers the dimension lacks (insert-only, type 0);
2. ``fact_daily_price`` -- facts for the run's new dates (or, with
   ``late='insert'``, for every ``(ticker, date)`` not loaded yet),
   in a folder per date, or sorted by date where a load has many;
3. ``dim_date`` -- the new dates, written last.

``dim_date`` is the commit marker: a run that stops before it is simply run
again.  Each insert is an anti-join on its key against what the table holds,
so the rerun neither duplicates nor loses rows.  The small key sets (new
tickers, new dates) are materialised with ``checkpoint()`` and decide
whether a write happens at all; the fact rows are computed once, inside the
write that appends them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.functions import MARKET_TZ, epoch_second_to_date, file_name_date, on_dates
from tapeworks.operators import bars as B
from tapeworks.operators import listings as L
from tapeworks.operators.warehouse import dim_date_rows, integrity_check
from tapeworks.schemas import BATCH_LEDGER, DIM_TICKER, FACT_COLUMNS
from tapeworks.session import materialize, new_work_dir
from tapeworks.sources.lake import path_exists
from tapeworks.sources.star_tables import DatabaseTables, ParquetTables
from tapeworks.sources.tables import read_table
from tapeworks.streaming.common import batch_folder, staged_batches
from tapeworks.streaming.staging import read_staged_rows, staged_rows

TABLES = ("dim_ticker", "fact_daily_price", "dim_date")

# Runs of the default catch-up load: files named before each cut-off date.
DEFAULT_CUTOFFS = (dt.date(2024, 12, 1),)


def read_warehouse_table(spark: SparkSession, warehouse: str, name: str, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """A warehouse table (of the fact, only ``dates`` if given), or an empty frame of its schema before the first write."""
    return ParquetTables(spark, warehouse).read(name, dates)


def staged_daily_winners(staged_bars: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """One staged bar per ``(ticker, New York date)``: the latest second, then the bar rules."""
    sec = F.unix_seconds("timestamp")
    keyed = staged_bars.where(F.col("ticker").isNotNull() & F.col("timestamp").isNotNull())
    return keyed.select(
        "ticker",
        epoch_second_to_date(sec, tz).alias("trade_date"),
        sec.alias("sec"),
        F.col("transactions").alias("n32"),
        F.col("volume").alias("v"),
        F.col("close").alias("c"),
        F.col("high").alias("h"),
        F.col("low").alias("l"),
        F.col("open").alias("o"),
        F.col("vwap").alias("vw"),
    )


def load_run(spark: SparkSession, staged_tickers: DataFrame, staged_bars: DataFrame,
             warehouse: str | ParquetTables | DatabaseTables, late: str = "drop",
             on_written: Callable[[str], None] | None = None, tz: str = MARKET_TZ,
             keep: Callable[[DataFrame, str], DataFrame] | None = None,
             on_facts: Callable[[DataFrame], None] | None = None) -> dict:
    """One incremental load into ``warehouse``, a folder or a store of tables; returns row counts.

    ``staged_bars`` has the staged-bar columns; a ``(ticker, timestamp)`` may
    occur more than once (rows of several staging batches), since the daily
    winner is a maximum over all of them.

    ``late='drop'`` loads facts only for dates new to ``dim_date`` (bars that
    arrive for a loaded date, and a new ticker's history, are not loaded), so only
    bars not loaded yet need to be given;
    ``late='insert'`` also inserts facts for every ``(ticker, date)`` not yet
    loaded, never replacing a loaded fact.  ``on_written`` is called with each
    table name after its write.  ``keep`` stores the run's new tickers and dates
    before anything is written, by default in the checkpoint folder.
    ``on_facts``, if given, gets the facts the run adds, computed before they are written.
    The result holds the row counts and, under ``dates``, the run's new dates.
    """
    if late not in ("drop", "insert"):
        raise ValueError("late must be 'drop' or 'insert'")
    tables = ParquetTables(spark, warehouse) if isinstance(warehouse, str) else warehouse
    keep = keep or (lambda rows, name: materialize(rows))

    def append(rows: DataFrame, name: str, dates: Iterable[dt.date] | None = None) -> int:
        n = tables.append(rows, name, dates)
        if on_written is not None:
            on_written(name)
        return n

    # what is new is settled before the first write, so that a repeat can tell what the run was to add
    dim_ticker, dim_date = tables.read("dim_ticker"), tables.read("dim_date")
    new_tickers = L.new_dim_tickers(L.build_dim_ticker(_one_per_ticker(staged_tickers)), dim_ticker)
    new_tickers = keep(new_tickers.select(*DIM_TICKER.fieldNames()), "tickers")
    bars = staged_daily_winners(staged_bars, tz)
    new_dates = keep(L.insert_missing(bars.select(F.col("trade_date").alias("date")).distinct(), dim_date, ["date"]), "dates")

    # 1. ticker dimension, insert-only
    new_tickers = L.new_dim_tickers(new_tickers, dim_ticker)
    n_tickers = append(new_tickers, "dim_ticker") if not new_tickers.isEmpty() else 0

    # 2. facts: dates are filtered before the dedupe, so a run touches only its own dates;
    # a calendar's worth of dates at most, which as literals prune the fact's date folders
    dates = [row["date"] for row in new_dates.collect()]
    touched = dates if late == "drop" else [row["trade_date"] for row in bars.select("trade_date").distinct().collect()]
    bars = bars.where(on_dates("trade_date", touched))
    loaded = tables.read("fact_daily_price", touched).select("ticker", "date")
    tickers_now = tables.read("dim_ticker").select("ticker").distinct()
    facts = B.daily_winners(bars).join(tickers_now, "ticker", "left_semi").select(*FACT_COLUMNS)
    facts = facts.join(loaded, ["ticker", "date"], "left_anti").select(*FACT_COLUMNS)
    if on_facts is not None:
        facts = materialize(facts)
        on_facts(facts)
    n_facts = append(facts, "fact_daily_price", touched) if touched else 0

    # 3. date dimension last: its rows mark the run as complete
    missing = L.insert_missing(new_dates, dim_date, ["date"])
    n_dates = append(dim_date_rows(missing), "dim_date") if dates else 0
    return {"new_tickers": n_tickers, "new_facts": n_facts, "new_dates": n_dates, "dates": new_dates}


def _one_per_ticker(staged_tickers: DataFrame) -> DataFrame:
    """Staging holds one row per ticker; repeated appends are tolerated by keeping the newest."""
    return staged_tickers.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.max(F.struct(F.col("last_updated_utc"), F.col("market"), F.col("type"))).alias("w")
    ).select("ticker", F.col("w.market").alias("market"), F.col("w.type").alias("type"))


def run_bounds(cutoffs: Sequence[dt.date]) -> list[tuple]:
    """``[lo, hi)`` file-date bounds of each run; None means open-ended."""
    edges = [None, *cutoffs, None]
    return list(zip(edges[:-1], edges[1:]))


def files_between(df: DataFrame, lo, hi) -> DataFrame:
    """Rows of files dated within the bounds; files without a date belong to the open-ended last run."""
    day = file_name_date("file_name")
    if lo is not None:
        df = df.where(day >= F.lit(lo)) if hi is not None else df.where((day >= F.lit(lo)) | day.isNull())
    if hi is not None:
        df = df.where(day < F.lit(hi))
    return df


def load_in_runs(spark: SparkSession, root: str, warehouse: str, cutoffs: Sequence[dt.date] = DEFAULT_CUTOFFS,
                 late: str = "drop", on_written: Callable[[str], None] | None = None) -> list[dict]:
    """Catch-up load: replay the landing zone into ``warehouse`` as successive runs.

    Run ``i`` stages the listing and bar files named in its date range: its
    bar records are deduplicated and written to ``_staging/bars/batch_id=<i>``
    (replacing that folder on a rerun), and staged tickers gain the winning
    record of tickers staging lacks.  The load then reads the batches that the
    warehouse has not taken yet; those it has are not staged again.  Only ``late='insert'`` reads earlier batches
    again, as they hold the history of tickers listed since.
    """
    staging = f"{warehouse.rstrip('/')}/_staging/bars"
    counts, staged_tickers = [], None
    taken = {row["batch"] for row in read_batch_ledger(spark, warehouse).collect()} if late == "drop" else set()
    for i, bounds in enumerate(run_bounds(cutoffs)):
        staged_tickers = stage_run(spark, root, staging, i, bounds, staged_tickers, stage_bars=i not in taken)
        if late == "drop":
            counts.append(load_new_batches(spark, staged_tickers, staging, warehouse, on_written))
        else:
            counts.append(load_run(spark, staged_tickers, read_staged_rows(spark, staging, range(i + 1)), warehouse, late, on_written))
    return counts


def stage_run(spark: SparkSession, root: str, staging: str, batch: int, bounds: tuple, staged_tickers: DataFrame | None,
              stage_bars: bool = True) -> DataFrame:
    """Stages the files dated within ``bounds`` as one batch, without their bars if told so; returns the tickers staged so far."""
    winners = L.dedupe_tickers(L.flatten_listings(files_between(read_table(spark, root, "listing_files"), *bounds)))
    if stage_bars:
        staged_rows(files_between(read_table(spark, root, "bar_records"), *bounds)).write.mode("overwrite").parquet(batch_folder(staging, batch))
    if staged_tickers is None:
        return winners
    return staged_tickers.unionByName(winners.join(staged_tickers.select("ticker"), "ticker", "left_anti"))


def read_batch_ledger(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per staging batch in the warehouse, with what it added: ``batch, staged_bars, new_tickers, new_dates, facts``."""
    path = f"{warehouse.rstrip('/')}/loaded_batches"
    return spark.read.schema(BATCH_LEDGER).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], BATCH_LEDGER)


def load_new_batches(spark: SparkSession, staged_tickers: DataFrame, staging: str, warehouse: str,
                     on_written: Callable[[str], None] | None = None) -> dict:
    """Loads the staging batches that the batch ledger lacks, then enters them there; returns row counts.

    Facts load for new dates only, so bars of loaded batches need not be read again.
    Batches that wait together are loaded together, and what they add is entered with
    the last of them.  What a load is about to add is stored before it writes: after a
    stop, the next call first completes that load, with the same tickers and dates, and
    the ledger still has its full counts.
    """
    loaded = {row["batch"] for row in read_batch_ledger(spark, warehouse).select("batch").collect()}
    waiting = sorted(set(staged_batches(spark, staging)) - loaded)
    plans = f"{warehouse.rstrip('/')}/_loads"
    stopped = [b for b in waiting if path_exists(spark, batch_folder(plans, b))]
    total = {"new_tickers": 0, "new_facts": 0, "new_dates": 0}
    for last in dict.fromkeys(stopped + waiting[-1:]):
        batches = [b for b in waiting if b <= last and b not in loaded]
        plan = batch_folder(plans, last)

        def keep(rows: DataFrame, name: str) -> DataFrame:
            path = f"{plan}/{name}"
            if not path_exists(spark, f"{path}/_SUCCESS"):
                rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        bars = read_staged_rows(spark, staging, batches)
        run = load_run(spark, staged_tickers, bars, warehouse, on_written=on_written, keep=keep)
        dates = [row["date"] for row in run["dates"].collect()]
        # only a load that was stopped before may have written some of its facts earlier
        facts = read_warehouse_table(spark, warehouse, "fact_daily_price", dates).count() if last in stopped else run["new_facts"]
        added = (spark.read.schema(DIM_TICKER).parquet(f"{plan}/tickers").count(), len(dates), facts)
        sizes = {row["batch_id"]: row["count"] for row in bars.groupBy("batch_id").count().collect()}
        entries = [(b, sizes.get(b, 0), *(added if b == last else (0, 0, 0))) for b in batches]
        spark.createDataFrame(entries, BATCH_LEDGER).coalesce(1).write.mode("append").parquet(f"{warehouse.rstrip('/')}/loaded_batches")
        loaded.update(batches)
        total = {name: n + run[name] for name, n in total.items()}
    return total


def load_batches(spark: SparkSession, root: str, cutoffs: Sequence[dt.date] = (dt.date(2024, 12, 1), dt.date(2024, 12, 31)),
                 warehouse: str | None = None) -> DataFrame:
    """Stage the landing zone in batches cut at ``cutoffs``, load each once it is staged; returns the batch ledger."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    staging, staged_tickers = f"{warehouse}/_staging/bars", None
    for i, bounds in enumerate(run_bounds(cutoffs), 1):
        staged_tickers = stage_run(spark, root, staging, i, bounds, staged_tickers)
        load_new_batches(spark, staged_tickers, staging, warehouse)
    return read_batch_ledger(spark, warehouse)


def load_warehouse(spark: SparkSession, root: str, cutoffs: Sequence[dt.date] = DEFAULT_CUTOFFS,
                   warehouse: str | None = None) -> DataFrame:
    """Load the landing zone into a fresh warehouse in incremental runs; returns the fact table."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    load_in_runs(spark, root, warehouse, cutoffs)
    return read_warehouse_table(spark, warehouse, "fact_daily_price")


def late_fact_insert(spark: SparkSession, root: str, cutoffs: Sequence[dt.date] = DEFAULT_CUTOFFS,
                     warehouse: str | None = None) -> DataFrame:
    """As ``load_warehouse``, but late bars and new tickers' history are inserted, never replacing."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    load_in_runs(spark, root, warehouse, cutoffs, late="insert")
    return read_warehouse_table(spark, warehouse, "fact_daily_price")


def warehouse_integrity_check(spark: SparkSession, root: str, cutoffs: Sequence[dt.date] = DEFAULT_CUTOFFS,
                              warehouse: str | None = None) -> DataFrame:
    """Load in runs, then check unique keys and that every fact has both dimensions."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    load_in_runs(spark, root, warehouse, cutoffs)
    return integrity_check(
        read_warehouse_table(spark, warehouse, "fact_daily_price"),
        read_warehouse_table(spark, warehouse, "dim_ticker"),
        read_warehouse_table(spark, warehouse, "dim_date"),
    )
