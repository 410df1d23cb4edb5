"""Ticker-listing operators.

A listing file is one envelope row whose ``results`` array holds ticker
records.  The same symbol recurs in every weekly listing, so most operators
first flatten the envelopes and then keep one winning record per ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions import file_name_date, normalize_code, parse_iso_timestamp
from tapeworks.schemas import TICKER_COLUMNS


def flatten_listings(listing_files: DataFrame) -> DataFrame:
    """One row per element of ``results``, with ``file_name``, ``fetched_at`` and ``idx``.

    ``idx`` is the 0-based position in the array.  A null or empty array gives
    no rows, whatever the page status; repeated records stay separate rows.
    """
    return listing_files.select(
        "file_name", "fetched_at", F.posexplode("results").alias("idx", "r")
    ).select("file_name", "fetched_at", "idx", *[F.col(f"r.{c}").alias(c) for c in TICKER_COLUMNS])


def flatten_tickers(listing_files: DataFrame) -> DataFrame:
    """Listing records exactly as stored, keyed by ``(file_name, idx)``."""
    return flatten_listings(listing_files).select("file_name", "idx", *TICKER_COLUMNS)


def listed_tickers(listing_files: DataFrame) -> DataFrame:
    """Distinct non-null tickers named by any listing record (any status or flag)."""
    return (
        flatten_listings(listing_files)
        .select("ticker")
        .where(F.col("ticker").isNotNull())
        .distinct()
    )


# Fields of a ticker record that are neither its key nor its update time.
_PAYLOAD = [c for c in TICKER_COLUMNS if c not in ("ticker", "last_updated_utc")]


def _newest_record() -> F.Column:
    """Struct whose maximum is the winning record of a ticker."""
    return F.max(
        F.struct(
            parse_iso_timestamp("last_updated_utc").alias("updated"),
            F.col("fetched_at"),
            F.col("file_name"),
            F.col("idx"),
            *[F.col(c) for c in _PAYLOAD],
        )
    ).alias("w")


def dedupe_tickers(records: DataFrame) -> DataFrame:
    """One record per non-null ticker, the most recently updated one winning.

    ``records`` is ``flatten_listings`` output.  Order: latest parsed
    ``last_updated_utc``, then later ``fetched_at``, then larger ``file_name``,
    then later position; nulls lose.  The winner is taken with a ``max`` over
    a struct, an aggregate Spark combines map-side, so a ticker that recurs in
    every listing is reduced before the shuffle.
    """
    return (
        records.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(_newest_record())
        .select(
            "ticker",
            *[F.col(f"w.{c}").alias(c) for c in _PAYLOAD],
            F.col("w.updated").alias("last_updated_utc"),
        )
    )


def _records_by_listing(listing_files: DataFrame) -> DataFrame:
    """The winning record of each ticker on each listing date (``ticker, listing_date, w``)."""
    return (
        flatten_listings(listing_files)
        .withColumn("listing_date", file_name_date("file_name"))
        .where(F.col("ticker").isNotNull() & F.col("listing_date").isNotNull())
        .groupBy("ticker", "listing_date")
        .agg(_newest_record())
    )


def dim_ticker_history(listing_files: DataFrame) -> DataFrame:
    """Ticker dimension with history: one row per run of listings with the same market and type.

    Codes are compared trimmed and in lower case, null as a value of its own.  Listings
    that leave a ticker out end nothing.  ``valid_to`` is the start of the next version,
    null for the newest.
    """
    by_date = Window.partitionBy("ticker").orderBy("listing_date")

    def code(name: str) -> F.Column:
        return F.regexp_replace(normalize_code(f"w.{name}"), r"^\s+|\s+$", "").alias(name)

    listed = _records_by_listing(listing_files).select("ticker", "listing_date", F.struct(code("market"), code("type")).alias("codes"))
    starts = listed.withColumn("before", F.lag("codes").over(by_date)).where(~F.col("codes").eqNullSafe(F.col("before")))
    return starts.select("ticker", "codes.market", "codes.type", F.col("listing_date").alias("valid_from"),
                         F.lead("listing_date").over(by_date).alias("valid_to"))


def ticker_universe_history(listing_files: DataFrame, **universe) -> DataFrame:
    """Whether each ticker is in the universe as of each listing date (``listing_date, ticker, member``).

    A date knows only the files up to it, and a ticker they leave out keeps its last
    record.  The winner up to a date is a running maximum, and each state is repeated
    for the listings until the next one, so tickers never meet all files.
    ``universe`` is passed to ``filter_universe``.
    """
    dates = listing_files.select(file_name_date("file_name").alias("listing_date")).where("listing_date IS NOT NULL").distinct()
    # a row per listing, numbered in one task
    dates = dates.select("listing_date", F.row_number().over(Window.orderBy("listing_date")).alias("n"),
                         F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("last"))
    by_date = Window.partitionBy("ticker").orderBy("n")
    states = (
        _records_by_listing(listing_files).join(dates, "listing_date")
        .select("ticker", "n", F.max("w").over(by_date).alias("w"),
                F.coalesce(F.lead("n").over(by_date) - 1, F.col("last")).alias("until"))
    )
    member = F.coalesce(_in_universe("w.", **universe), F.lit(False))
    return (states.select("ticker", member.alias("member"), F.explode(F.sequence("n", "until")).alias("n"))
            .join(dates, "n").select("listing_date", "ticker", "member"))


def _in_universe(prefix: str = "", exchange: str = "XNYS", market: str = "stocks", active: bool = True) -> F.Column:
    return ((F.col(f"{prefix}primary_exchange") == exchange) & (F.col(f"{prefix}market") == market)
            & (F.col(f"{prefix}active") == F.lit(active)))


def filter_universe(tickers: DataFrame, exchange: str = "XNYS", market: str = "stocks",
                    active: bool = True) -> DataFrame:
    """Active stocks of one exchange; values compare exactly and a null fails."""
    return tickers.where(_in_universe("", exchange, market, active))


def limit_universe(tickers: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` smallest tickers in binary order (a top-n, planned as TakeOrderedAndProject)."""
    return tickers.orderBy("ticker").limit(n)


def build_dim_ticker(tickers: DataFrame) -> DataFrame:
    """Ticker dimension from deduplicated records: lower-cased, untrimmed market and type."""
    return tickers.select(
        "ticker", normalize_code("market").alias("market"), normalize_code("type").alias("type")
    )


def insert_missing(new: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose key ``existing`` lacks: the insert-only rule of staging and dimensions.

    Keys with a null part in ``existing`` match nothing.
    """
    known = existing.select(*keys).dropna().distinct()
    return new.join(known, keys, "left_anti")


def new_dim_tickers(dim_rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Dimension rows whose ticker the existing dimension lacks (insert-only, type 0).

    A ticker already present is left out even if its attributes changed.
    """
    return insert_missing(dim_rows, existing, ["ticker"])


def ticker_attribute_drift(records: DataFrame) -> DataFrame:
    """Tickers whose security type or name changed across listings.

    ``types`` are the distinct trimmed, lower-cased non-null types; ``names``
    counts distinct non-null names.  Only tickers with more than one of
    either are reported, with the first and last fetch time seen.
    """
    per_ticker = (
        records.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.array_sort(F.collect_set(F.lower(F.trim("type")))).alias("types"),
            F.count_distinct("name").alias("names"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return per_ticker.where((F.size("types") > 1) | (F.col("names") > 1)).select(
        "ticker", "types", "names", "first_seen", "last_seen"
    )


# Rule names of listing validation, in reporting order.
LISTING_RULES = ("null_ticker", "padded_text", "bad_update_time", "null_active")


def listing_failures(records: DataFrame) -> DataFrame:
    """Records with the names of the rules they fail, in rule order (empty array: valid)."""
    def padded(c):
        return F.col(c).rlike(r"^\s|\s$")

    checks = [
        ("null_ticker", F.col("ticker").isNull()),
        ("padded_text", F.coalesce(padded("ticker"), F.lit(False))
         | F.coalesce(padded("market"), F.lit(False))
         | F.coalesce(padded("type"), F.lit(False))),
        ("bad_update_time", F.col("last_updated_utc").isNotNull()
         & parse_iso_timestamp("last_updated_utc").isNull()),
        ("null_active", F.col("active").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return records.withColumn("reasons", reasons)


def validate_listings(records: DataFrame) -> DataFrame:
    """Quarantine rows: ``file_name``, ``idx`` and the failing rule names."""
    return (
        listing_failures(records)
        .where(F.size("reasons") > 0)
        .select("file_name", "idx", "reasons")
    )


def valid_listings(records: DataFrame) -> DataFrame:
    """Records that pass every listing rule, for staging."""
    return listing_failures(records).where(F.size("reasons") == 0).drop("reasons")


# Listing page names: tickers_<date>_<shard>_p<page>.json, a second save ends in -<n>.json.
_PAGE_NAME = r"^tickers_(\d{4}-\d{2}-\d{2})_([^_]+)_p(\d+)(-\d+)?\.json$"


def listing_page_audit(listing_files: DataFrame) -> DataFrame:
    """Per listing page: its listing date, shard and page number, stated against present
    records, whether it is a second save of a page, and whether the page its ``next_url``
    points to was landed (same date and shard, next page number)."""
    pages = listing_files.select(
        "file_name",
        F.try_to_date(F.regexp_extract("file_name", _PAGE_NAME, 1), "yyyy-MM-dd").alias("listing_date"),
        F.nullif(F.regexp_extract("file_name", _PAGE_NAME, 2), F.lit("")).alias("shard"),
        F.nullif(F.regexp_extract("file_name", _PAGE_NAME, 3), F.lit("")).cast("int").alias("page"),
        "status",
        F.col("count").alias("stated_count"),
        F.greatest(F.coalesce(F.size("results"), F.lit(0)), F.lit(0)).cast("int").alias("records"),
        F.col("file_name").rlike(r"-\d+\.json$").alias("resaved"),
        F.col("next_url").isNotNull().alias("has_next"),
    )
    landed = pages.select(
        "listing_date", "shard", (F.col("page") - 1).alias("page"), F.lit(True).alias("next_landed")
    ).where(F.col("page").isNotNull()).distinct()
    return pages.join(landed, ["listing_date", "shard", "page"], "left").select(
        "file_name", "listing_date", "shard", "page", "status", "stated_count", "records",
        (F.col("stated_count").isNotNull() & (F.col("stated_count") != F.col("records"))).alias("count_mismatch"),
        "resaved",
        (~F.col("has_next") | F.coalesce("next_landed", F.lit(False))).alias("next_page_present"),
    )


def ticker_lifecycle(records: DataFrame, fact: DataFrame) -> DataFrame:
    """Per listed ticker: first and last listing date seen, listings it appears in, the
    first listing date that marks it inactive, and fact rows dated after that date.

    Listing dates come from the page names; the fact side is reduced to one
    row per ticker per date before the join, so the join is ticker-keyed and small.
    """
    dated = records.where(F.col("ticker").isNotNull()).withColumn(
        "listing_date", F.try_to_date(F.regexp_extract("file_name", _PAGE_NAME, 1), "yyyy-MM-dd")
    )
    per_ticker = dated.groupBy("ticker").agg(
        F.min("listing_date").alias("first_listed"),
        F.max("listing_date").alias("last_listed"),
        F.count_distinct("listing_date").alias("listings"),
        F.min(F.when(F.col("active") == F.lit(False), F.col("listing_date"))).alias("inactive_since"),
    )
    after = (
        fact.select("ticker", "date")
        .join(per_ticker.where(F.col("inactive_since").isNotNull()).select("ticker", "inactive_since"), "ticker")
        .where(F.col("date") > F.col("inactive_since"))
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("bars_after_inactive"))
    )
    return per_ticker.join(after, "ticker", "left").select(
        "ticker", "first_listed", "last_listed", "listings", "inactive_since",
        F.when(F.col("inactive_since").isNotNull(), F.coalesce("bars_after_inactive", F.lit(0)))
        .cast("bigint").alias("bars_after_inactive"),
    )
