"""Declared schemas of the feeds and of the warehouse tables.

The JSON feeds are always read with these schemas, never inferred, so an
unknown key is ignored and a type mismatch gives a null instead of a new
column type.
"""

from pyspark.sql import types as T

# Fields of one ticker record inside a listing envelope, in feed order.
TICKER_RECORD_FIELDS = [
    ("ticker", T.StringType()),
    ("name", T.StringType()),
    ("market", T.StringType()),
    ("locale", T.StringType()),
    ("primary_exchange", T.StringType()),
    ("type", T.StringType()),
    ("active", T.BooleanType()),
    ("currency_name", T.StringType()),
    ("cik", T.StringType()),
    ("composite_figi", T.StringType()),
    ("share_class_figi", T.StringType()),
    ("last_updated_utc", T.StringType()),
]
TICKER_COLUMNS = [name for name, _ in TICKER_RECORD_FIELDS]

TICKER_RECORD = T.StructType([T.StructField(n, t) for n, t in TICKER_RECORD_FIELDS])

# A listing file: one envelope with the records in ``results``.
TICKER_FEED = T.StructType(
    [
        T.StructField("results", T.ArrayType(TICKER_RECORD)),
        T.StructField("status", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("next_url", T.StringType()),
    ]
)

# A bar record has keys ``T`` (symbol) and ``t`` (epoch ms) that differ only
# in case.  A struct with both needs a case-sensitive session, so records are
# read as string maps and typed afterwards (see ``sources.feeds``).
BAR_FEED = T.StructType(
    [
        T.StructField("results", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        T.StructField("status", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("resultsCount", T.IntegerType()),
    ]
)

# Declared types of the bar record keys.
BAR_RECORD_TYPES = [
    ("T", T.StringType()),
    ("v", T.DoubleType()),
    ("vw", T.DoubleType()),
    ("o", T.DoubleType()),
    ("c", T.DoubleType()),
    ("h", T.DoubleType()),
    ("l", T.DoubleType()),
    ("t", T.LongType()),
    ("n", T.IntegerType()),
]

STAGED_TICKERS = T.StructType(
    [T.StructField(n, t) for n, t in TICKER_RECORD_FIELDS[:-1]]
    + [T.StructField("last_updated_utc", T.TimestampType())]
)

STAGED_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("vwap", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("transactions", T.IntegerType()),
    ]
)
STAGED_BAR_COLUMNS = STAGED_BARS.fieldNames()

DIM_TICKER = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("ticker", "market", "type")]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("weekyear", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("day", T.IntegerType()),
    ]
)
DIM_DATE_COLUMNS = DIM_DATE.fieldNames()

FACT_DAILY_PRICE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("vwap", T.DoubleType()),
        T.StructField("transactions", T.IntegerType()),
    ]
)
FACT_COLUMNS = FACT_DAILY_PRICE.fieldNames()

FILE_LEDGER = T.StructType([T.StructField("filename", T.StringType())])
DATE_LEDGER = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("ingestion_date", T.DateType())]
)
# Staging batches a warehouse has loaded, with the rows that each of them added.
BATCH_LEDGER = T.StructType(
    [T.StructField("batch", T.IntegerType())]
    + [T.StructField(n, T.LongType()) for n in ("staged_bars", "new_tickers", "new_dates", "facts")]
)

# The bar_records table of a landing zone: one row per record of a bar file.
BAR_RECORDS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("vw", T.DoubleType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("t", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("otc", T.BooleanType()),
    ]
)
