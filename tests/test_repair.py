"""Loading missing days, reconciling facts, loading by batch and into a database, on small feeds made up for the tests."""

import datetime as dt

import pytest

from tapeworks.operators import listings as L
from tapeworks.plans import warehouse as WH
from tapeworks.schemas import BAR_RECORDS, TICKER_FEED
from tapeworks.session import new_work_dir
from tapeworks.streaming.staging import staged_rows

LISTING_SCHEMA = "file_name string, fetched_at timestamp, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TICKER_FEED.fields)


def noon(date):
    return int(dt.datetime.fromisoformat(f"{date}T17:00:00+00:00").timestamp() * 1000)


def bar(file_date, ticker, date, n=1, close=1.0):
    return (f"daily_agg_{file_date}_000.json", 0, ticker, 1.0, 1.0, 1.0, close, 1.0, 1.0, noon(date), n, None)


def listing(spark, *tickers):
    records = [(t, None, "stocks", "us", "XNYS", "CS", True, "usd", None, None, None, None) for t in tickers]
    return spark.createDataFrame([("tickers_2024-01-01_000_p01.json", dt.datetime(2024, 1, 1), records, "OK", "r", len(records), None)], LISTING_SCHEMA)


def facts(spark, warehouse):
    rows = WH.read_warehouse_table(spark, warehouse, "fact_daily_price").select("ticker", "date", "close").collect()
    return sorted((r.ticker, r.date.isoformat(), r.close) for r in rows)


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_after", ["dim_ticker", "fact_daily_price", "dim_date"])
def test_a_stopped_batch_is_completed_with_full_counts(spark, stop_after):
    work = new_work_dir(spark, "test")
    warehouse, staging = f"{work}/warehouse", f"{work}/bars"
    tickers = L.dedupe_tickers(L.flatten_listings(listing(spark, "A", "B")))

    def stage(batch, *bars):
        staged_rows(spark.createDataFrame(list(bars), BAR_RECORDS)).write.parquet(f"{staging}/batch_id={batch}")

    def stop(table):
        if table == stop_after:
            raise Stop

    stage(0, bar("2024-01-02", "A", "2024-01-02"), bar("2024-01-02", None, "2024-01-02"), bar("2024-01-02", "X", "2024-01-02"))
    with pytest.raises(Stop):
        WH.load_new_batches(spark, tickers, staging, warehouse, on_written=stop)
    stage(1, bar("2024-01-03", "B", "2024-01-03"), bar("2024-01-03", "B", "2024-01-02"))
    WH.load_new_batches(spark, tickers, staging, warehouse)
    assert sorted(map(tuple, WH.read_batch_ledger(spark, warehouse).collect())) == [(0, 3, 2, 1, 1), (1, 2, 0, 1, 1)]
    assert facts(spark, warehouse) == [("A", "2024-01-02", 1.0), ("B", "2024-01-03", 1.0)]
    assert WH.load_new_batches(spark, tickers, staging, warehouse) == {"new_tickers": 0, "new_facts": 0, "new_dates": 0}
