"""Feed files, exports, snapshots, publishing and catalog tables on temporary folders."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from tapeworks.sources import lake


def _tmp():
    return tempfile.mkdtemp(prefix="sink-", dir="/tmp")


def bytes_read(spark) -> int:
    return sum(found.getBytesRead() for found in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())


def one_bar_file(folder: str, records: int = 500) -> int:
    """Writes a bar file of made-up records; returns its size."""
    bars = ",\n".join(f'{{"T": "A{i}", "v": {i}.5, "vw": 1.25, "o": 1.0, "c": 2.0, "h": 3.0, "l": 0.5, "t": {1704229200000 + i}, "n": {i}}}' for i in range(records))
    with open(f"{folder}/daily_agg_2024-01-02_000.json", "w") as f:
        f.write(f'{{"status": "OK", "results": [\n{bars}\n]}}\n')
    return os.path.getsize(f.name)


def test_export_repeat_keeps_rows_and_adds_no_duplicates(spark):
    path = _tmp()
    df = spark.createDataFrame([("AAA", dt.date(2024, 1, 2), 1.0)], "ticker string, date date, close double")
    assert lake.export_increment(df, path, "2025-01-02", ["ticker", "date"]) == 1
    assert lake.export_increment(df.limit(0), path, "2025-01-02", ["ticker", "date"]) == 0
    assert lake.export_increment(df, path, "2025-01-02", ["ticker", "date"]) == 0
    back = lake.read_export(spark, path, lake.export_schema(df)).collect()
    assert [(r.ticker, r.date, r.run_date) for r in back] == [("AAA", "2024-01-02", "2025-01-02")]


def test_snapshot_merge_keeps_whole_row_differences(spark):
    versions = _tmp() + "/snap"
    old = spark.createDataFrame([("AAA", "stocks", "cs"), ("AAA", "stocks", "cs")], "ticker string, market string, type string")
    new = spark.createDataFrame([("AAA", "stocks", "cs"), ("AAA", "stocks", "etf"), (None, None, None)],
                                "ticker string, market string, type string")
    merged = lake.merge_snapshot(new, old, versions)
    assert merged.count() == 3
    assert lake.latest_version(versions) == 0


def test_publish_continues_after_a_failed_dataset(spark):
    root = _tmp()
    good = spark.range(3).withColumnRenamed("id", "x")
    bad = spark.range(3).select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))
    report = {r.dataset: (r.status, r.rows) for r in lake.publish_tables({"a": good, "b": bad, "c": good}, root).collect()}
    assert report == {"a": ("ok", 3), "b": ("failed", None), "c": ("ok", 3)}


def test_readers_keep_the_earlier_copy_when_a_publish_fails(spark, caplog):
    root = _tmp()

    def found():
        return sorted(r.x for r in spark.read.parquet(lake.published_copy(spark, root, "a")).collect())

    assert lake.published_copy(spark, root, "a") is None
    first, second = (spark.createDataFrame([(x,) for x in xs], "x long").repartition(4) for xs in ([1, 2], [3, 4, 5]))
    failing = second.select(F.when(F.col("x") == 5, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("x")).cast("long").alias("x"))
    assert [r.status for r in lake.publish_tables({"a": first}, root).collect()] == ["ok"] and found() == [1, 2]
    assert [r.status for r in lake.publish_tables({"a": failing}, root).collect()] == ["failed"] and found() == [1, 2]
    assert "made-up failure" in caplog.text
    for _ in range(2):
        lake.publish_tables({"a": second}, root)
        assert found() == [3, 4, 5]


def test_an_exported_key_is_not_exported_under_another_run_date(spark):
    path = _tmp()
    rows = [("AAA", dt.date(2024, 1, 2), 1.0), ("BBB", dt.date(2024, 1, 3), 1.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    assert lake.export_increment(df.limit(1), path, "2025-01-02", ["ticker", "date"]) == 1
    assert lake.export_increment(df, path, "2025-01-03", ["ticker", "date"]) == 1


def test_registering_partitioned_tables_twice(spark):
    root = _tmp()
    df = spark.createDataFrame([("AAA", dt.date(2024, 1, 2)), ("BBB", dt.date(2024, 1, 3))], "ticker string, date date")
    lake.publish_tables({"fact_daily_price": df}, root, {"fact_daily_price": ["date"]})
    first = lake.register_external_tables(spark, root, ["fact_daily_price"], "test_lake").collect()
    again = lake.register_external_tables(spark, root, ["fact_daily_price"], "test_lake").collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again] == [("fact_daily_price", 2)]
