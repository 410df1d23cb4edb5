"""Streaming jobs: brute-force agreement, order independence and restart without double counting."""

import os
import tempfile

import pandas as pd
import pytest
from tapeworks.schemas import BAR_RECORDS
from tapeworks.streaming import staging


def _rows():
    # (file_name, pos, ticker, v, vw, o, c, h, l, t, n, otc); times are 2024-01-02/03 New York.
    day1 = 1704171600000  # 2024-01-02 00:00 New York
    day2 = day1 + 86_400_000
    return [
        ("f2", 0, "AAA", 100.0, 1.0, 1.0, 2.0, 2.0, 1.0, day2, 10, None),
        ("f1", 0, "AAA", 50.0, 1.0, 1.0, 1.5, 2.0, 1.0, day1, 5, None),
        ("f1", 1, "AAA", 60.0, 1.0, 1.0, 1.6, 2.0, 1.0, day1 + 400, 7, None),  # same second, more trades
        ("f3", 0, "AAA", 40.0, 1.0, 1.0, 9.9, 9.9, 1.0, day1, 3, None),  # late and losing: changes nothing
        ("f3", 1, "BBB", 10.0, 1.0, 1.0, 3.0, 3.0, 1.0, day1, 2, None),  # late for its day: still counts
        ("f3", 2, None, 10.0, 1.0, 1.0, 3.0, 3.0, 1.0, day1, 2, None),
        ("f3", 3, "CCC", 10.0, 1.0, 1.0, 3.0, 3.0, 1.0, None, 2, None),
    ]


def _land_in_batches(spark, rows, order):
    folder = tempfile.mkdtemp(prefix="bars-", dir="/tmp")
    for i, name in enumerate(order):
        part = [r for r in rows if r[0] == name]
        spark.createDataFrame(part, BAR_RECORDS).coalesce(1).write.parquet(f"{folder}/batch{i}")
    return folder


def test_a_streamed_bar_file_is_read_once_not_once_per_number(spark):
    from tests.test_sinks import bytes_read, one_bar_file

    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    os.mkdir(f"{work}/bars")
    size, before = one_bar_file(f"{work}/bars", 2000), bytes_read(spark)
    staging.stage_bars_stream(spark, f"{work}/bars", f"{work}/staged", f"{work}/checkpoint", f"{work}/archive")
    assert bytes_read(spark) - before < 10 * size
    assert staging.read_staged_bars(spark, f"{work}/staged").count() == 2000


def test_staged_files_are_archived_several_at_once(spark, monkeypatch):
    from threading import Barrier

    from tests.test_sinks import one_bar_file

    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    os.mkdir(f"{work}/bars")
    one_bar_file(f"{work}/bars", 3)
    with open(f"{work}/bars/daily_agg_2024-01-03_000.json", "w") as f:
        f.write('{"status": "OK", "results": []}')
    both_move = Barrier(2, timeout=30)  # opens once two moves wait at it

    class SlowStore:
        def mkdirs(self, path):
            os.makedirs(path.toString(), exist_ok=True)

        def exists(self, path):
            return os.path.exists(path.toString())

        def rename(self, source, destination):
            both_move.wait()
            os.rename(source.toString(), destination.toString())
            return True

    monkeypatch.setattr(staging, "hadoop_path", lambda spark, path: (SlowStore(), spark._jvm.org.apache.hadoop.fs.Path(path)))
    staging.stage_bars_stream(spark, f"{work}/bars", f"{work}/staged", f"{work}/checkpoint", f"{work}/archive")
    assert os.listdir(f"{work}/bars") == []
    assert sorted(os.listdir(f"{work}/archive")) == ["daily_agg_2024-01-02_000.json", "daily_agg_2024-01-03_000.json"]


def test_an_empty_inbox_starts_no_query(spark):
    from tapeworks.session import new_work_dir
    from tapeworks.sources.lake import path_exists

    inbox, work = new_work_dir(spark, "inbox"), new_work_dir(spark, "test")
    assert staging.stage_bars_stream(spark, inbox, f"{work}/staged", f"{work}/checkpoint", f"{work}/archive") is None
    assert not path_exists(spark, f"{work}/checkpoint")
