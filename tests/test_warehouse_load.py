"""Incremental loads against their stated results, plus rerun and integrity invariants."""

import datetime as dt
import os
import tempfile

import pytest

from tapeworks.operators.warehouse import integrity_check
from tapeworks.plans import warehouse as WH
from tapeworks.plans.reference_sql import LATE_FACT_INSERT_SQL, LOAD_WAREHOUSE_SQL
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_two_run_load_matches_statement(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same_rows(WH.load_warehouse(spark, root), duckdb_rows(root, LOAD_WAREHOUSE_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_insert_matches_statement(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same_rows(WH.late_fact_insert(spark, root), duckdb_rows(root, LATE_FACT_INSERT_SQL))


def test_rerun_adds_nothing_and_schema_is_consistent(spark, sf0001):
    warehouse = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    first = WH.load_in_runs(spark, sf0001, warehouse)
    assert first[0]["new_facts"] > 0
    staged = set(spark.read.parquet(f"{warehouse}/_staging/bars").inputFiles())
    again = WH.load_in_runs(spark, sf0001, warehouse)
    assert set(spark.read.parquet(f"{warehouse}/_staging/bars").inputFiles()) == staged  # loaded batches are not staged again
    assert all((c["new_tickers"], c["new_facts"], c["new_dates"]) == (0, 0, 0) for c in again)
    check = integrity_check(
        WH.read_warehouse_table(spark, warehouse, "fact_daily_price"),
        WH.read_warehouse_table(spark, warehouse, "dim_ticker"),
        WH.read_warehouse_table(spark, warehouse, "dim_date"),
    ).first()
    assert check["facts"] > 0
    assert [check[c] for c in check.asDict() if c != "facts"] == [0] * 5


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_at", [(0, "dim_ticker"), (0, "fact_daily_price"), (1, "fact_daily_price")])
def test_interrupted_load_recovers(spark, sf0001, stop_at):
    clean = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    WH.load_in_runs(spark, sf0001, clean)
    broken = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    seen = {"run": 0}

    def crash(table):
        if (seen["run"], table) == stop_at:
            raise Stop(table)
        if table == "dim_date":
            seen["run"] += 1

    with pytest.raises(Stop):
        WH.load_in_runs(spark, sf0001, broken, on_written=crash)
    WH.load_in_runs(spark, sf0001, broken)
    for table in WH.TABLES:
        assert_same_rows(
            WH.read_warehouse_table(spark, broken, table),
            WH.read_warehouse_table(spark, clean, table).toPandas(),
        )
