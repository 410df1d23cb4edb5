"""Consecutive positions along a total order, counted by all tasks together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.llm.common import stored


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position`` (from 0, along ``order``) and ``size`` of their ``group`` (never null).

    Rows are dealt to tasks by ranges of group and order, so a group of any size is
    spread over many tasks.  Each task's stretch of a group is counted, and positions
    continue where the stretch before it ends.
    """
    keys = [F.col(c) for c in (group, *order)]
    laid = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("row", F.monotonically_increasing_id()))
    stretches = (laid.groupBy(group, F.shiftright("row", 33).alias("stretch"))
                 .agg(F.min("row").alias("first"), F.count("*").alias("rows")))
    earlier = Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select(group, "stretch", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                              F.sum("rows").over(Window.partitionBy(group)).alias("size"))
    return (laid.withColumn("stretch", F.shiftright("row", 33)).join(starts, [group, "stretch"])
            .withColumn("position", F.col("row") + F.col("shift")).drop("row", "stretch", "shift"))
