"""Mix sources to target weights by capped water-filling.

Each source's share of the mix follows its weight, but no source is repeated
more than ``max_epochs`` times.  What a capped source can't take is reshared by
weight among the others until none is above its cap.  A source's target is then
met by whole repetitions of all its documents and one more of a seeded sample.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.llm.common import NOT_SPACE, stored, text_of

#: Documents are sampled within classes of nearly equal size; sizes in a class differ by this ratio at most.
CLASS_RATIO = 1.03
#: Documents ranked together when a class is sampled.
RANKED = 1000


def word_count(text_col: str) -> Column:
    return F.regexp_count(text_of(text_col), F.lit(f"{NOT_SPACE}+")).cast("long")


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """One row per source, in code-point order with null last: weights repeat in that order."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.select("source").distinct().withColumn("weight", F.get(values, order % len(weights)))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, weight, source_size): shares of ``total`` by weight, capped.

    Only two sums travel to the driver in each round.  A source at its cap stays
    there, so there are at most as many rounds as sources; a few suffice.
    """
    cap = F.col("source_size") * float(max_epochs)
    level, capped_before = 0.0, -1
    while True:
        over = F.col("weight") * level > cap
        free, held, capped = sources.agg(
            F.sum(F.when(~over, F.col("weight"))), F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)), F.count_if(over)).first()
        if capped == capped_before or not free:
            break
        level, capped_before = max(total - held, 0.0) / free, capped
    return sources.withColumn("target", F.least(F.col("weight") * level, cap) if free else cap)


def _class_counts(classes: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size class of one source get one more repetition.

    Large documents are dealt first and what they leave over or overshoot is
    made up by smaller ones, so the sum comes within about one small document.
    """
    classes = classes.sort_values("size_class", ascending=False)
    due, picks = 0.0, []
    for n, words, part in zip(classes["n"], classes["words"], classes["part"], strict=True):
        due += part * words
        pick = min(max(round(due * n / words), 0), n) if words else 0
        due -= pick * words / n
        picks.append(pick)
    return classes.assign(picks=picks)[["source", "size_class", "n", "picks"]]


def mix(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
        weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5, max_epochs: float = 2.0,
        seed: int = 7) -> DataFrame:
    """How often each document goes into the mix.

    Returns one row per document: its id, ``size`` (words), ``source_size``, ``target``
    (words of its source in the mix), ``repetitions`` and ``taken`` (size times
    repetitions).  Null sources form one source, the last.  Documents without
    words take part with size 0.  The same seed gives the same mix.
    """
    sizes = stored(documents.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                    word_count(text_col).alias("size")))
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = cycled_weights(by_source, weights).withColumnRenamed("source", "name")
    sources = stored(by_source.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name"))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * total_share
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(water_fill(sources, total, max_epochs).withColumn("whole", F.floor(ratio).cast("int"))
                     .withColumn("part", ratio - F.col("whole")))

    size_class = F.when(F.col("size") > 0, F.floor(F.log(F.col("size")) / F.log(F.lit(CLASS_RATIO)))).otherwise(-1).cast("int")
    classed = sizes.withColumn("size_class", size_class).withColumn("draw", F.xxhash64(F.lit(seed), "id"))
    same = lambda other: F.col("source").eqNullSafe(F.col(other))
    counts = classed.groupBy("source", "size_class").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    picks = stored(counts.join(targets.select(F.col("source").alias("name"), "part"), same("name")).drop("name")
                   .groupBy("source").applyInPandas(lambda pdf: _class_counts(pdf), "source string, size_class int, n long, picks long"))

    # rank by draw inside a class, in slices of the draw's range with about RANKED documents each
    slices = F.ceil(F.col("n") / RANKED)
    ranked = (classed.join(picks.withColumnsRenamed({"source": "name", "size_class": "of_class"}), same("name") & (F.col("size_class") == F.col("of_class")))
              .withColumn("slice", F.floor((F.shiftrightunsigned("draw", 11) / float(1 << 53)) * slices)))
    key = ["source", "size_class", "slice"]
    before = Window.partitionBy("source", "size_class").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_picks = (ranked.groupBy(*key).agg(F.count("*").alias("m"), F.first("picks").alias("picks"))
                   .select(*[F.col(c).alias(f"{c}_") for c in key],
                           (F.col("picks") - F.coalesce(F.sum("m").over(before), F.lit(0))).alias("left")))
    in_slice = F.row_number().over(Window.partitionBy(*key).orderBy("draw", "id", "size"))
    on = same("source_") & (F.col("size_class") == F.col("size_class_")) & (F.col("slice") == F.col("slice_"))
    extra = (F.col("rank") <= F.col("left")).cast("int")
    return (ranked.withColumn("rank", in_slice).join(slice_picks, on)
            .join(targets.select(F.col("source").alias("name_"), "source_size", "target", "whole"), same("name_"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("whole") + extra).alias("repetitions"),
                    (F.col("size") * (F.col("whole") + extra)).alias("taken")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as ``mix`` says, with its own columns."""
    plan = mix(documents, **options).select(F.col("doc_id").alias("mixed_id"), "repetitions").where("repetitions > 0")
    plan = plan.groupBy("mixed_id").agg(F.max("repetitions").alias("repetitions"))
    # packed, so that no column of the documents can clash with one of the plan
    rows = documents.select(F.struct("*").alias("document"))
    return (rows.join(plan, F.col("document.doc_id") == F.col("mixed_id"))
            .select("document", F.explode(F.sequence(F.lit(1), F.col("repetitions")))).select("document.*"))
