"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least ``c`` lie within ``epsilon = sqrt(2 - 2c)`` of each
other, and so do their projections on any orthonormal axes.  The vectors are projected
on their leading principal axes, cut into grid cells of side epsilon and sorted by cell.
Intervals of that sequence are then joined recursively: two intervals whose boxes are
further apart than epsilon are skipped, others are cut into shorter ones, and what
remains is compared exactly.

The recursion starts on tables of interval boxes and ends inside tasks, each of which
holds two blocks of vectors.  Exact copies of a vector take part once, with their
number.  A task reports how many links each vector has and one link to each connected
group it found, never all pairs, so dense groups of any size stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.common import stored
from tapeworks.llm.components import connected_components
from tapeworks.llm.positions import numbered

#: Axes of the grid, and the vectors that they are fitted on.  Both only affect speed.
AXES = 8
FIT_VECTORS = 4096
#: Numbers in a block of vectors, and blocks or intervals in an interval above them.
BLOCK_VALUES = 1 << 18
FAN_OUT = 8
#: Vectors in the shortest interval, whose pairs are all compared.
SHORTEST = 128


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal axes per vector length, from a fixed choice of at most FIT_VECTORS vectors."""
    sample = vectors.orderBy(F.xxhash64("first"), "first").limit(FIT_VECTORS).toPandas()["vector"]
    axes = {}
    for length, group in sample.groupby(sample.map(len)):
        units = _units(group.to_numpy())
        axes[length] = np.linalg.svd(units - units.mean(0), full_matrices=False)[2][:AXES].T
    return axes


def _project(axes: dict[int, np.ndarray]):
    """Adds each vector's place on the axes; lengths without axes stay at the origin."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = np.zeros((len(batch), AXES))
            lengths = batch["vector"].map(len).to_numpy()
            for length in set(lengths.tolist()) & axes.keys():
                rows = lengths == length
                found = _units(batch["vector"].to_numpy()[rows]) @ axes[length]
                places[rows, : found.shape[1]] = found
            yield batch.assign(**{f"p{i}": places[:, i] for i in range(AXES)})

    return run


def _gap(a: str, b: str) -> Column:
    """Squared distance between the boxes ``a`` and ``b``."""
    return sum((F.pow(F.greatest(F.col(f"{a}.low{i}") - F.col(f"{b}.high{i}"), F.col(f"{b}.low{i}") - F.col(f"{a}.high{i}"), F.lit(0.0)), 2)
                for i in range(AXES)), F.lit(0.0))


def _near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """``key, a, b`` (a <= b) of all blocks that can hold a link, found by joining ever shorter intervals."""
    box = [c for i in range(AXES) for c in (f"low{i}", f"high{i}")]
    bounds = [F.min(c).alias(c) if c.startswith("low") else F.max(c).alias(c) for c in box]
    levels = [blocks.select("key", F.col("block").alias("i"), *box)]
    last = blocks.agg(F.max("block")).first()[0] or 0
    while last:
        levels.append(levels[-1].groupBy("key", F.floor(F.col("i") / FAN_OUT).alias("i")).agg(*bounds))
        last //= FAN_OUT
    pairs = levels[-1].select("key", F.col("i").alias("a"), F.col("i").alias("b"))
    for level in reversed(levels[:-1]):
        parts = level.groupBy("key", F.floor(F.col("i") / FAN_OUT).alias("i")).agg(F.collect_list(F.struct("i", *box)).alias("parts"))
        pairs = stored(pairs.join(parts.select("key", F.col("i").alias("a"), F.col("parts").alias("in_a")), ["key", "a"])
                       .join(parts.select("key", F.col("i").alias("b"), F.col("parts").alias("in_b")), ["key", "b"])
                       .select("key", "in_b", F.explode("in_a").alias("x")).select("key", "x", F.explode("in_b").alias("y"))
                       .where((F.col("x.i") <= F.col("y.i")) & (_gap("x", "y") <= epsilon**2))
                       .select("key", F.col("x.i").alias("a"), F.col("y.i").alias("b")))
    return pairs


class _Links:
    """Links between the vectors of two blocks: their number per vector and the groups they form."""

    def __init__(self, units: np.ndarray, places: np.ndarray, copies: np.ndarray, cosine: float):
        self.units, self.places, self.copies, self.cosine = units, places, copies, cosine
        self.reach = 2 - 2 * cosine + 1e-9
        self.count = np.zeros(len(units), np.int64)
        self.group = np.arange(len(units))

    def join(self, a: slice, b: slice) -> None:
        """Links between two intervals, or within one if they are the same."""
        first, second = self.places[a], self.places[b]
        gap = np.maximum(np.maximum(first.min(0) - second.max(0), second.min(0) - first.max(0)), 0)
        if gap @ gap > self.reach:
            return
        if max(len(first), len(second)) <= SHORTEST:
            self._compare(a, b)
        elif a == b:
            left, right = _halves(a)
            self.join(left, left)
            self.join(left, right)
            self.join(right, right)
        elif len(first) >= len(second):
            for half in _halves(a):
                self.join(half, b)
        else:
            for half in _halves(b):
                self.join(a, half)

    def _compare(self, a: slice, b: slice) -> None:
        linked = self.units[a] @ self.units[b].T >= self.cosine
        if a == b:
            np.fill_diagonal(linked, False)
        self.count[a] += linked @ self.copies[b]
        if a != b:
            self.count[b] += self.copies[a] @ linked
        i, j = np.nonzero(linked)
        i, j = i + a.start, j + b.start
        while True:  # pass the smallest number of a group on until both ends of every link have it
            apart = self.group[i] != self.group[j]
            if not apart.any():
                return
            i, j = i[apart], j[apart]
            low, high = np.minimum(self.group[i], self.group[j]), np.maximum(self.group[i], self.group[j])
            np.minimum.at(self.group, high, low)
            while (self.group[self.group] != self.group).any():
                self.group = self.group[self.group]


def _halves(part: slice) -> tuple[slice, slice]:
    middle = (part.start + part.stop) // 2
    return slice(part.start, middle), slice(middle, part.stop)


def _joined(cosine: float):
    """The links of one pair of blocks: per vector their number, and a vector of the group it is in."""
    def run(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values(["block", "position"])
        places = pair[[f"p{i}" for i in range(AXES)]].to_numpy()
        ids = pair["first"].to_numpy()
        links = _Links(_units(pair["vector"].to_numpy()), places, pair["copies"].to_numpy(), cosine)
        first, whole = int((pair["block"] == pair["block"].iloc[0]).sum()), len(pair)
        if pair["a"].iloc[0] == pair["b"].iloc[0]:
            links.join(slice(0, whole), slice(0, whole))
        else:
            links.join(slice(0, first), slice(first, whole))
        found = links.count > 0
        return pd.DataFrame({"first": ids[found], "n_links": links.count[found], "other": ids[links.group[found]]})

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", *,
                 cosine: float = 0.98) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``cosine``.

    Returns per vector its id, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept`` (whether that is its own).  Vectors
    that are null, empty, zero or hold null, infinite or NaN components, or have no label,
    link with nothing; nor do vectors of different lengths.  Rows with the same id are
    vectors of their own, and rows without an id link with nothing.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    sound = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    key = F.to_json(F.struct(F.col("label"), F.size("vector"))).alias("key")
    distinct = stored(rows.where(sound).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                      .select(key, "first", "copies", "vector"))
    epsilon = math.sqrt(2 - 2 * cosine) + 1e-9
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in distinct.schema)}, {', '.join(f'p{i} double' for i in range(AXES))}"
    cells = F.array(*[F.floor(F.col(f"p{i}") / epsilon) for i in range(AXES)])
    placed = numbered(distinct.mapInPandas(_project(_principal_axes(distinct)), schema).withColumn("cells", cells), "key", ["cells", "first"])
    per_block = F.greatest(F.lit(BLOCK_VALUES) / F.size("vector"), F.lit(1)).cast("long")
    placed = stored(placed.withColumn("block", F.floor(F.col("position") / per_block)).drop("cells", "size"))
    blocks = placed.groupBy("key", "block").agg(*[f(f"p{i}").alias(f"{name}{i}") for i in range(AXES) for f, name in ((F.min, "low"), (F.max, "high"))])
    pairs = _near_blocks(stored(blocks), epsilon)
    sides = pairs.select("key", "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    links = stored(placed.join(sides, ["key", "block"]).groupBy("key", "a", "b")
                   .applyInPandas(_joined(cosine), f"first {placed.schema['first'].dataType.simpleString()}, n_links long, other long"))
    groups = connected_components(links.where("first != other"), "first", "other").withColumnRenamed("node", "first")
    counts = links.groupBy("first").agg(F.sum("n_links").alias("linked"))
    found = (distinct.join(counts, "first", "left").join(groups, "first", "left")
             .select("key", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first").alias("component_id")))
    rows = rows.withColumn("key", F.when(sound, key))
    return (rows.join(found, ["key", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(False))))
