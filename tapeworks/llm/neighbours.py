"""Approximate nearest neighbours by a forest of random-projection trees.

The trees split space by hyperplanes between pairs of sampled vectors.  All
vectors are then dealt to the leaves.  A query walks all trees at once through one
priority queue, nearest side first, until the leaves it has opened hold enough
vectors; those are compared with it exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.common import stored

#: Vectors the hyperplanes are fitted on; all vectors are indexed.
FIT_VECTORS = 20_000
TREES = 8
#: Vectors in a leaf that one task compares at once; larger leaves are split over tasks.
TOGETHER = 4096


class Forest:
    """Complete binary trees; node k has the children 2k + 1 and 2k + 2."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.depth, inner = depth, 2**depth - 1
        self.normals = np.zeros((trees, inner, sample.shape[1]), np.float32)
        self.offsets = np.zeros((trees, inner), np.float32)
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(inner):
                own = members.pop(node)
                a, b = sample[rng.choice(own, 2)] if len(own) > 1 else rng.normal(size=(2, sample.shape[1]))
                normal = a - b if np.any(a != b) else rng.normal(size=len(a))
                normal = normal / np.linalg.norm(normal)
                side = sample[own] @ normal
                cut = np.median(side) if len(own) else 0.0
                self.normals[tree, node], self.offsets[tree, node] = normal, cut
                members[2 * node + 1], members[2 * node + 2] = own[side <= cut], own[side > cut]

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.zeros((len(x), len(self.normals)), np.int64)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets, strict=True)):
            node = found[:, tree]
            for _ in range(self.depth):
                node[:] = 2 * node + 1 + (np.einsum("ij,ij->i", x, normals[node]) > offsets[node])
        return found + np.arange(len(self.normals)) * 2 ** (self.depth + 1)

    def search(self, x: np.ndarray, sizes: dict[int, int], enough: float) -> list[int]:
        """The leaves to open for one query, until they hold ``enough`` vectors, those in several trees counted each time."""
        margins = np.einsum("tnd,d->tn", self.normals, x) - self.offsets
        inner, opened, held = margins.shape[1], [], 0
        queue = [(0.0, tree, 0) for tree in range(len(margins))]
        while queue and held < enough:
            far, tree, node = heapq.heappop(queue)
            if node >= inner:
                leaf = tree * 2 ** (self.depth + 1) + node
                opened.append(leaf)
                held += sizes.get(leaf, 0)
                continue
            margin = float(margins[tree, node])
            near = 2 * node + 1 + (margin > 0)
            heapq.heappush(queue, (far, tree, near))
            heapq.heappush(queue, (max(far, abs(margin)), tree, 4 * node + 3 - near))
        return opened


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *,
            k: int = 10, share: float = 1.25, least: int = 2500, trees: int = TREES, leaf_size: int = 256) -> DataFrame:
    """The ``k`` vectors found nearest to each query by Euclidean distance, the query's own id left out.

    A query opens leaves that hold, all trees together, ``share`` times as many vectors
    as there are, and ``least`` at least.  Vectors without clusters need a large share;
    with clusters a small one will do.  Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``, the
    distance in double precision; ties go to the smaller id.

    Vectors that are null, zero or not finite take no part, nor do those of another
    length than most.  Of rows that repeat an id one counts.
    """
    empty = "query_id long, rank int, vec_id long, score double"
    spark = vectors.sparkSession
    values = F.col(vector_col).cast("array<double>")

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.select(F.col(id_col).cast("long").alias("id"), values.alias("v")).where("id IS NOT NULL AND v IS NOT NULL")
                .where(finite & F.exists("v", lambda x: x != 0)).dropDuplicates(["id"]))

    known = stored(usable(vectors))
    lengths = known.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not lengths:
        return spark.createDataFrame([], empty)
    size, total = lengths
    known = known.where(F.size("v") == size)
    sample = np.array([r[0] for r in known.orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).select("v").collect()], np.float32)
    depth = max(int(np.ceil(np.log2(max(len(sample) / leaf_size, 1)))), 0)
    forest = spark.sparkContext.broadcast(Forest(sample, trees, depth))

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                found = forest.value.leaves(np.array(part["v"].tolist(), np.float32))
                for tree in range(trees):
                    yield part.assign(leaf=found[:, tree])

    indexed = stored(known.mapInPandas(deal, "id long, v array<double>, leaf long"))
    # one number for each leaf, of which the fitted forest has a fixed number
    sizes = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}
    held = spark.sparkContext.broadcast(sizes)

    def visit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["leaf"] = [forest.value.search(np.array(v, np.float32), held.value, max(share * total, least)) for v in part["v"]]
            yield part

    lanes = lambda leaf_count: F.ceil(leaf_count / TOGETHER).cast("int")
    counts = spark.createDataFrame(list(sizes.items()), "leaf long, n long")
    visits = (usable(queries).where(F.size("v") == size).repartition("id").mapInPandas(visit, "id long, v array<double>, leaf array<long>")
              .select("id", "v", F.explode("leaf").alias("leaf")).join(counts, "leaf")
              .select("id", "v", "leaf", F.explode(F.sequence(F.lit(0), lanes(F.col("n")) - 1)).alias("lane")))
    dealt = indexed.join(counts, "leaf").select("id", "v", "leaf", F.expr(f"pmod(xxhash64(id), ceil(n / {TOGETHER}))").cast("int").alias("lane"))

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(there):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        there = there.sort_values("id")
        ids, v = there["id"].to_numpy(), np.array(there["v"].tolist())
        x, queries, found = np.array(asked["v"].tolist()), asked["id"].to_numpy(), []
        step = max((1 << 22) // v.size, 1)
        for first in range(0, len(x), step):
            score = np.sqrt(((v[None] - x[first : first + step, None]) ** 2).sum(axis=2))
            own = queries[first : first + step, None]
            score[own == ids[None]] = np.inf
            best = np.argsort(score, axis=1, kind="stable")[:, :k]
            found.append(pd.DataFrame({"query_id": np.repeat(own, best.shape[1]), "vec_id": ids[best].ravel(), "score": np.take_along_axis(score, best, 1).ravel()}))
        found = pd.concat(found)
        return found[np.isfinite(found["score"])]

    best = F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k)
    return (visits.groupBy("leaf", "lane").cogroup(dealt.groupBy("leaf", "lane"))
            .applyInPandas(compare, "query_id long, vec_id long, score double")
            .groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "b.vec_id", "b.score"))
