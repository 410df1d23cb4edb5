"""A Merkle manifest of a dataset, built and read by time-forward processing.

Every row is a leaf.  Leaves form one tree per source, and the trees' roots form
the tree of the dataset, whose root stands for all rows.  The nodes are labelled
in the order in which they can be computed.  On the way up, each node sends its
digest to its parent's label, and a priority queue hands a parent all digests
sent to it when its turn comes.  On the way down the order is reversed: each node
hands its children the siblings that prove it, until every leaf has its proof.

The queue is external: trees are cut into blocks of ``FAN_OUT ** HEIGHT``
neighbouring nodes, one task works through a block, and what blocks send to nodes
above them lies in tables that Spark deals by label.  So a source of any size is
shared by many tasks, and each of them holds one block.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.common import stored
from tapeworks.llm.positions import numbered

#: Children of a node; the last of a level may have fewer.
FAN_OUT = 3
#: Levels that one task works through at a time.
HEIGHT = 8
BLOCK = FAN_OUT**HEIGHT


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row's values, each as ``-`` if null, else its length in bytes, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _height(size: int) -> int:
    """Levels above ``size`` nodes up to a single one, at most ``HEIGHT``."""
    height = 0
    while height < HEIGHT and size > FAN_OUT**height:
        height += 1
    return height


def _levels(digests: list[str], height: int) -> list[list[str]]:
    """The digests of a block's nodes, level by level, from its lowest nodes up."""
    levels = [[] for _ in range(height + 1)]
    queue = [((0, i), i, digest) for i, digest in enumerate(digests)]  # sorted, hence a heap
    while queue:
        label, _, digest = heapq.heappop(queue)
        level, place = label
        if level:
            received = [digest]
            while queue and queue[0][0] == label:
                received.append(heapq.heappop(queue)[2])
            digest = _digest(*received)
        levels[level].append(digest)
        if level < height:
            heapq.heappush(queue, ((level + 1, place // FAN_OUT), place, digest))
    return levels


def _siblings(levels: list[list[str]]) -> list[list[list[str]]]:
    """Per level and node, the digests ``[before, after, before, after, ...]`` beside its way up the block."""
    paths = [[[] for _ in levels[-1]]]
    for level in reversed(levels[:-1]):
        above = paths[-1]
        here = []
        for i in range(len(level)):
            first = i - i % FAN_OUT
            here.append(["".join(level[first:i]), "".join(level[i + 1 : first + FAN_OUT]), *above[i // FAN_OUT]])
        paths.append(here)
    return paths[::-1]


def _raise(table: pa.Table) -> pa.Table:
    """One block of nodes to the node above it."""
    table = table.sort_by("position")
    size, position = table["size"][0].as_py(), table["position"][0].as_py()
    top = _levels(table["digest"].to_pylist(), _height(size))[-1]
    return pa.table({"tree": table["tree"].slice(0, 1), "position": [position // BLOCK], "size": [-(-size // BLOCK)], "digest": top})


_NODES = "tree string, position long, size long, digest string"


def _sweep_up(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, position, size, digest) and those above them, a block's height at a time."""
    rounds = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        above = rounds[-1].select("tree", "position", "size", "digest").groupBy("tree", _block()).applyInArrow(_raise, _NODES)
        rounds.append(stored(above))
        largest = -(-largest // BLOCK)
    return rounds


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def _hand_down(nodes: DataFrame, paths: DataFrame, write: Callable, schema: str) -> DataFrame:
    """Hands each node of ``nodes`` its way to the root; ``write`` makes a block's rows of them.

    ``paths`` (tree, position, path, subroot, root) has the way of the node above each block.
    """
    def deliver(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        levels = _levels(block["digest"].to_pylist(), _height(block["size"][0].as_py()))
        rest = above["path"][0].as_py()
        return write(block, [own + rest for own in _siblings(levels)[0]], above)

    return (nodes.groupBy("tree", _block()).cogroup(paths.groupBy("tree", F.col("position").alias("block")))
            .applyInArrow(deliver, schema))


def _repeated(above: pa.Table, column: str, rows: int) -> pa.Array:
    return pa.array([above[column][0].as_py()] * rows, pa.string())


def _as_paths(block: pa.Table, paths: list[list[str]], above: pa.Table) -> pa.Table:
    return pa.table({"tree": block["tree"], "position": block["position"], "path": pa.array(paths, pa.list_(pa.string())),
                     "subroot": _repeated(above, "subroot", len(paths)), "root": _repeated(above, "root", len(paths))})


_PATHS = "tree string, position long, path array<string>, subroot string, root string"


def _as_proofs(block: pa.Table, paths: list[list[str]], above: pa.Table) -> pa.Table:
    root, folded = above["root"][0].as_py(), []
    for digest, path in zip(block["found"].to_pylist(), paths, strict=True):
        for before, after in zip(path[::2], path[1::2], strict=True):
            digest = _digest(before, digest, after)
        folded.append(digest)
    return pa.table({"id": block["id"], "leaf": block["digest"], "subroot": _repeated(above, "subroot", len(paths)),
                     "root": _repeated(above, "root", len(paths)), "proof_sha256": [_digest(*path) for path in paths],
                     "folded_root": folded, "verified": [digest == root for digest in folded]})


def _paths_below(rounds: list[DataFrame], paths: DataFrame) -> DataFrame:
    """From the way of the topmost nodes to that of the nodes just above ``rounds[0]``."""
    for nodes in reversed(rounds[1:-1]):
        paths = _hand_down(nodes, paths, _as_paths, _PATHS)
    return paths


def manifest(rows: DataFrame, columns: list[str], id_col: str = "doc_id", tree_col: str = "source", *,
             found: dict[str, str] | None = None) -> DataFrame:
    """The manifest of ``rows`` and whether each row still agrees with it.

    A leaf is the digest of the row's ``columns``.  Leaves of one ``tree_col`` ascend by
    ``id_col``.  ``found`` names, for columns that may have changed since, the column with
    the value found now: ``folded_root`` is what that value and the recorded siblings
    amount to, and ``verified`` tells whether it is the root.

    Returns ``id, leaf, subroot, root, proof_sha256, folded_root, verified`` per row.
    Nulls are values of their own, as an id, a source or a text; null comes first.
    Rows with the same id are leaves of their own, ordered by digest.  An empty table
    has an empty manifest.
    """
    found = found or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit("-"))  # null sorts first
    leaves = stored(rows.select(F.col(id_col).alias("id"), tree.alias("tree"), row_digest([F.col(c) for c in columns]).alias("digest"),
                                row_digest([F.col(found.get(c, c)) for c in columns]).alias("found")))
    rounds = _sweep_up(numbered(leaves, "tree", ["id", "digest", "found"]))
    subroots = rounds[-1].select(F.lit("").alias("top"), F.col("tree").alias("of"), F.col("digest").alias("digest"))
    top = numbered(subroots, "top", ["of"]).withColumnRenamed("top", "tree")
    top_rounds = _sweep_up(top)
    # the root's own way up is empty; the roots of all sources have theirs from it
    end = top_rounds[-1].select("tree", "position", F.array().cast("array<string>").alias("path"),
                                F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    if len(top_rounds) > 1:
        end = _hand_down(top, _paths_below(top_rounds, end), _as_paths, _PATHS)
    of_tree = (end.select("position", "path", "root").join(top.select("position", "of", "digest"), "position")
               .select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"), "root"))
    proofs = _hand_down(rounds[0], _paths_below(rounds, stored(of_tree)), _as_proofs,
                        f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, "
                        "proof_sha256 string, folded_root string, verified boolean")
    return proofs.withColumnRenamed("id", id_col)
