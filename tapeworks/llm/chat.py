"""Format reply trees as conversations for training.

Messages point to the message they answer.  Self-joins double the distance at
which every message knows its ancestor, so a path of n messages takes about
log2(n) joins, first to sum its score and again to list its messages.  The best
branches of each tree are formatted, each as one conversation.

Format: ``<|turn|>role``, a line break, the text, ``<|end|>`` and a line break.  A
control string inside a role or text, of this format or another common one, gets a
backslash after its first character; one that has backslashes there already gets
one more.  So no text can end a turn, and ``unescape`` restores every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.llm.common import stored

TURN, END = "<|turn|>", "<|end|>"
#: What follows the first character in the control strings <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
_REST = r"(?=\||/?s>|<?/?SYS>|/?INST\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _REST)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _REST)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation and the spans of it that count for the loss: the assistant's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse_turns(conversation: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for part in conversation.split(f"{END}\n")[:-1]:
        role, text = part.removeprefix(TURN).split("\n", 1)
        turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)))
    return turns


def as_replies(turns: DataFrame, tree_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Linear conversations as trees of one branch: each row answers the one before it.

    Rows are ordered by turn, null last; rows of the same turn by role and text.
    """
    order = Window.partitionBy(tree_col).orderBy(F.col(turn_col).asc_nulls_last(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first())
    return (turns.select(F.col(tree_col).alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text")
            .select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")))


def best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """``tree, leaf, branch, node, depth`` of the root-to-leaf paths with the highest mean scores."""
    nodes = stored(messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")).dropDuplicates(["tree", "node"]))
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("found"))
    first = (nodes.join(known, ["tree", "parent"], "left")
             .select("tree", "node", F.when(F.col("found"), F.col("parent")).alias("up"), "score", F.lit(1).cast("long").alias("length")))
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
    # jumps[k]: messages with an ancestor 2**k steps up; totals: those summed up to their root
    dealt = stored(first)
    jumps, totals = [dealt.where("up IS NOT NULL")], dealt.where("up IS NULL")
    while 1 << (len(jumps) - 1) < largest and not jumps[-1].isEmpty():  # a circle never ends by itself
        here = jumps[-1]
        above = (here.unionByName(totals)
                 .select("tree", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("score").alias("score2"), F.col("length").alias("length2")))
        dealt = stored(here.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("up2").alias("up"), (F.col("score") + F.col("score2")).alias("score"), (F.col("length") + F.col("length2")).alias("length")))
        jumps.append(dealt.where("up IS NOT NULL"))
        totals = totals.unionByName(dealt.where("up IS NULL"))
    parents = nodes.where("parent IS NOT NULL").select("tree", F.col("parent").alias("node")).distinct()
    leaves = totals.join(parents, ["tree", "node"], "left_anti")  # a message in a circle has no root
    rank = F.row_number().over(Window.partitionBy("tree").orderBy((F.col("score") / F.col("length")).desc(), "node"))
    path = (leaves.withColumn("branch", rank).where(F.col("branch") <= branches)
            .select("tree", F.col("node").alias("leaf"), "branch", "node", (F.col("length") - 1).alias("depth")))
    for k in reversed(range(len(jumps))):
        up = jumps[k].select("tree", "node", "up")
        path = stored(path.unionByName(path.join(up, ["tree", "node"]).select("tree", "leaf", "branch", F.col("up").alias("node"), (F.col("depth") - (1 << k)).alias("depth"))))
    return path


_SPANS = "array<struct<start: long, stop: long>>"


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [format_turns([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column("turns")]
        spans = pa.array([[{"start": a, "stop": b} for a, b in s] for _, s in done], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("branch"), pa.array([t for t, _ in done], pa.string()), spans],
                                         ["tree", "branch", "conversation", "loss_spans"])


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each reply tree, each as one conversation.

    ``messages`` has tree, node, parent, role, text and score.  Null roles and texts
    are empty, null scores 0.  A message whose parent is missing begins a tree of
    its own.  Of repeated nodes one counts.  Equal branches rank by their last node.

    Returns ``tree, branch`` (1 is the best), ``conversation`` and ``loss_spans``: where in it,
    in code points, the assistant's texts lie.
    """
    kind = messages.schema["tree"].dataType.simpleString()
    texts = messages.select("tree", "node", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]).dropDuplicates(["tree", "node"])
    return (best_paths(messages, branches).join(texts, ["tree", "node"]).groupBy("tree", "leaf", "branch")
            .agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
            .select("tree", "branch", "turns").mapInArrow(_format, f"tree {kind}, branch int, conversation string, loss_spans {_SPANS}"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, from what their text and loss spans say.

    ``n_turns``; ``turns_sha256`` of each turn's role, line break, text and line break;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss spans;
    ``formatted_chars``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("conversation").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                turns = parse_turns(text)
                loss = "".join(unescape(text[s["start"] : s["stop"]]) for s in spans)
                rows.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("branch"), *columns], ["tree", "branch", *names])

    kind = conversations.schema["tree"].dataType.simpleString()
    return conversations.mapInArrow(run, f"tree {kind}, branch int, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
