"""Exact duplicates by composable polynomial fingerprints.

A text is hashed as a polynomial in its bytes.  Such hashes compose: with the
hash ``h`` and the shift ``s = base ** length`` of each part, a text made of two
parts has ``h = h1 * s2 + h2`` and ``s = s1 * s2``.  So a huge document is cut into
chunks that separate tasks hash, and the chunk hashes are folded into the hash
of the whole.  Documents with equal fingerprints are then compared chunk by
chunk, so that the result never rests on a hash alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.common import SPACE, stored, text_of, utf8

#: Two moduli and bases: a fingerprint has 62 bits, and the length beside it.
MODULI = (2147483647, 2147483629)
BASES = (1103515245, 1664525001)
#: Characters hashed and compared at once.
CHUNK_CHARS = 1 << 20
#: Documents that compare with one copy of their group's first text.
COPIES_PER_TEXT = 1000


def normalised(text_col: str) -> Column:
    """The text with every run of ASCII white space as one space."""
    return F.regexp_replace(text_of(text_col), f"{SPACE}+", " ")


def _powers(base: int, modulus: int, n: int) -> np.ndarray:
    table = np.ones(1, np.int64)
    while len(table) < n:
        table = np.concatenate([table, table * pow(base, len(table), modulus) % modulus])
    return table


def _hash_chunks(moduli: tuple[int, ...]):
    """A function for mapInArrow that replaces ``chunk`` by its length, hashes and shifts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest, powers = 0, []
        for batch in batches:
            data, offsets = utf8(batch.column("chunk"))
            lengths = np.diff(offsets)
            if len(lengths) and lengths.max() >= longest:
                longest = 2 * int(lengths.max()) + 1
                powers = [_powers(b, m, longest) for b, m in zip(BASES, moduli, strict=True)]
                down = [p[::-1].copy() for p in powers]
            hashes = np.zeros((len(moduli), len(lengths)), np.int64)
            for i, n in enumerate(lengths):
                part = data[offsets[i] : offsets[i] + n].astype(np.int64) + 1
                for k, m in enumerate(moduli):
                    # at most 2**22 products below 2**39: the sum stays below 2**63
                    hashes[k, i] = int(down[k][len(down[k]) - n :] @ part) % m
            columns = {c: batch.column(c) for c in batch.schema.names if c != "chunk"}
            columns["n_bytes"] = pa.array(lengths)
            for k, m in enumerate(moduli):
                columns[f"h{k}"] = pa.array(hashes[k])
                columns[f"s{k}"] = pa.array(powers[k][lengths] if len(lengths) else lengths)
            yield pa.RecordBatch.from_pydict(columns)

    return run


_HASHED = "n_bytes long, h0 long, s0 long, h1 long, s1 long"


def _chunks(text: Column, chunk_chars: int) -> Column:
    """The text as an array of pieces of ``chunk_chars`` characters; an empty text is one empty piece."""
    last = F.greatest(F.ceil(F.length(text) / chunk_chars), F.lit(1)).cast("int") - 1
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * chunk_chars + 1, F.lit(chunk_chars)))


def _fold(k: int, modulus: int) -> Column:
    """The hash of a text from those of its parts, in order."""
    return F.aggregate("parts", F.lit(0).cast("long"),
                       lambda whole, part: (whole * part[f"s{k}"] + part[f"h{k}"]) % modulus)


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                 chunk_chars: int = CHUNK_CHARS, moduli: tuple[int, int] = MODULI) -> DataFrame:
    """Per document ``id, n_bytes, h0, h1, text_sha256`` of its normalised text.

    Documents longer than a chunk are cut and their chunks dealt to all tasks;
    folding needs only a few numbers per chunk.  A repeated row has a row for each repeat.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    huge = F.length(text_of("text")) > chunk_chars
    id_type = texts.schema["id"].dataType.simpleString()
    short = (texts.where(~huge).select("id", normalised("text").alias("chunk"))
             .select("id", F.sha2("chunk", 256).alias("text_sha256"), "chunk")
             .mapInArrow(_hash_chunks(moduli), f"id {id_type}, text_sha256 string, {_HASHED}"))
    long = texts.where(huge).select("id", normalised("text").alias("text"))
    parts = (long.select("id", F.sha2("text", 256).alias("text_sha256"),
                         F.posexplode(_chunks(F.col("text"), chunk_chars)).alias("pos", "chunk"))
             .repartition("id", "pos")
             .mapInArrow(_hash_chunks(moduli), f"id {id_type}, text_sha256 string, pos int, {_HASHED}"))
    folded = (parts.groupBy("id", "text_sha256")
              .agg(F.count_if(F.col("pos") == 0).cast("int").alias("rows"),
                   F.sort_array(F.collect_set(F.struct("pos", "n_bytes", "h0", "s0", "h1", "s1"))).alias("parts"))
              .select("id", "text_sha256", F.aggregate("parts", F.lit(0).cast("long"), lambda n, part: n + part["n_bytes"]).alias("n_bytes"),
                      *[_fold(k, m).alias(f"h{k}") for k, m in enumerate(moduli)], F.explode(F.sequence(F.lit(1), "rows"))))
    columns = ["id", "n_bytes", "h0", "h1", "text_sha256"]
    return short.select(columns).unionByName(folded.select(columns))


def _unequal(texts: DataFrame, chunk_chars: int) -> DataFrame:
    """Ids in ``texts`` (id, first, copies, text) whose text differs from that of the row ``first`` names.

    Both sides are cut into chunks.  A group of many documents is split over
    several copies of its first text, one for each COPIES_PER_TEXT documents.
    """
    chunked = texts.select("id", "first", F.ceil(F.col("copies") / COPIES_PER_TEXT).cast("int").alias("lanes"),
                           F.posexplode(_chunks(F.col("text"), chunk_chars)).alias("pos", "chunk"))
    others = chunked.where("id != first").withColumn("lane", F.expr("pmod(xxhash64(id), lanes)").cast("int"))
    firsts = (chunked.where("id = first")
              .select("first", "pos", F.col("chunk").alias("expected"), F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")))
    return (others.withColumnRenamed("chunk", "expected").join(firsts, ["first", "lane", "pos", "expected"], "left_anti")
            .select("id").distinct())


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                     chunk_chars: int = CHUNK_CHARS, moduli: tuple[int, int] = MODULI) -> DataFrame:
    """Group documents whose normalised texts are identical.

    Returns one row per document: its id, ``keep_id`` (the smallest id of its
    group), ``group_size``, ``kept`` and ``text_sha256``.  Rows repeated with their id
    count as copies too; one row of each group is kept.  All empty and null texts
    form one group.  Texts are compared after each run of ASCII white space is
    made one space.  Groups of any size are split over tasks.
    """
    prints = stored(fingerprints(documents, id_col, text_col, chunk_chars=chunk_chars, moduli=moduli))
    key = ["n_bytes", "h0", "h1"]
    groups = prints.groupBy(key).agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    members = prints.select("id", *key).join(groups, key).select("id", "first", "copies").distinct()
    texts = stored(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(members, "id").select("id", "first", "copies", normalised("text").alias("text")))
    settled = texts.select("id", "first")
    rest = stored(_unequal(texts, chunk_chars))
    while not rest.isEmpty():
        # equal fingerprints of different texts: those that differ from the first form groups of their own
        again = texts.join(rest, "id").drop("copies")
        firsts = again.groupBy("first").agg(F.min("id").alias("next"), F.count("*").alias("copies"))
        texts = stored(again.join(firsts, "first").select("id", F.col("next").alias("first"), "copies", "text"))
        settled = settled.join(rest, "id", "left_anti").unionByName(texts.select("id", "first"))
        rest = stored(_unequal(texts, chunk_chars))
    sizes = settled.groupBy("first").agg(F.count("*").alias("group_size"))
    found = settled.distinct().join(sizes, "first")
    keep = F.coalesce("first", "id")
    repeats = prints.groupBy("id", "text_sha256").agg(F.count("*").alias("rows"))
    return (repeats.join(found, "id", "left").withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select(F.col("id").alias(id_col), keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    ((F.col("id") == keep) & (F.col("repeat") == 1)).alias("kept"), "text_sha256"))
