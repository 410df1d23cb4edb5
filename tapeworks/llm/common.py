"""Helpers the corpus operators share: stored intermediate tables and word hashes."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.session import shared_root

#: ASCII white space, the only characters that separate words here.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read back.

    Cuts the lineage: later stages read the files even if the executors that
    computed them are gone.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_of(column: str) -> Column:
    """The text column, null as empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def utf8(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array (no nulls) and the offset at which each text begins and ends."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
    offsets = np.frombuffer(array.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[array.offset : array.offset + len(array) + 1].astype(np.int64)
    data = array.buffers()[2]
    if data is None or not len(array):
        return np.zeros(0, np.uint8), np.zeros(len(array) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; grown by doubling and kept for later batches."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 2**64))])
    _powers[base] = table
    return table[:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray, span: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (A-Z lower-cased) and, per text, where its words begin in them.

    The hash of a word is a polynomial in its bytes, read off a running sum over
    the whole batch, so no Python code runs per word.  ``span`` bounds the bytes
    handled at once, beyond which a new running sum starts at the next text.
    """
    hashes, counts, first = [], [], 0
    n_texts = len(offsets) - 1
    while first < n_texts:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + span, "right")) - 1)
        part = data[offsets[first] : offsets[last]]
        begins = offsets[first : last + 1] - offsets[first]
        solid = ~_IS_SPACE[part]
        before = np.zeros(len(part) + 1, bool)
        before[1:] = solid
        before[begins] = False
        after = np.zeros(len(part) + 1, bool)
        after[:-1] = solid
        after[begins] = False
        starts = np.flatnonzero(solid & ~before[:-1])
        ends = np.flatnonzero(solid & ~after[1:]) + 1
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[_LOWER[part]] * _power_table(_BASE, len(part)), out=total[1:])
        hashes.append(mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(part) + 1)[starts]))
        counts.append(np.diff(np.searchsorted(starts, begins)))
        first = last
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Per text, the sorted distinct 64-bit hashes of its ``n``-word shingles.

    A text of fewer than ``n`` words has its whole word sequence as one shingle;
    a text without words has none.
    """
    words, begins = word_hashes(data, offsets)
    factors = mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019)) | np.uint64(1)
    sets = []
    for first, last in zip(begins[:-1], begins[1:], strict=True):
        k = min(n, int(last - first))
        if not k:
            sets.append(words[:0])
            continue
        total = np.full(last - first - k + 1, k, np.uint64)
        for i in range(k):
            total += words[first + i : last - k + 1 + i] * factors[i]
        sets.append(np.unique(mix(total)))
    return sets
