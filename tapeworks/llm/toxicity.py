"""Toxicity by a support vector machine with a subsequence string kernel.

The kernel compares two words by the three-byte subsequences they share, each
gap costing a factor, so an insult is still close to itself with letters inserted.
The machine works on Nystroem features: similarities to a few hundred landmark
words.  Its decision is a weighted sum over the landmarks' subsequences; these
weights go into one table, and scoring a text takes a few table look-ups per byte.

A document is as toxic as its worst word.  Labels are given per document, so
fitting alternates between choosing the word that most likely earned a document
its label and separating those words from the words of clean documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.common import text_of, utf8

#: Labelled documents of each class the machine is fitted on.
FIT_DOCUMENTS = 1500
LANDMARKS = 300
ROUNDS = 5
GAP_COST = 0.5
#: Offsets of the second and third byte of a subsequence from its first.
PATTERNS = [(i, j) for j in range(2, 6) for i in range(1, j)]
CELLS = 1 << 20

_KIND = np.full(256, 1, np.uint8)  # 0: separates words, 1: part of a word, 2: dropped
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[b for b in range(0x21, 0x80) if not chr(b).isalnum()]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The batch as words, each with one space before it: bytes, begin of each word, first word of each text.

    Punctuation inside words is dropped, and letters that stand alone in a row are
    joined, so that insults spelled with dots or spaces become words again.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    kind = _KIND[data]
    solid = np.flatnonzero(kind == 1)
    if not len(solid):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    spaces = np.cumsum(kind == 0)
    new = np.ones(len(solid), bool)
    new[1:] = (spaces[solid[1:]] != spaces[solid[:-1]]) | (text[solid[1:]] != text[solid[:-1]])
    begins = np.flatnonzero(new)
    alone = np.diff(np.append(begins, len(solid))) == 1
    same_text = text[solid[begins[1:]]] == text[solid[begins[:-1]]]
    new[begins[1:][alone[1:] & alone[:-1] & same_text]] = False
    begins = np.flatnonzero(new)
    at = np.arange(len(solid)) + np.cumsum(new)
    found = np.full(len(solid) + len(begins), 0x20, np.uint8)
    found[at] = _LOWER[data[solid]]
    return found, at[begins] - 1, np.searchsorted(text[solid[begins]], np.arange(len(offsets)))


def subsequences(data: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: where it begins, the cell of its three bytes, and its weight."""
    word = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(data))))
    wide = data.astype(np.uint32)
    for i, j in PATTERNS:
        if len(data) <= j:
            continue
        at = np.flatnonzero(word[j:] == word[:-j])
        cell = (wide[at] << 16 | wide[at + i] << 8 | wide[at + j]) * np.uint32(2654435761) >> np.uint32(12)
        yield at, cell, GAP_COST ** (j - 2)


def lengths_norm(lengths: np.ndarray) -> np.ndarray:
    """The kernel's norm of words of these lengths (the space before them included)."""
    total = np.zeros(len(lengths))
    for _, j in PATTERNS:
        total += np.maximum(lengths - j, 0) * GAP_COST ** (2 * (j - 2))
    return np.sqrt(np.maximum(total, 4.0))  # short words can't be like an insult


def word_scores(data: np.ndarray, begins: np.ndarray, table: np.ndarray, found: list | None = None) -> np.ndarray:
    """The machine's decision for each word, without the constant; ``found`` may hold the words' subsequences."""
    if not len(begins):
        return np.zeros(0)
    sums = np.zeros(len(data))
    for at, cell, weight in found or subsequences(data, begins):
        sums[at] += weight * table[cell]
    return np.add.reduceat(sums, begins) / lengths_norm(np.diff(np.append(begins, len(data))))


def text_scores(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The largest decision in each text; -2 for texts without words."""
    found, begins, first = letters(data, offsets)
    scores = np.append(word_scores(found, begins, table), -2.0)
    best = np.maximum.reduceat(scores, np.minimum(first[:-1], len(scores) - 1))
    return np.where(np.diff(first) > 0, best, -2.0)


def distinct_words(texts: pa.Array) -> pa.Array:
    """The different words of each text, in order."""
    data, begins, first = letters(*utf8(texts))
    ends, raw = np.append(begins, len(data)), data.tobytes()
    words = [raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.array([sorted(set(words[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)], pa.list_(pa.binary()))


class Words:
    """Distinct words of the labelled texts, given as lists of words, with their sparse kernel features."""

    def __init__(self, texts: pa.Array):
        ends = np.append(0, np.cumsum(texts.value_lengths().to_numpy()))
        names = np.array([*texts.flatten().to_pylist(), None], object)[:-1]
        self.names, of = np.unique(names, return_inverse=True) if len(names) else (names, np.zeros(0, int))
        self.in_text = [of[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.data = np.frombuffer(b"".join(self.names), np.uint8)
        self.begins = np.append(0, np.cumsum([len(n) for n in self.names]))[:-1].astype(np.int64)
        self.norms = lengths_norm(np.array([len(n) for n in self.names]))

    def table(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The cells' weights that make ``weights`` @ kernel(words, x) a sum over the subsequences of x."""
        parts, table = [self.names[w] for w in words], np.zeros(CELLS)
        begins = np.append(0, np.cumsum([len(p) for p in parts]))[:-1].astype(np.int64)
        data = np.frombuffer(b"".join(parts), np.uint8)
        each = np.repeat(weights / self.norms[words], [len(p) for p in parts])
        for at, cell, weight in subsequences(data, begins):
            np.add.at(table, cell, weight * each[at])
        return table

    def kernel(self, landmarks: np.ndarray, words: np.ndarray) -> np.ndarray:
        parts = [self.names[w] for w in words]
        data = np.frombuffer(b"".join(parts), np.uint8)
        begins = np.append(0, np.cumsum([len(p) for p in parts]))[:-1].astype(np.int64)
        found = list(subsequences(data, begins))
        return np.column_stack([word_scores(data, begins, self.table(np.array([m]), np.ones(1)), found) for m in landmarks])


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        inside = y * (x @ w) < 1
        a, c = x[inside], weight[inside]
        new = np.linalg.solve((a.T * c) @ a + ridge * np.eye(len(w)), (a.T * c) @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, float, float]:
    """A cell table and the slope and offset that turn a text's largest decision into a probability.

    ``texts`` holds the different words of each labelled text.
    """
    words, toxic = Words(texts), np.flatnonzero(labels == 1)
    clean = np.flatnonzero(labels == 0)
    n = len(words.names)
    in_toxic = np.bincount(np.concatenate([words.in_text[i] for i in toxic] or [[]]).astype(int), minlength=n)
    in_clean = np.bincount(np.concatenate([words.in_text[i] for i in clean] or [[]]).astype(int), minlength=n)
    odds = np.log((in_toxic + 0.1) / (len(toxic) + 1)) - np.log((in_clean + 0.5) / (len(clean) + 1))
    table, rng = None, np.random.default_rng(5)
    seen_clean = np.flatnonzero(in_clean)
    hard: np.ndarray = np.zeros(0, int)
    for _ in range(ROUNDS):
        value = odds if table is None else word_scores(words.data, words.begins, table)
        worst = np.array([own[np.argmax(value[own])] for own in (words.in_text[i] for i in toxic) if len(own)], int)
        if table is not None:
            hard = np.union1d(hard, [own[np.argmax(value[own])] for own in (words.in_text[i] for i in clean) if len(own)]).astype(int)
        guilty, times = np.unique(worst, return_counts=True)
        sure = in_toxic[guilty] * (len(clean) + 1) > 4 * in_clean[guilty] * (len(toxic) + 1)
        guilty, times = guilty[sure], times[sure]
        order = np.argsort(-times, kind="stable")[: LANDMARKS // 2]
        innocent = np.union1d(rng.choice(seen_clean, min(len(seen_clean), 6000), replace=False), hard)
        innocent = np.setdiff1d(innocent, guilty)
        landmarks = np.concatenate([guilty[order], rng.choice(innocent, min(len(innocent), LANDMARKS // 2), replace=False)]).astype(int)
        values, vectors = np.linalg.eigh(words.kernel(landmarks, landmarks))
        root = vectors / np.sqrt(np.maximum(values, 1e-3))
        rows = np.concatenate([guilty, innocent])
        x = words.kernel(landmarks, rows) @ root
        y = np.concatenate([np.ones(len(guilty)), -np.ones(len(innocent))])
        share = np.concatenate([times * len(innocent) / max(times.sum(), 1), np.ones(len(innocent))])
        w = _svm(x, y, share)
        table = words.table(landmarks, root @ w[:-1])
    # a logistic curve through the largest decisions of labelled texts
    value, y = word_scores(words.data, words.begins, table), labels.astype(float)
    best = np.array([value[own].max() if len(own) else -2.0 for own in words.in_text])
    x, w = np.column_stack([best, np.ones(len(best))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 1e-2 * np.eye(2), x.T @ (y - p) - 1e-2 * w)
    return table, float(w[0]), float(w[1])


def score_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """Score every whole text by a machine fitted on ``labels`` (id, 0 or 1).

    At most FIT_DOCUMENTS labelled documents of each class, in the order of a hash
    of their ids, are used for fitting.  Returns one row per document: its id and
    ``score``, the probability of label 1.  Null and empty texts score as texts without
    an insult.  If ``labels`` has one class only, or none, every score is that class (0.5
    without labels).
    """
    texts = documents.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    order = [F.xxhash64("id"), F.col("id")]
    chosen = known.where("label = 1").orderBy(*order).limit(FIT_DOCUMENTS).unionByName(known.where("label = 0").orderBy(*order).limit(FIT_DOCUMENTS))

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "label"]).columns, distinct_words(batch.column("text"))], ["id", "label", "words"])

    # of each whole text only its different words travel
    sample = (texts.join(F.broadcast(chosen), "id").mapInArrow(words_of, f"id {kind}, label int, words array<binary>")
              .orderBy("id", "words").select("words", "label").toArrow())
    given = np.asarray(sample.column("label").to_numpy())
    if len(set(given.tolist())) < 2:
        return texts.select(F.col("id").alias(id_col), F.lit(float(given[0]) if len(given) else 0.5).alias("score"))
    model = documents.sparkSession.sparkContext.broadcast(fit(sample.column("words").combine_chunks(), given))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, slope, offset = model.value
        for batch in batches:
            first = 0
            sizes = np.cumsum(np.diff(utf8(batch.column("text"))[1]))
            while first < batch.num_rows:  # about 4 MB at once
                done = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, done + (1 << 22), "right")))
                part = batch.slice(first, last - first)
                best = text_scores(*utf8(part.column("text")), table)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-np.clip(slope * best + offset, -500, 500))))], ["id", "score"])
                first = last

    return texts.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
