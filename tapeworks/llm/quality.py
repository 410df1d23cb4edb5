"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of a text.  Its covariance
is shrunk towards the classes' common one and towards a sphere, so that it stays
invertible with few labelled documents.  A score follows from the difference of
the two log-densities, which the inverse Cholesky factors give in one product each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.common import stored, text_of, utf8, word_hashes

#: Bytes counted together, each as a share of the text.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:", "mark": b"!?", "bar": b"|/\\_-=+~^",
    "symbol": b"#$%&*@", "bracket": b"<>[]{}()\"'`", "line": b"\n\r", "space": b" \t", "beyond_ascii": bytes(range(128, 256)),
}
SPHERE, COMMON = 0.02, 0.1
_MEMBER = np.array([[b in members for members in CLASSES.values()] for b in range(256)], np.float64)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of transformed statistics per text."""
    words, begins = word_hashes(data, offsets)
    rows = np.zeros((len(offsets) - 1, len(CLASSES) + 6))
    for i in range(len(rows)):
        part, own = data[offsets[i] : offsets[i + 1]], words[begins[i] : begins[i + 1]]
        size, n = len(part), len(own)
        shares = np.bincount(part, minlength=256) @ _MEMBER
        rows[i, : len(CLASSES)] = np.log((shares + 0.5) / (size + 50.0))
        times = np.unique(own, return_counts=True)[1] if n else np.zeros(1)
        again = float((own[1:] == own[:-1]).sum())
        rows[i, len(CLASSES) :] = (
            np.log1p(n), np.log((size + 1.0) / (n + 1.0)), np.log((len(times) + 1.0) / (n + 1.0)),
            np.log((times.max() + 1.0) / (n + 10.0)), np.log((again + 0.5) / (n + 10.0)),
            np.log((float((times == 1).sum()) + 1.0) / (n + 2.0)))
    return rows


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = statistics(*utf8(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(rows), pa.list_(pa.float64()))], ["id", "x"])


def _rows(array: pa.Array) -> np.ndarray:
    return array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per label, the sums of all products of two statistics (and one), summed later over tasks."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for label in (0, 1):
            x = _rows(batch.column("x"))[labels == label] if batch.num_rows else np.zeros((0, 1))
            if len(x):
                x = np.column_stack([np.ones(len(x)), x])
                sums = (x.T @ x).ravel()
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(sums), pa.int32()), pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)],
                                                 ["label", "cell", "value"])


class Discriminant:
    """Two Gaussians with their shares, fitted from summed products."""

    def __init__(self, moments: list[np.ndarray]):
        counts = [m[0, 0] for m in moments]
        means = [m[0, 1:] / m[0, 0] for m in moments]
        spreads = [m[1:, 1:] / m[0, 0] - np.outer(c, c) for m, c in zip(moments, means, strict=True)]
        common = sum(n * s for n, s in zip(counts, spreads, strict=True)) / sum(counts)
        self.scale = 1 / np.sqrt(np.diag(common) + 1e-6)
        self.parts = []
        for n, mean, spread in zip(counts, means, spreads, strict=True):
            s = ((1 - COMMON) * spread + COMMON * common) * np.outer(self.scale, self.scale)
            # one row per class has no spread at all; then the nearer mean decides
            s = (1 - SPHERE) * s + SPHERE * (np.trace(s) / len(s) or 1.0) * np.eye(len(s))
            factor = np.linalg.cholesky(s)
            self.parts.append((mean, np.linalg.inv(factor), np.log(np.diag(factor)).sum(), np.log(n / sum(counts))))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        logs = [share - half - 0.5 * (((x - mean) * self.scale @ inverse.T) ** 2).sum(axis=1)
                for mean, inverse, half, share in self.parts]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def score_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Score all documents by a classifier fitted on ``labels`` (id, 0 or 1).

    Returns one row per document: its id and ``score``, the probability of label 1.
    Null texts are scored as empty ones.  Rows with a null label are not learned
    from.  If ``labels`` has one class only, or none, every score is that class's
    share (0.5 without labels).
    """
    texts = documents.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = stored(texts.mapInArrow(_statistics, f"id {kind}, x array<double>"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    sums = (found.join(known, "id").select("label", "x").mapInArrow(_moments, "label int, cell int, value double")
            .groupBy("label", "cell").agg(F.sum("value").alias("value")).orderBy("label", "cell").toPandas())
    by_label = {k: g["value"].to_numpy() for k, g in sums.groupby("label")}
    if len(by_label) < 2:
        return found.select(F.col("id").alias(id_col), F.lit(float(next(iter(by_label), 0.5))).alias("score"))
    side = int(len(by_label[0]) ** 0.5)
    model = Discriminant([by_label[k].reshape(side, side) for k in (0, 1)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.scores(_rows(batch.column("x"))))], ["id", "score"])

    return found.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
