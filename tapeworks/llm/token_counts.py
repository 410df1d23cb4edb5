"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text.  Dynamic
programming then carries, for each position, the best score of a segmentation up
to there and how many pieces it has.  On equal scores the segmentation whose last
piece begins first wins, as in the tokenizers library.

A BPE model file gives its pieces ranks, which are no log-probabilities.  Those of a
unigram model are estimated from how often the BPE model uses each piece in a corpus.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tapeworks.llm.common import text_of

#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Distinct stretches of text a worker remembers the counts of.
REMEMBERED = 500_000
SPACE_MARK = "▁"


def vocabulary_file(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, by id."""
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def marked(text: str) -> str:
    """The text with spaces as marks at the begin of words, one of which is put before it."""
    return SPACE_MARK + text.replace(" ", SPACE_MARK)


def read_bpe_model(path: str) -> tuple[SentencePieceProcessor, np.ndarray]:
    """The model in ``path`` for marked texts, and which of its pieces are text, not bytes or controls."""
    with open(path, "rb") as file:
        proto = ModelProto.FromString(file.read())
    proto.normalizer_spec.add_dummy_prefix = False
    ordinary = (ModelProto.SentencePiece.NORMAL, ModelProto.SentencePiece.USER_DEFINED)
    return SentencePieceProcessor(model_proto=proto.SerializeToString()), np.array([p.type in ordinary for p in proto.pieces])


class PieceCounter:
    """Counts the pieces of the best segmentation under ``vocabulary``.

    Unknown characters count as their UTF-8 bytes if the vocabulary has pieces for
    bytes, else neighbouring ones as one piece.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        pieces = {p for p, _ in vocabulary}
        self.unknown = min(s for _, s in vocabulary) - UNKNOWN_PENALTY
        self.bytes = all(f"<0x{b:02X}>" in pieces for b in range(256))
        # no piece goes on after a word into the next space, nor holds a line break: the text can be cut there
        crossing = any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) or "\n" in p for p in pieces)
        self.stretch = re.compile("(?s).+" if crossing or not self.bytes else f"{SPACE_MARK}*[^{SPACE_MARK}\n]+|{SPACE_MARK}+|\n")
        self.known: dict[str, int] = {}

    def segment(self, text: str) -> int:
        """Pieces in the best segmentation of ``text``."""
        n = len(text)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for last, found in self.automaton.iter(text):
            ending[last + 1].append(found)  # longest first, so in the order of their begins
        best, count, is_unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            top, at, known = None, end - 1, False
            for length, score in ending[end]:
                total = best[end - length] + score
                if top is None or total > top:
                    top, at, known = total, end - length, True
            if not ending[end] or ending[end][-1][0] != 1:
                total = best[end - 1] + self.unknown
                if top is None or total > top:
                    top, at, known = total, end - 1, False
            best[end], is_unknown[end] = top, not known
            if known:
                count[end] = count[at] + 1
            elif self.bytes:
                count[end] = count[at] + len(text[at].encode())
            else:
                count[end] = count[at] + (not is_unknown[at])
        return count[n]

    def count(self, text: str) -> int:
        """Pieces of a whole text, each distinct stretch of which is segmented once."""
        if not text:
            return 0
        known, total = self.known, 0
        for stretch in self.stretch.findall(marked(text)):
            pieces = known.get(stretch)
            if pieces is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                pieces = self.segment(stretch)
                if len(stretch) <= 64:
                    known[stretch] = pieces
            total += pieces
        return total


@lru_cache(maxsize=2)
def counter(path: str, scores: bytes = b"") -> PieceCounter:
    """Kept by each worker process, with the scores in the file or others in their place."""
    vocabulary = read_vocabulary(path)
    if scores:
        vocabulary = [(piece, score) for (piece, _), score in zip(vocabulary, np.frombuffer(scores).tolist(), strict=True)]
    return PieceCounter(vocabulary)


def _piece_uses(path: str):
    """How often the model in ``path`` uses each ordinary piece, by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, ordinary = read_bpe_model(path)
        stretch = counter(path).stretch
        uses = np.zeros(len(ordinary))
        waiting: Counter[str] = Counter()

        def add() -> None:
            found = model.encode(list(waiting))
            times = np.repeat(list(waiting.values()), [len(ids) for ids in found])
            uses[:] += np.bincount(np.array([i for ids in found for i in ids], np.int64), times, len(uses))
            waiting.clear()

        for batch in batches:
            for text in batch.column("text"):
                if text := text.as_py():
                    waiting.update(stretch.findall(marked(text)))
                if len(waiting) > REMEMBERED:
                    add()
        if waiting:
            add()
        used = np.flatnonzero(uses * ordinary)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used].astype(np.int64))], ["piece", "n"])

    return run


def piece_scores(documents: DataFrame, path: str, text_col: str = "text") -> np.ndarray:
    """The log-probability of each piece in ``path``, by id, from its uses in all ``documents``.

    Every piece counts as used once more, so that those the corpus lacks stay possible.
    """
    uses = (documents.select(text_of(text_col).alias("text")).mapInArrow(_piece_uses(path), "piece long, n long")
            .groupBy("piece").agg(F.sum("n").alias("n")).toPandas())
    counts = np.ones(len(read_vocabulary(path)))
    counts[uses["piece"]] += uses["n"]
    return np.log(counts / counts.sum())


def count_tokens(documents: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", *,
                 scores: np.ndarray | None = None) -> DataFrame:
    """``n_tokens`` of every whole text under the unigram vocabulary in ``path``.

    ``scores`` are the log-probabilities of its pieces by id, those in the file if not
    given.  Spaces become marks at the begin of words, one of which is put before the
    text.  Null and empty texts have no tokens.
    """
    texts = documents.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    given = documents.sparkSession.sparkContext.broadcast(b"" if scores is None else scores.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(path, given.value)
        for batch in batches:
            counts = [own.count(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long").withColumnRenamed("id", id_col)
