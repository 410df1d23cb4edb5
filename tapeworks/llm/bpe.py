"""Encode and decode texts with a public BPE vocabulary, long unsplit text by tree concatenation.

White space always separates tokens of this vocabulary, so a text is encoded
word by word and each distinct word only once per worker.  A word too long for
that is cut into leaves that separate tasks encode.  Neighbours are then joined
up a tree: a window around the join is encoded anew and grows until it shares a
token with the left side and one with the right.  A BPE sequence is right when
each pair of neighbours is, and every pair of the joined sequence comes from one
of the three encodings, so the result equals encoding the whole word at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tapeworks.llm.common import NOT_SPACE, text_of

#: Characters beyond which a word is cut into leaves of half that size or more.
LEAF_CHARS = 4096
#: Characters first encoded anew on either side of a join.
WINDOW = 32
#: Distinct words a worker remembers.
REMEMBERED = 150_000
#: New words encoded in one string.
TOGETHER = 1000


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _keeps_apart(token: AddedToken, added: list[str]) -> bool:
    """Whether an added token between two words is always found there and leaves both as they are."""
    text = token.content
    overlaps = any(other.endswith(text[:n]) for other in added for n in range(1, len(text)))
    return not (token.normalized or token.lstrip or token.rstrip or token.single_word or overlaps)


class TreeEncoder:
    """Encodes with the tokenizer in ``path``; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[bytes, bytes] = {}
        self.names = np.array([self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())], object)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.mark = next((t for t in self.tokenizer.get_added_tokens_decoder().values() if _keeps_apart(t, added)), None)

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, given in UTF-8."""
        words = [t.split() for t in texts]  # at ASCII white space only, as these are bytes
        distinct = set().union(*words)
        new = list(distinct.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:  # words that are not in use now are forgotten
            self.known = {word: self.known[word] for word in distinct.intersection(self.known)}
        for first in range(0, len(new), TOGETHER):
            part = new[first : first + TOGETHER]
            self.known.update(zip(part, self.encode_words([w.decode() for w in part]), strict=True))
        return [b"".join(map(self.known.__getitem__, text)) for text in words]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from one string in which an added token keeps the words apart.

        That takes two thirds of the time of a call for each.  Words that hold the token
        themselves, and those of a vocabulary without such a token, are encoded one by one.
        """
        if self.mark:
            ids = np.array(self.encode_strings([self.mark.content.join(words)])[0].ids, "<u4")
            ends = np.flatnonzero(ids == self.tokenizer.token_to_id(self.mark.content))
            if len(ends) == len(words) - 1:
                data = ids.tobytes()
                return [data[i:j] for i, j in zip([0, *(4 * ends + 4).tolist()], [*(4 * ends).tolist(), len(data)], strict=True)]
        return [np.array(found.ids, "<u4").tobytes() for found in self.encode_strings(words)]

    def encode_strings(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def decode_all(self, texts: list[bytes]) -> list[str]:
        """The text of each row of ids, special tokens included."""
        ids = [np.frombuffer(t, "<u4") for t in texts]
        if self.tokenizer.decoder is None:  # the tokens themselves, with spaces between
            return [" ".join(self.names[i].tolist()) for i in ids]
        return self.tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)

    def pieces(self, word: str) -> list[tuple[bool, str]]:
        """The word as the vocabulary's own split leaves it: (is an added token, text in its byte alphabet)."""
        found = []
        for k, part in enumerate(self.added.split(word) if self.added else [word]):
            if k % 2:
                found.append((True, part))
            elif part:
                norm = self.tokenizer.normalizer.normalize_str(part)
                found += [(False, piece) for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(norm)]
        return found

    def leaf(self, piece: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a piece and the position at which each token ends."""
        tokens = self.tokenizer.model.tokenize(piece)
        ends = np.cumsum([len(t.value) for t in tokens], dtype=np.int64)
        ends[-1:] = len(piece)  # the last token's string also marks the end of the word
        return np.array([t.id for t in tokens], np.int64), ends

    def join(self, text: str, cut: int, left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
        """The encoding of ``text`` from those of ``text[:cut]`` and ``text[cut:]``."""
        (a, a_ends), (b, b_ends) = left, (right[0], right[1] + cut)
        a_starts, b_starts = np.append(0, a_ends[:-1]), np.append(cut, b_ends[:-1])
        reach = WINDOW
        while True:
            low, high = max(0, cut - reach), min(len(text), cut + reach)
            w, ends = self.leaf(text[low:high])
            ends = ends + low
            starts = np.append(low, ends[:-1])
            tokens = list(zip(starts.tolist(), ends.tolist(), w.tolist(), strict=True))
            from_left = from_right = None
            if low == 0:
                from_left = (0, 0)
            else:  # a shared token that neither side's end has touched
                first = int(np.searchsorted(a_starts, low))
                at = {t: i for i, t in enumerate(zip(a_starts[first:].tolist(), a_ends[first:].tolist(), a[first:].tolist(), strict=True), first)}
                from_left = next(((at[t], k) for k, t in enumerate(tokens) if t in at and t[1] < cut), None)
            if high == len(text):
                from_right = (len(b), len(tokens))
            else:
                last = int(np.searchsorted(b_starts, high))
                at = {t: i for i, t in enumerate(zip(b_starts[:last].tolist(), b_ends[:last].tolist(), b[:last].tolist(), strict=True))}
                from_right = next(((at[t], k) for k, t in reversed(list(enumerate(tokens))) if t in at and t[1] < high), None)
            if from_left and from_right:
                (i, k), (j, m) = from_left, from_right
                return np.concatenate([a[:i], w[k:m], b[j:]]), np.concatenate([a_ends[:i], ends[k:m], b_ends[j:]])
            reach *= 2

    def concatenate(self, leaves: list[tuple[str, tuple]]) -> tuple[str, tuple]:
        """The encoding of all leaves' text, neighbours joined pair by pair."""
        while len(leaves) > 1:
            pairs = [(x[0] + y[0], self.join(x[0] + y[0], len(x[0]), x[1], y[1]))
                     for x, y in zip(leaves[::2], leaves[1::2], strict=False)]
            leaves = pairs + leaves[len(pairs) * 2 :]
        return leaves[0]


@cache
def encoder(path: str) -> TreeEncoder:
    """One per worker process."""
    return TreeEncoder(path)


def cut(piece: str, leaf_chars: int) -> list[str]:
    """``piece`` halved until no part is longer than ``leaf_chars``."""
    if len(piece) <= leaf_chars:
        return [piece]
    half = len(piece) // 2
    return cut(piece[:half], leaf_chars) + cut(piece[half:], leaf_chars)


def _encode_short(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = encoder(path).encode_all(part.column("text").cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    return run


def _cut_long(path: str, leaf_chars: int):
    """Texts as numbered parts: stretches of shorter words (leaf -2), added tokens (-1), and leaves of long pieces."""

    def parts(text: str) -> Iterator[tuple[int, int, str]]:
        number, done = 0, 0
        for found in re.finditer(f"{NOT_SPACE}{{{leaf_chars + 1},}}", text):
            yield number, -2, text[done : found.start()]
            number, done = number + 1, found.end()
            for added, piece in encoder(path).pieces(found.group()):
                yield from [(number, -1, piece)] if added else [(number, k, x) for k, x in enumerate(cut(piece, leaf_chars))]
                number += 1
        yield number, -2, text[done:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("id"), batch.column("text").to_pylist(), strict=True):
                numbers, leaves, texts = zip(*parts(text), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(texts), batch.column("id").type), pa.array(numbers, pa.int32()), pa.array(leaves, pa.int32()), pa.array(texts)],
                    ["id", "part", "leaf", "text"])

    return run


def _encode_leaves(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, ids, ends = encoder(path), [], []
            for leaf, text in zip(batch.column("leaf").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if leaf == -2:
                    found, until = np.frombuffer(own.encode_all([text.encode()])[0], "<u4"), []
                elif leaf == -1:
                    found, until = [own.tokenizer.token_to_id(text)], []
                else:
                    found, until = own.leaf(text)
                ids.append(np.asarray(found, "<u4").tobytes())
                ends.append(np.asarray(until, "<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary()), pa.array(ends, pa.binary())],
                                             [*batch.schema.names, "ids", "ends"])

    return run


def _join_leaves(path: str):
    def run(parts: pd.DataFrame) -> pd.DataFrame:
        ids = []
        for _, part in parts.sort_values(["part", "leaf"]).groupby("part", sort=True):
            if len(part) == 1:
                ids.append(part["ids"].iloc[0])
            else:
                numbers = lambda x: np.frombuffer(x, "<u4").astype(np.int64)
                leaves = [(t, (numbers(i), numbers(e))) for t, i, e in zip(part["text"], part["ids"], part["ends"], strict=True)]
                ids.append(encoder(path).concatenate(leaves)[1][0].astype("<u4").tobytes())
        return pd.DataFrame({"id": parts["id"].iloc[:1], "ids": [b"".join(ids)]})

    return run


def encode(documents: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", *,
           leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Token ids of every whole text, as the tokenizer in ``path`` gives them without special tokens added.

    Returns the id, ``n_tokens`` and ``ids`` (binary: little-endian unsigned 32-bit
    integers).  A null text counts as empty and has no tokens.  Strings of special
    tokens inside a text become those tokens, as in the tokenizers library.
    """
    texts = documents.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    long = (F.octet_length("text") > leaf_chars) & F.col("text").rlike(f"{NOT_SPACE}{{{leaf_chars + 1}}}")
    short_ids = texts.where(~long).mapInArrow(_encode_short(path), f"id {kind}, ids binary")
    row = F.monotonically_increasing_id().cast("string")  # rows that repeat an id stay apart
    leaves = (texts.where(long).select(F.struct("id", row.alias("row")).alias("id"), "text")
              .mapInArrow(_cut_long(path, leaf_chars), f"id struct<id: {kind}, row: string>, part int, leaf int, text string")
              .select("id.id", "id.row", "part", "leaf", "text").repartition("id", "row", "part", "leaf")
              .mapInArrow(_encode_leaves(path), f"id {kind}, row string, part int, leaf int, text string, ids binary, ends binary"))
    long_ids = leaves.groupBy("id", "row").applyInPandas(_join_leaves(path), f"id {kind}, ids binary")
    return (short_ids.unionByName(long_ids)
            .select(F.col("id").alias(id_col), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"))


def decode(encoded: DataFrame, path: str, id_col: str = "doc_id") -> DataFrame:
    """Adds ``decoded``: the text of ``ids``, special tokens included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = encoder(path).decode_all(part.column("ids").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{kinds}, decoded string")
