"""Ranked lexical search: the documents that match a set of queries best, without random access.

A term's impact on a document grows with its count there and its rarity, and falls
with the document's length; a document's score is the sum over the query's terms.
The search reads the postings of a query in order of falling impact.  What it has
read of a document is the lower end of its score, and what the terms not yet seen
there could add at most gives the upper end.  Reading stops when no open interval
reaches the worst of the best scores, so that the members of the ranking, their
ties and their scores are settled.

Documents are read once to count the terms that queries ask for.  Then each task
searches the documents it has, batch by batch, for all queries, and starts a batch
from the best scores it has found so far.  The final ranking merges the tasks' best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.llm.common import stored, text_of

#: Terms of queries that are searched for in one pass over the documents.
TERMS_PER_PASS = 200_000
#: Bytes of a text that are split into terms at once.
SPAN = 1 << 24
#: Postings read before the intervals are looked at for the first time; each further stretch doubles.
FIRST_READ = 1024

#: Bytes that belong to terms keep their value, A-Z in lower case; all others separate terms.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def _terms(text: bytes, span: int = SPAN) -> Iterator[list[bytes]]:
    """All terms of a text, a bounded stretch at a time."""
    text = text.translate(_TERM_BYTES)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + span) if at + span < len(text) else -1
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _to_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``item, text`` to ``item, term`` with the distinct terms of each text."""
    for batch in batches:
        for item, text in zip(batch.column("item"), batch.column("text"), strict=True):
            found = sorted({term for part in _terms(text.as_py().encode()) for term in part})
            yield pa.RecordBatch.from_pydict({"item": pa.array([item.as_py()] * len(found), item.type),
                                              "term": pa.array(found, pa.binary()).cast(pa.string())})


def _count_terms(wanted: dict[bytes, int]) -> Callable:
    """``id, text`` to ``id, length`` (all terms, with repeats) and the numbers and counts of the ``wanted`` ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                found, length = Counter(), 0
                for part in _terms(text.as_py().encode()):
                    found.update(part)
                    length += len(part)
                hits = found.keys() & wanted.keys()
                lengths.append(length)
                terms.append([wanted[t] for t in hits])
                counts.append([found[t] for t in hits])
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "length": pa.array(lengths, pa.int64()),
                                              "terms": pa.array(terms, pa.list_(pa.int32())),
                                              "counts": pa.array(counts, pa.list_(pa.int64()))})

    return run


def resolve(impacts: np.ndarray, documents: np.ndarray, terms: np.ndarray, n_documents: int, k: int,
            floor: int = 0, first_read: int = FIRST_READ) -> np.ndarray:
    """Scores of ``n_documents``, exact for all that can be among the ``k`` best or reach ``floor``.

    The three arrays hold one query's postings by falling impact.  Other documents
    keep what was read of their score, which is below that of the ``k`` best.
    """
    last = np.zeros(int(terms.max()) + 1 if len(terms) else 0, np.int64)
    np.maximum.at(last, terms, np.arange(len(terms)))
    lower, at, end = np.zeros(n_documents, np.int64), 0, first_read
    while at < len(impacts):
        end = min(end, len(impacts))
        # sums of whole numbers below 2**53 are exact in doubles
        lower += np.bincount(documents[at:end], impacts[at:end], n_documents).astype(np.int64)
        at, end = end, 2 * end
        if at == len(impacts):
            break
        open_terms = last >= at
        seen = np.bincount(documents[:at], open_terms[terms[:at]], n_documents).astype(np.int64)
        slack = int(impacts[at]) * (int(open_terms.sum()) - seen)
        worst = max(floor, int(np.partition(lower, -k)[-k]) if n_documents >= k else 0, 1)
        if not ((slack > 0) & (lower + slack >= worst)).any():
            break
    return lower


def _search(queries: list[tuple[object, np.ndarray]], weights: np.ndarray, n_documents: int, n_terms: int, k: int,
            item_type: pa.DataType) -> Callable:
    """``id, length, terms, counts`` to the ``k`` best documents of the task for each query: ``item, id, score``."""
    def best_first(scores: np.ndarray, ids: pa.Array) -> np.ndarray:
        order = pc.sort_indices(pa.table({"id": ids, "score": scores}), [("score", "descending"), ("id", "ascending")])
        return order.to_numpy()[:k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in batches:
            held = np.diff(batch.column("terms").offsets.to_numpy())
            documents = np.repeat(np.arange(len(batch)), held)
            terms = batch.column("terms").flatten().to_numpy(zero_copy_only=False)
            counts = batch.column("counts").flatten().to_numpy(zero_copy_only=False)
            length = batch.column("length").to_numpy(zero_copy_only=False)
            # a document of average length has 100 here, a very short one 50
            breadth = 100 - 50 + 50 * length * n_documents // max(n_terms, 1)
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * breadth[documents]))
            order = np.argsort(-impacts, kind="stable")
            order = order[impacts[order] > 0]
            impacts, documents, terms = impacts[order], documents[order], terms[order]
            asked = np.full(len(weights), -1)
            for n, (_, query) in enumerate(queries):
                asked[query] = np.arange(len(query))
                mine = np.flatnonzero(asked[terms] >= 0)
                old_ids, old_scores = best.get(n, (None, np.zeros(0, np.int64)))
                floor = int(old_scores[-1]) if len(old_scores) >= k else 0
                scores = resolve(impacts[mine], documents[mine], asked[terms[mine]], len(batch), k, floor)
                asked[query] = -1
                worst = np.partition(scores, -k)[-k] if len(scores) >= k else 0
                rows = np.flatnonzero(scores >= max(floor, worst, 1))
                if len(rows):
                    ids, scores = batch.column("id").take(pa.array(rows)), scores[rows]
                    if old_ids is not None:
                        ids, scores = pa.concat_arrays([old_ids, ids]), np.concatenate([old_scores, scores])
                    kept = best_first(scores, ids)
                    best[n] = ids.take(pa.array(kept)), scores[kept]
        for n, (ids, scores) in best.items():
            yield pa.RecordBatch.from_pydict({"item": pa.array([queries[n][0]] * len(ids), item_type), "id": ids, "score": pa.array(scores)})

    return run


def search(documents: DataFrame, queries: DataFrame, k: int = 50, *, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", terms_per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query, equal scores by smaller id.

    Terms are runs of digits, letters and all characters beyond ASCII, with A-Z in lower
    case; each counts once per query.  A rare term weighs most, one in every document
    nothing.  Documents without terms, with null or empty texts, are in no result and no
    statistic.  A repeated document is ranked once per row; a null id comes last among
    equal scores.  The rows of a repeated query id are one query.  Queries are taken
    in passes of about ``terms_per_pass`` terms, so any number of them is allowed.

    Returns ``query_col, rank`` (from 1), ``id_col, score``.
    """
    asked = queries.select(F.col(query_col).alias("item"), text_of(text_col).alias("text"))
    item_type, id_type = asked.schema["item"].dataType.simpleString(), documents.schema[id_col].dataType.simpleString()
    terms = stored(asked.mapInArrow(_to_terms, f"item {item_type}, term string").distinct())
    passes = -(-terms.count() // terms_per_pass)
    found = None
    for number in range(passes):
        mine = terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).groupBy("item").agg(F.collect_list("term").alias("terms"))
        part = _search_pass(documents.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")), mine.toArrow(), k, item_type, id_type)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = queries.sparkSession.createDataFrame([], f"item {item_type}, id {id_type}, score long")
    ranking = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
            .select(F.col("item").alias(query_col), "rank", F.col("id").alias(id_col), "score"))


def _search_pass(texts: DataFrame, queries: pa.Table, k: int, item_type: str, id_type: str) -> DataFrame:
    """The best documents of every task for some queries (``item, terms``)."""
    numbers = {}
    for terms in queries["terms"].to_pylist():
        for term in terms:
            numbers.setdefault(term.encode(), len(numbers))
    postings = stored(texts.mapInArrow(_count_terms(numbers), f"id {id_type}, length long, terms array<int>, counts array<long>"))
    n_documents, n_terms = postings.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = postings.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(len(numbers), np.int64)
    for term, count in holding.toArrow().to_pandas().itertuples(index=False):
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * count + 1)))
    asked = [(item, np.array([numbers[t.encode()] for t in terms], np.int64))
             for item, terms in zip(queries["item"].to_pylist(), queries["terms"].to_pylist(), strict=True)]
    return (postings.where(F.size("terms") > 0)
            .mapInArrow(_search(asked, weights, n_documents, n_terms, k, queries["item"].type), f"item {item_type}, id {id_type}, score long"))
