"""The dataset manifest, ranked search and vector join against plain recomputations on small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tapeworks.llm import grid_join, lexical_search, merkle
from tapeworks.llm.positions import numbered


def test_positions_continue_over_all_tasks(spark):
    rows = spark.range(5000).selectExpr("if(id % 10 < 7, 'a', 'b') as g", "5000 - id as k").repartition(16)
    found = numbered(rows, "g", ["k"]).toPandas().sort_values(["g", "k"])
    for _, group in found.groupby("g"):
        assert group["position"].tolist() == list(range(len(group)))
        assert set(group["size"]) == {len(group)}


# ---------------------------------------------------------------- manifest
def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _plain_tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _plain_siblings(levels, i):
    for level in levels[:-1]:
        first = i // 3 * 3
        yield level[first:i], level[i + 1 : first + 3]
        i //= 3


def _plain_manifest(rows):
    """``rows`` (id, source, text, text now) to id -> the manifest's columns, level by level over whole lists."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        by_source[row[1]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _plain_tree([_leaf(*r[:3]) for r in by_source[s]]) for s in sources}
    top = _plain_tree([trees[s][-1][0] for s in sources])
    root, found = top[-1][0], {}
    for n, source in enumerate(sources):
        for i, (key, _, _, now) in enumerate(by_source[source]):
            way = [*_plain_siblings(trees[source], i), *_plain_siblings(top, n)]
            folded = _leaf(key, source, now)
            for before, after in way:
                folded = _digest(*before, folded, *after)
            found[key] = (trees[source][0][i], trees[source][-1][0], root,
                          _digest(*(d for before, after in way for d in (*before, *after))), folded, folded == root)
    return found


def _manifest(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, now string")
    return {r[0]: tuple(r)[1:] for r in merkle.manifest(table, ["doc_id", "source", "text"], found={"text": "now"}).collect()}


@pytest.mark.parametrize("sizes", [[1], [2, 1], [3, 4, 10, 1], [1] * 30])
def test_manifest_equals_a_plain_one(spark, sizes):
    sources = [None, "", "é", "Z", "a"] + [f"s{i}" for i in range(30)]
    rows = [(100 * s + i, sources[s], None if i == 1 else f"text\n{i}", None if i == 1 else f"text\n{i}" if i % 2 else f"text{i}")
            for s, n in enumerate(sizes) for i in range(n)]
    found = _manifest(spark, rows)
    assert found == _plain_manifest(rows)
    assert [found[r[0]][-1] for r in rows] == [r[2] == r[3] for r in rows]


def test_manifest_of_a_source_beyond_one_block(spark):
    rows = [(i, "one" if i % 20 else "two", "t", "t" if i % 7 else "changed") for i in range(merkle.BLOCK * 3 + 2)]
    assert _manifest(spark, rows) == _plain_manifest(rows)


def test_manifest_takes_repeated_rows_clashing_names_and_empty_tables(spark):
    rows = [(1, "a", "x", "p", 0), (1, "a", "x", "q", 1), (None, None, None, "r", 2)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string, position int")
    found = merkle.manifest(table, ["doc_id", "source", "text"]).collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: r.doc_id or 0)] == [None, 1, 1]
    assert all(r.verified for r in found)
    assert merkle.manifest(table.limit(0), ["doc_id", "source", "text"]).count() == 0


# ---------------------------------------------------------------- ranked search
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _plain_search(documents, queries, k):
    terms = {d: _TERM.findall((t or "").translate(_LOWER)) for d, t in documents}
    n_documents, n_terms = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    held = Counter(t for found in terms.values() for t in set(found))
    rows = []
    for item, text in queries:
        scores = Counter()
        for term in set(_TERM.findall((text or "").translate(_LOWER))):
            weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[term] + 1)))
            for d, found in terms.items():
                if tf := found.count(term):
                    scores[d] += weight * (10**9 * tf // (1000 * tf + 20 * (50 + 50 * len(found) * n_documents // n_terms)))
        best = sorted(((d, s) for d, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:k]
        rows += [(item, n, d, s) for n, (d, s) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("per_pass", [200_000, 3])
def test_search_equals_scoring_every_document(spark, per_pass):
    rng = np.random.default_rng(5)
    words = ["the", "Of", "ÉTÉ", "été", "rust_belt", "x1", "日本", "a-b", "", "zebra"]
    documents = [(i, " ".join(rng.choice(words, rng.integers(0, 30), p=np.r_[0.4, [0.6 / 9] * 9]))) for i in range(300)]
    documents += [(300, None), (301, "..."), (302, documents[0][1]), (303, documents[0][1])]
    queries = [(1, "the zebra of x1"), (2, None), (3, "été ÉTÉ, belt!"), (4, "unknown"), (5, "a b 日本 the the"), (6, "OF")]
    found = lexical_search.search(spark.createDataFrame(documents, "doc_id long, text string").repartition(5),
                                  spark.createDataFrame(queries, "item_id long, text string"), 7, terms_per_pass=per_pass)
    assert sorted(map(tuple, found.collect())) == _plain_search(documents, queries, 7)


def test_search_of_empty_tables_and_clashing_names(spark):
    documents = spark.createDataFrame([(1, "word", "x"), (2, "other", "y")], "doc_id long, text string, item string")
    queries = spark.createDataFrame([(1, "word", 1)], "item_id long, text string, terms int")
    assert [tuple(r)[:3] for r in lexical_search.search(documents, queries).collect()] == [(1, 1, 1)]
    assert lexical_search.search(documents.limit(0), queries).count() == 0
    assert lexical_search.search(documents, queries.limit(0)).count() == 0


def test_terms_of_long_texts_are_not_cut():
    text = b"Alpha beta-gamma  delta" * 50
    assert [t for part in lexical_search._terms(text, 7) for t in part] == [t for part in lexical_search._terms(text) for t in part]


def test_reading_ends_early_with_exact_best_scores():
    rng = np.random.default_rng(3)
    n, terms = 4000, 12
    table = rng.integers(1, 10**6, (terms, n)) * (rng.random((terms, n)) < 0.3) 
    table[:, :20] = rng.integers(10**6, 10**7, (terms, 20))  # a few documents hold every term, and stand out
    term, document = np.nonzero(table)
    order = np.argsort(-table[term, document])
    read = lexical_search.resolve(table[term, document][order], document[order], term[order], n, 10, first_read=64)
    full = table.sum(0)
    best = np.argsort(-full)[:10]
    assert (read[best] == full[best]).all() and np.sort(read)[-10:].tolist() == np.sort(full)[-10:].tolist()
    assert (read < full).any()


# ---------------------------------------------------------------- vector join
def _plain_links(rows, cosine):
    sound = [r for r in rows if r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])]
    links = defaultdict(set)
    for i, (a, u, label, *_) in enumerate(sound):
        for b, v, other, *_ in sound[i + 1 :]:
            if label == other and len(u) == len(v) and np.dot(u, v) / np.linalg.norm(u) / np.linalg.norm(v) >= cosine:
                links[a].add(b)
                links[b].add(a)
    found = {}
    for key, *_ in rows:
        seen, todo = {key}, [key]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        found[key] = (len(links[key]), min(seen), min(seen) == key)
    return found


@pytest.mark.parametrize("values", [grid_join.BLOCK_VALUES, 120])
def test_vector_join_equals_comparing_all_pairs(spark, monkeypatch, values):
    monkeypatch.setattr(grid_join, "BLOCK_VALUES", values)
    monkeypatch.setattr(grid_join, "FAN_OUT", 2)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 12))
    vectors = [(centres[i % 40] + rng.normal(size=12) * rng.choice([0.05, 0.12])).tolist() for i in range(400)]
    vectors[50:140] = [vectors[50]] * 90
    rows = [(i, v, i % 3 if i % 11 else None) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [0.0] * 12, 1), (1002, [None] + [1.0] * 11, 1), (1003, [float("nan")] * 12, 1),
             (1004, [float("inf")] + [0.0] * 11, 1), (1005, [], 1), (1006, [1.0, 1.0], 1), (1007, [2.0, 2.0], 1),
             (1008, [3e38] * 12, 0), (1009, [1e-30] * 12, 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, block string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in grid_join.near_vectors(table).collect()}
    assert found == _plain_links(rows, 0.98)
    assert max(n for n, _, _ in found.values()) > 20


def test_vector_join_of_an_empty_table_and_a_chain(spark):
    angles = [0, 10, 20, 30, 90]
    rows = [(9 - i, [math.cos(math.radians(a)), math.sin(math.radians(a))], 1) for i, a in enumerate(angles)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in grid_join.near_vectors(table).collect()}
    assert found == {9: (1, 6), 8: (2, 6), 7: (2, 6), 6: (1, 6), 5: (0, 5)}
    assert grid_join.near_vectors(table.limit(0)).count() == 0
