"""Text operators against brute force, on small texts made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

import corpus_pipeline
from tapeworks.llm import bpe, exact_dedup, jaccard_join, mixing, queries, token_counts

SCHEMA = "doc_id long, text string, source string, keep_id string, id string"
WORDS = "a b c d e f g h i j k l m n o p q r s t u v w x y z".split()


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    """Documents with two more columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, source(i), "x", "y") for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    rng = random.Random(4)
    base = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(60)]
    near = []
    for _ in range(30):
        copy = list(base)
        copy[rng.randrange(60)] = "Zz"
        near.append(" ".join(copy))
    return [None, "", " ", "\t\n", "one", "One", "two words", "two  words", "two words", " ".join(base), "  ".join(base),
            *near, *near[:3], "é" * 5000, "é" * 5000, "long " * 3000, "mixed <|endoftext|> \U0001f600 text"]


def shingles(text, n):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return frozenset(zip(*[words[i:] for i in range(n)])) if len(words) >= n else frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize("moduli", [exact_dedup.MODULI, (3, 5)])  # with tiny moduli most fingerprints collide
def test_exact_duplicates_match_brute_force(spark, moduli):
    texts = odd_texts()
    same = [re.sub(r"[ \t-\r]+", " ", t or "") for t in texts]
    found = exact_dedup.exact_duplicates(documents(spark, texts), chunk_chars=700, moduli=moduli).collect()
    assert len(found) == len(texts)
    for r in found:
        group = [i for i, t in enumerate(same) if t == same[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (group[0], len(group), r.doc_id == group[0])
        assert r.text_sha256 == hashlib.sha256(same[r.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("moduli", [exact_dedup.MODULI, (3, 5)])
def test_repeated_rows_count_as_copies(spark, moduli):
    once = documents(spark, ["alone", "same", "same", "other", "long " * 300, "long " * 300, "last"])
    repeated = once.unionByName(once.where("doc_id IN (1, 2, 3, 4)")).unionByName(once.where("doc_id IN (1, 4)"))
    found = exact_dedup.exact_duplicates(repeated, chunk_chars=700, moduli=moduli).collect()
    groups = {0: (0, 1), 1: (1, 5), 2: (1, 5), 3: (3, 2), 4: (4, 4), 5: (4, 4), 6: (6, 1)}
    assert sorted(r.doc_id for r in found) == [0, 1, 1, 1, 2, 2, 3, 3, 4, 4, 4, 5, 6]
    assert all((r.keep_id, r.group_size) == groups[r.doc_id] for r in found)
    assert sorted(r.doc_id for r in found if r.kept) == [0, 1, 3, 4, 6]


def test_pipeline_keeps_one_row_of_repeated_ones(spark):
    once = documents(spark, ["alone", "same", "same", "other"])
    kept = corpus_pipeline.drop_exact_copies(spark, once.unionByName(once), "")
    assert sorted(kept.collect()) == sorted(once.where("doc_id != 2").collect())


@pytest.mark.parametrize(("words", "percent", "together"), [(3, 90, 4096), (5, 80, 4096), (5, 80, 3), (1, 50, 7)])
def test_jaccard_components_match_brute_force(spark, words, percent, together):
    texts = odd_texts()
    sets = [shingles(t, words) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:  # spread the smallest id until nothing changes
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = jaccard_join.jaccard_components(documents(spark, texts), words=words, percent=percent, together=together).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_a_large_tile_is_spread_over_tasks(spark):
    tiles = spark.range(0, 40_000, 1, 8).select(F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(-1).alias("tile"), "id")
    found = jaccard_join._shared_tiles(tiles).withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(found["id"]) == [i for i in range(40_000) if i % 4] and set(found["tile"]) == {-1}
    assert found.groupby("task").size().max() < 15_000


def test_signatures_never_differ_by_more_than_the_sets():
    rng = np.random.default_rng(1)
    for size in (1, 50, 3000):
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        b = np.unique(np.concatenate([a[: size // 2], rng.integers(0, 2**63, size // 3, dtype=np.uint64)]))
        x, y = jaccard_join.signature(a), jaccard_join.signature(b)
        for words in (min(len(x), len(y)), jaccard_join.SIGNATURE_WORDS):
            bits = np.bitwise_count(jaccard_join.folded(x, words) ^ jaccard_join.folded(y, words)).sum()
            assert bits <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("percent", [50, 80, 90, 99])
def test_linked_sets_always_share_a_tile(percent):
    rng = np.random.default_rng(percent)
    counts = rng.integers(0, 5, 1 << 10)
    for size in [*range(1, 60), 200, 1000, 5000]:
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        for part in (percent / 100, (1 + percent / 100) / 2, 1):
            common = rng.permutation(a)[: max(1, int(np.ceil(len(a) * part)))]
            added = rng.integers(0, 2**63, rng.integers(0, size // 10 + 2), dtype=np.uint64)
            b = np.unique(np.concatenate([common, added]))
            linked = 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
            if linked and len(np.setxor1d(a, b)):
                assert len(np.intersect1d(jaccard_join.tiles_of(a, percent, counts), jaccard_join.tiles_of(b, percent, counts)))


def test_bpe_equals_the_library_with_every_word_cut(spark):
    path = bpe.vocabulary_file()
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts() + ["".join(random.Random(k).choice(["ab", "the", "'s", "!", "9", "中", "é"]) for _ in range(900)) for k in range(30)]
    found = bpe.decode(bpe.encode(documents(spark, texts), path, leaf_chars=40), path).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_counts_equal_the_library_even_on_ties(spark):
    path = token_counts.vocabulary_file()
    library = Tokenizer(models.Unigram(token_counts.read_vocabulary(path), unk_id=0, byte_fallback=True))
    texts = odd_texts()
    for r in token_counts.count_tokens(documents(spark, texts), path).collect():
        text = texts[r.doc_id]
        assert r.n_tokens == (len(library.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)
    equal = [("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("?", -9.0)]
    tied, own = Tokenizer(models.Unigram(equal, unk_id=5)), token_counts.PieceCounter(equal)
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choice("aabbx") for _ in range(rng.randint(1, 12)))
        assert own.segment(text) == len(tied.encode(text).ids), text


def test_token_counts_use_the_probabilities_of_the_corpus(spark, tmp_path):
    path, rng = token_counts.vocabulary_file(), random.Random(6)
    words = "the international understanding of neighbouring documents, however: unbelievable tokenization\nwas 中 é 123".split(" ")
    texts = [" ".join(rng.choices(words, k=50)) for _ in range(40)] + [None, "", "two  spaces"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    model = SentencePieceProcessor(model_file=path)
    counts = np.ones(model.get_piece_size())
    for ids in model.encode([t for t in texts if t]):
        np.add.at(counts, [i for i in ids if not model.is_byte(i)], 1)
    pieces = [p for p, _ in token_counts.read_vocabulary(path)]
    library = Tokenizer(models.Unigram(list(zip(pieces, np.log(counts / counts.sum()).tolist(), strict=True)), unk_id=0, byte_fallback=True))
    found = {r.doc_id: r.n_tokens for r in queries.token_counts(spark, str(tmp_path)).collect()}
    assert found == {i: len(library.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for i, t in enumerate(texts)}


def test_mix_meets_targets_and_caps(spark):
    rng = random.Random(3)
    texts = [" ".join(["w"] * rng.choice([0, 1, 3, 10, 40, 200])) for _ in range(900)] + [None]
    names = lambda i: ["big", "big", "big", "b2", None, "tiny"][i % 6]
    found = mixing.mix(documents(spark, texts, names)).toPandas()
    again = mixing.mix(documents(spark, texts, names)).toPandas()
    assert found.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    found["source"] = [names(i) or "~" for i in found["doc_id"]]
    assert len(found) == len(texts) and (found["taken"] <= 2 * found["size"]).all()
    by = found.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert abs(by["target"].sum() - 1.5 * by["size"].sum()) < 1e-6 * by["size"].sum()
    assert (by["target"] <= 2 * by["size"] + 1e-6).all() and ((by["taken"] - by["target"]).abs() <= 0.02 * by["target"] + 3).all()


def test_empty_tables_give_empty_results(spark):
    none, path = documents(spark, []), bpe.vocabulary_file()
    for found in (exact_dedup.exact_duplicates(none), jaccard_join.jaccard_components(none), mixing.mix(none), bpe.encode(none, path),
                  token_counts.count_tokens(none, token_counts.vocabulary_file())):
        assert found.count() == 0


def test_words_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 4)
    own, encoded = bpe.TreeEncoder(bpe.vocabulary_file()), []
    encode_words = own.encode_words
    monkeypatch.setattr(own, "encode_words", lambda words: encoded.extend(words) or encode_words(words))
    texts = [b"one two three", b"one two four <|startoftext|>x", b"one four"]
    for text in texts:
        whole = own.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        assert own.encode_all([text]) == [np.array(whole, "<u4").tobytes()]
    assert sorted(encoded) == sorted(["one", "two", "three", "four", "<|startoftext|>x"])


def test_long_texts_that_differ_do_not_leave_their_tile():
    rng = np.random.default_rng(1)
    first, other = (np.sort(rng.integers(0, 2**63, 1500).astype(np.uint64)) for _ in range(2))
    sets = [first, first[:1450], other]
    signatures = [jaccard_join.signature(s) for s in sets]
    short = np.array([jaccard_join.folded(s, jaccard_join.SIGNATURE_WORDS) for s in signatures]).view(np.int64)
    rows = pa.RecordBatch.from_arrays(
        [pa.array([7] * 3), pa.array([0, 1, 2]), pa.array([0, 1, 2]), pa.array([len(s) for s in sets]),
         pa.StructArray.from_arrays([pa.array(w) for w in short.T.copy()], jaccard_join.BITS), pa.array([s.tobytes() for s in signatures])],
        ["tile", "id", "component", "n_shingles", "bits", "signature"])
    pairs = [(p["a"], p["b"]) for batch in jaccard_join._compare_tiles(80)(iter([rows])) for p in batch.to_pylist()]
    assert pairs == [(0, 1)]
