"""Classifiers, chat format, neighbours and language identification on made-up rows."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeworks.llm import chat, language_id, neighbours, quality, queries, toxicity
from tapeworks.llm.common import utf8

SYLLABLES = ["ba", "lo", "ri", "ne", "tu", "ka", "mi", "so", "de", "va"]


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.text(), st.text(alphabet="<>|[]/\\sINSTYend\n ok") | st.text())))
def test_chat_format_reads_back_exactly(turns):
    conversation, spans = chat.format_turns(turns)
    assert chat.parse_turns(conversation) == turns
    assert [chat.unescape(conversation[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]
    assert conversation.count(chat.TURN) == conversation.count(chat.END) == len(turns)


def test_best_branch_of_a_reply_tree(spark):
    # made-up tree 1: 1 -> 2 -> 4 -> 5 and 1 -> 3; tree 2 is a circle; tree 3 answers a missing message
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "weak", 1.0), (1, 3, 1, "assistant", "good", 9.0), (1, 4, 2, "user", None, None),
            (1, 5, 4, None, "end", 2.0), (2, 1, 2, "user", "x", 0.0), (2, 2, 1, "user", "y", 0.0), (3, 7, 6, "user", "lost", 0.0), (3, 7, 6, "user", "lost", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    found = {(r.tree, r.branch): chat.parse_turns(r.conversation) for r in chat.format_conversations(messages, branches=2).collect()}
    assert found == {(1, 1): [("user", "q"), ("assistant", "good")], (1, 2): [("user", "q"), ("assistant", "weak"), ("user", ""), ("", "end")],
                     (3, 1): [("user", "lost")]}


def test_conversations_of_every_length_stay_whole(spark):
    turns = [(n, t, "user", f"{n}.{t}") for n in range(1, 18) for t in range(n)]
    found = chat.format_conversations(chat.as_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    assert {r.tree: [t for _, t in chat.parse_turns(r.conversation)] for r in found.collect()} == {n: [f"{n}.{t}" for t in range(n)] for n in range(1, 18)}


def test_toxicity_finds_insults_with_gaps_and_inserted_letters():
    rng = random.Random(1)
    insults = ["grumbox", "zwiffel"]  # made up
    texts, labels = [], []
    for i in range(400):
        words = prose(rng, 40).split()
        if i % 4 == 0:
            words[rng.randrange(40)] = insults[i // 4 % 2]
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    table, slope, offset = toxicity.fit(toxicity.distinct_words(pa.array(texts[:300])), np.array(labels[:300]))
    score = lambda t: 1 / (1 + np.exp(-(slope * toxicity.text_scores(*utf8(pa.array(t)), table) + offset)))
    assert ((score(texts[300:]) >= 0.3) == np.array(labels[300:])).mean() > 0.97
    clean = prose(rng, 30)
    assert (score([f"{clean} {x} {clean}" for x in ("grumbox", "gr.um-box", "grumxbox", "g r u m b o x", "GRUMBOX!")]) > score([clean])[0] + 0.2).all()
    assert (score(["", " ", "..."]) < 0.3).all()


def test_quality_learns_from_labels_and_scores_odd_texts(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(20, 90)) + "." if i % 3 else " | ".join(prose(rng, 30).upper().split()) + "!!" for i in range(300)] + [None, "", "x" * 100_000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(201, None)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality.score_quality(documents, labels).collect()}
    assert len(found) == len(texts) and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300))
    assert {r.score for r in quality.score_quality(documents, labels.where("quality = 1")).collect()} == {1.0}


def test_languages_and_rejection(spark):
    rng = random.Random(5)
    north, south = ["sch", "ung", "ein", "ber"], ["ita", "elo", "osa", "uri"]  # two made-up languages
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    rows = [(i, text(north if i % 2 else south), "n" if i % 2 else "s", "http://a.example.org/x", '<html lang="n">' if i % 2 else None) for i in range(60)]
    rows += [(90, None, None, None, None), (91, "12 34", None, None, None), (92, "Это другой язык и другие буквы", None, None, None), (93, "ein", None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, url string, markup string")
    found = {r.doc_id: r for r in language_id.identify_languages(documents, documents.where("doc_id < 60"), url_col="url", markup_col="markup").collect()}
    assert len(found) == len(rows)
    assert all(found[i].language == ("n" if i % 2 else "s") for i in range(60))
    assert [found[i].accepted for i in (90, 91, 92, 93)] == [False, False, False, True]
    assert found[93].language == "n"


def test_pages_are_found_by_every_form_of_address(spark, tmp_path):
    ends = ["", "/", ".html", "#top", "?utm_source=feed", "?page=2&ref=x", "/?page=2", "/#top", ".html?page=2"]
    documents = [(i, "sch ung ein ber", "de", "a.example.org") for i in range(len(ends) + 1)]  # made up, like the pages
    pages = [(i, f"http{'s' * (i % 2)}://a.example.org/en/{i}{end}", '<html lang="de">') for i, end in enumerate(ends)]
    pages.append((99, f"https://a.example.org/en/{len(ends)}/about", '<html lang="de">'))
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.doc_id: r.declared for r in queries.document_languages(spark, str(tmp_path)).collect()}
    assert found == {i: "de" for i in range(len(ends))} | {len(ends): None}


def test_neighbours_are_near_and_exactly_scored(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0] * 3), (9100, vectors[100].tolist()), (100, vectors[100].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0")).toPandas()
    ids, every, hits = np.append(np.arange(3000), 9100), np.vstack([vectors, vectors[100:101]]).astype(float), 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((every - every[ids == query][0]) ** 2).sum(axis=1))
        distance[ids == query] = np.inf
        assert own.sort_values("rank")["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], [distance[ids == v][0] for v in own["vec_id"]], rtol=1e-12)
        hits += len(set(own["vec_id"]) & set(ids[np.argsort(distance, kind="stable")[:10]]))
    assert found["query_id"].nunique() == 31 and hits >= 0.9 * 310
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
