"""The whole corpus pipeline on a small table made up for the test, and models learned from very few labels."""

import corpus_pipeline
from tapeworks.llm import quality


def test_pipeline_takes_columns_named_like_its_own(spark, tmp_path):
    words = {"en": "the house and the old garden were quiet in the morning light when she came home again",
             "es": "la casa y el jardín estaban tranquilos por la mañana cuando ella volvió del mercado con pan"}
    rows = []
    for i in range(40):
        lang = "en" if i % 2 else "es"
        text = " ".join(f"{word}{i // 4 if k % 5 == 0 else ''}" for k, word in enumerate(words[lang].split() * 3))
        rows.append((i, text, lang, f"s{i % 3}", len(text), 1, 2, 3, "x"))
    rows += [(40, rows[0][1], "es", "s0", 1, 1, 2, 3, "x"), (41, None, None, None, None, 1, 2, 3, "x"), (42, "", "en", "s1", 0, 1, 2, 3, "x")]
    schema = ("doc_id long, text string, lang string, source string, n_chars long, kept_id int, mixed_id int, repetitions int, component_id string")
    documents = spark.createDataFrame(rows, schema)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert kept and not kept & {40, 41, 42}  # a copy, and two without text
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, str(tmp_path)).columns == documents.columns, name


def test_quality_learns_from_one_label_per_class(spark):
    documents = spark.createDataFrame([(1, "A calm sentence about rivers, trees and the sky."), (2, "$$$ !!! 000 ### $$$"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(documents, labels).collect()}
    assert scores[1] > 0.5 > scores[2] and 0 <= scores[3] <= 1
