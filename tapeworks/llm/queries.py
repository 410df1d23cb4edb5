"""The corpus operators applied to the tables of a corpus folder.

Each function takes a session and a folder with ``documents.parquet`` and, where
it says so, other tables; it returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.llm import bpe, exact_dedup, grid_join, jaccard_join, language_id, lexical_search, mixing, neighbours, quality, toxicity
from tapeworks.llm import token_counts as token_counts_
from tapeworks.llm.common import fold
from tapeworks.sources.tables import read_table


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text but for white space; the smallest id of each stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document goes into a mix of 150% of all words, no source more than twice."""
    return mixing.mix(read_table(spark, root, "documents"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from these."""
    path = bpe.vocabulary_file()
    return (bpe.decode(bpe.encode(read_table(spark, root, "documents"), path), path)
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by 90% or more, linked step by step."""
    return jaccard_join.jaccard_components(read_table(spark, root, "documents"), words=3, percent=90)


def _scored(spark: SparkSession, root: str, score, label: str, folds: int, held_out: int) -> DataFrame:
    """Scores of all documents by a classifier that one fold of the labels is kept from."""
    labels = read_table(spark, root, "labels").where(fold("doc_id", folds) != held_out)
    return (score(read_table(spark, root, "documents"), labels, label_col=label)
            .select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the ``labels`` table."""
    return _scored(spark, root, toxicity.score_toxicity, "toxic", 4, 2)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the ``labels`` table."""
    return _scored(spark, root, quality.score_quality, "quality", 5, 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, from its text, its source and the web pages that show it.

    The address of a page in ``pages`` ends in the number of the document it shows, maybe
    with an extension, a slash, a query or a fragment; of several such pages the first counts.
    """
    shown = F.regexp_extract("url", r"/(\d{1,18})(?:\.\w+)?/?(?:[?#].*)?$", 1)
    pages = (read_table(spark, root, "pages").select(shown.alias("shown"), "page_id", "url", F.regexp_extract("html", "(?is)<html[^>]*>", 0).alias("markup"))
             .where("shown != ''").groupBy(F.col("shown").cast("long").alias("page_of"))
             .agg(F.min(F.struct("page_id", "url", "markup")).alias("page")))
    documents = read_table(spark, root, "documents")
    labelled = documents.select("text", "lang")
    rows = (documents.select("doc_id", "text", "source").join(pages, F.col("doc_id") == F.col("page_of"), "left")
            .select("doc_id", "text", "source", "page.url", "page.markup"))
    return language_id.identify_languages(rows, labelled, markup_col="markup", url_col="url", host_col="source")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document has under a unigram model.

    Its pieces are those of a public BPE vocabulary, their probabilities those in the documents.
    """
    documents, path = read_table(spark, root, "documents"), token_counts_.vocabulary_file()
    return token_counts_.count_tokens(documents, path, scores=token_counts_.piece_scores(documents, path))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that share most with each item of the ``benchmark`` table."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of the same label with a cosine of 0.98 or more, linked step by step."""
    return grid_join.near_vectors(read_table(spark, root, "embeddings"))
