"""From raw documents to token ids: five stages, each reading what the one before kept.

``run(spark, root)`` takes the documents of a corpus folder through language
identification, exact and near-duplicate removal, source mixing and BPE encoding.
The output of every stage is written to the session's shared folder, so a stage
never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeworks.llm import bpe, exact_dedup, jaccard_join, language_id, mixing
from tapeworks.llm.common import stored
from tapeworks.sources.tables import read_table


def _only(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose doc_id is in ``kept``, with their own columns."""
    return documents.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").select(documents.columns)


def identify_language(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters and those in none of the corpus' languages."""
    found = language_id.identify_languages(documents, documents, host_col="source")
    return _only(documents, found.where("accepted"))


def drop_exact_copies(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of those with the same text, and one row of it."""
    return _only(documents, exact_dedup.exact_duplicates(documents).where("kept")).dropDuplicates(["doc_id"])


def drop_near_copies(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles overlap by 80% or more."""
    return _only(documents, jaccard_join.jaccard_components(documents).where("doc_id = component_id"))


def mix_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Repeats or leaves out documents so that each source gets its share of the mix."""
    return mixing.mixed_documents(documents)


def encode(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Token ids of each document in the mix."""
    return bpe.encode(documents, bpe.vocabulary_file())


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    documents = read_table(spark, root, "documents")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, root))
    return documents
