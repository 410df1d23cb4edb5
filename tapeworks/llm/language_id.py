"""Language identification by fusing evidence in Bayes' rule.

Four kinds of evidence speak for a language:

* the text: likelihoods of its character trigrams, learned from labelled texts;
* the language its markup declares;
* the suffix of its address;
* where it comes from: a prior for its host, smoothed towards that of the host's
  domain, which is smoothed towards that of the whole corpus.

How far declarations and suffixes can be trusted is counted in the data, as the
priors are, by grouped aggregation over what the texts alone say.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.llm.common import mix, stored, text_of, utf8

#: Labelled texts the likelihoods are learned from, per language.
FIT_TEXTS = 500
#: Cells that trigrams are hashed to.
CELLS = 1 << 16
#: Trigrams of a text count as so many independent ones at most; neighbours overlap.
EVIDENCE = 200
#: Texts whose host or domain outweighs the next wider prior.
HOST_STRENGTH = 20.0

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 32
_FOLD[:0x41] = 32  # digits, punctuation and white space separate words
_FOLD[0x5B:0x61] = _FOLD[0x7B:0x80] = 32


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Per text, the cells of its byte trigrams; those without a letter are left out."""
    for first, last in zip(offsets[:-1], offsets[1:], strict=True):
        part = _FOLD[data[first:last]].astype(np.uint64)
        if len(part) < 3:
            part = np.concatenate([np.full(1, 32, np.uint64), part, np.full(2, 32, np.uint64)])
        three = part[:-2] << np.uint64(16) | part[1:-1] << np.uint64(8) | part[2:]
        three = three[(part[1:-1] != 32)]
        yield (mix(three) % np.uint64(CELLS)).astype(np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each text by the cells of its trigrams and how often each occurs."""
    for batch in batches:
        found = [np.unique(cells, return_counts=True) for cells in _trigrams(*utf8(batch.column("text")))]
        cells, times = (pa.array([f[k] for f in found], pa.list_(pa.int64())) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("draw"), cells, times], ["lang", "draw", "cells", "times"])


def fit_likelihoods(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Log-likelihoods of trigrams by language from at most FIT_TEXTS different labelled texts of each.

    The texts are drawn by a hash and counted whole; at most CELLS numbers of each
    reach the driver.  Returns the languages, a row of log-probabilities for each, and for each the
    mean log-likelihood below which more than half of a text's trigrams are foreign.
    """
    texts = (labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
             .select(F.col(lang_col).cast("string").alias("lang"), F.xxhash64(text_col).alias("draw"), F.col(text_col).cast("string").alias("text")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    chosen = texts.select("lang", "draw").distinct().withColumn("place", place).where(F.col("place") <= FIT_TEXTS).drop("place")
    sample = (texts.join(F.broadcast(chosen), ["lang", "draw"]).groupBy("lang", "draw").agg(F.first("text").alias("text"))
              .mapInArrow(_count_trigrams, "lang string, draw long, cells array<long>, times array<long>")
              .orderBy("lang", "draw").toArrow())
    of = np.array(sample.column("lang").to_pylist(), object)
    languages = sorted(set(of))
    cells, times = ([x.values.to_numpy() for x in sample.column(c)] for c in ("cells", "times"))
    counts, least = np.full((len(languages), CELLS), 0.05), []
    members = [np.flatnonzero(of == language) for language in languages]
    for k, own in enumerate(members):
        for i in own:
            counts[k][cells[i]] += times[i]
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    for k, own in enumerate(members):
        usual = np.median([times[i] @ logs[k][cells[i]] / times[i].sum() for i in own if len(cells[i])] or [0.0])
        least.append((usual + logs[k].min()) / 2)
    return languages, logs, np.array(least)


def _text_evidence(languages: list[str], logs, least: np.ndarray):
    """Adds per language the log-likelihood of a text, and whether it fits any of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = np.ascontiguousarray(logs.value.T)
        for batch in batches:
            found, known = [], []
            for cells in _trigrams(*utf8(batch.column("text"))):
                if not len(cells):
                    found.append([0.0] * len(languages))
                    known.append(False)
                    continue
                used, times = np.unique(cells, return_counts=True)
                mean = times @ model[used] / len(cells)
                found.append((mean * min(len(cells), EVIDENCE)).tolist())
                known.append(bool(mean.max() >= least[int(mean.argmax())]))
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], pa.array(found, pa.list_(pa.float64())), pa.array(known, pa.bool_())],
                                             [*rest, "text_log", "known"])

    return run


def declared_language(markup: Column) -> Column:
    """The language a page's html element declares, without its region; null when it declares none."""
    found = F.lower(F.regexp_extract(markup, r"(?is)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    return F.when(found != "", found)


def address_host(url: Column) -> Column:
    found = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def _logs(counts: DataFrame, key: list[str], languages: list[str], prior: list[Column] | None, name: str) -> DataFrame:
    """Smoothed log-shares of each language among the rows of a key."""
    sums = counts.groupBy(*key).agg(*[F.sum(F.when(F.col("guess") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(len(languages))],
                                    F.sum("n").alias("all"))
    base = prior or [F.lit(1 / len(languages))] * len(languages)
    return sums.select(*key, F.array(*[F.log((F.col(f"n{k}") + HOST_STRENGTH * base[k]) / (F.col("all") + HOST_STRENGTH))
                                       for k in range(len(languages))]).alias(name))


def identify_languages(documents: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                       markup_col: str | None = None, url_col: str | None = None, host_col: str | None = None) -> DataFrame:
    """The most probable language of each document.

    ``labelled`` (text, lang) supplies the texts the likelihoods are learned from.
    Markup, address and host columns are optional; a row with null there simply has
    less evidence.  Without a host column the host is that of the address.

    Returns one row per document: its id, ``language``, ``probability``, ``accepted`` and
    ``declared``.  A document is not accepted, and its language is null, when its text
    has no letters or resembles none of the languages.  Ties go to the language that
    comes first in the alphabet.
    """
    spark = documents.sparkSession
    languages, logs, least = fit_likelihoods(labelled)
    if not languages:
        return documents.select(F.col(id_col), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"),
                                F.lit(False).alias("accepted"), F.lit(None).cast("string").alias("declared"))
    null = F.lit(None).cast("string")
    url = F.col(url_col) if url_col else null
    host = F.col(host_col).cast("string") if host_col else null
    rows = documents.select(
        F.col(id_col).alias("id"), declared_language(F.col(markup_col)).alias("declared") if markup_col else null.alias("declared"),
        F.regexp_extract(F.coalesce(address_host(url), F.lit("")), r"\.([a-z]+)$", 1).alias("suffix"),
        F.coalesce(address_host(url), host, F.lit("")).alias("host"), text_of(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    model = spark.sparkContext.broadcast(logs)  # languages x CELLS numbers
    scored = stored(rows.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
                    .mapInArrow(_text_evidence(languages, model, least),
                                f"id {kind}, declared string, suffix string, host string, domain string, text_log array<double>, known boolean")
                    .withColumn("guess", F.when(F.col("known"), F.array_position("text_log", F.array_max("text_log")).cast("int") - 1)))

    counts = stored(scored.where("guess IS NOT NULL").groupBy("declared", "suffix", "host", "domain", "guess").agg(F.count("*").alias("n")))
    whole = {r["guess"]: r["n"] for r in counts.groupBy("guess").agg(F.sum("n").alias("n")).collect()}
    total = sum(whole.values())
    shares_of_all = [(whole.get(k, 0) + 1) / (total + len(languages)) for k in range(len(languages))]
    base = [F.lit(s) for s in shares_of_all]
    overall = F.array(*[F.lit(math.log(s)) for s in shares_of_all])
    by_domain = _logs(counts, ["domain"], languages, base, "domain_log")
    by_host = _logs(counts.join(by_domain, "domain"), ["host", "domain_log"], languages,
                    [F.exp(F.col("domain_log")[k]) for k in range(len(languages))], "host_log").drop("domain_log")
    # a declaration or suffix counts by how much more often its language occurs with it than at large
    by_declared = _logs(counts.where("declared IS NOT NULL"), ["declared"], languages, base, "declared_log")
    by_suffix = _logs(counts.where("suffix != ''"), ["suffix"], languages, base, "suffix_log")
    joined = (scored.join(by_host, "host", "left").join(by_declared, "declared", "left").join(by_suffix, "suffix", "left"))
    evidence = F.array(*[
        F.col("text_log")[k] + F.coalesce(F.col("host_log")[k], overall[k])
        + F.coalesce(F.col("declared_log")[k] - overall[k], F.lit(0.0)) + F.coalesce(F.col("suffix_log")[k] - overall[k], F.lit(0.0))
        for k in range(len(languages))])
    best = F.array_max("evidence")
    odds = F.aggregate("evidence", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    return (joined.withColumn("evidence", evidence)
            .select(F.col("id").alias(id_col),
                    F.when(F.col("known"), F.element_at(F.array(*map(F.lit, languages)), F.array_position("evidence", best).cast("int"))).alias("language"),
                    (1 / odds).alias("probability"), F.col("known").alias("accepted"), "declared"))
