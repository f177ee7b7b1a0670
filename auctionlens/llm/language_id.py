"""Language of web pages and plain documents, from all evidence there is.

By Bayes' rule, four kinds of evidence multiply:

* the text, under n-gram frequencies of each language (naive Bayes);
* the language that the page's markup declares;
* the suffix of the page's address;
* what else its host holds, smoothed by the host's domain, and that by the corpus.

How far a declaration, a suffix or a host can be trusted is not assumed but
counted: the texts' own languages are added up for each in grouped aggregation.
A row never counts itself as evidence of its host.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlens.llm.quality import BUCKET_BITS, features
from auctionlens.llm.words import index_words, slices, sums, utf8
from auctionlens.sources.tables import read_table
from auctionlens.sources.workspace import materialize

MAX_SAMPLE = 2_000
#: Documents of each language that are learned from at any rate, as far as there are as many.
EACH_LANGUAGE = 100
#: Overlapping n-grams say the same thing several times, so each has this part of its weight.
TEXT_WEIGHT = 0.1
#: Rows' worth of weight that the wider level has in a narrower one's smoothed shares.
PRIOR_ROWS = 5.0
HIDDEN = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)
COMMON_ENTITIES = re.compile(rb"&#?\w+;")


class TextModel(NamedTuple):
    """`logs` has a row for each n-gram bucket and a column for each language."""

    languages: list[str]
    logs: np.ndarray


def train(texts: list[bytes], languages: list[str]) -> TextModel:
    """Smoothed n-gram frequencies of each language."""
    names = sorted(set(languages))
    counts = np.zeros((1 << BUCKET_BITS, len(names)))
    for column, name in enumerate(names):
        index = index_words((text for text, own in zip(texts, languages) if own == name), lower=True)
        owner, bucket = features(index.words)
        times = np.bincount(index.ids, minlength=len(index.words))
        counts[:, column] = np.bincount(bucket, weights=times[owner], minlength=len(counts))
    smooth = counts + 0.5
    return TextModel(names, np.log(smooth / smooth.sum(axis=0)).astype(np.float32))


def fit(docs: DataFrame, max_sample: int = MAX_SAMPLE) -> TextModel:
    """Learn every lang that documents have, from `max_sample` of them and about `EACH_LANGUAGE` of each lang.

    Documents are picked by a hash of their id.  A language with few documents
    has all of them picked, so none is missing, however large the corpus.
    """
    labels = docs.where("doc_id is not null and lang is not null").groupBy("doc_id").agg(F.min("lang").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    each = labels.join(F.broadcast(sizes), "label").where(place * F.col("size") <= EACH_LANGUAGE).select("doc_id", "label")
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_sample).union(each).distinct()
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label")).collect()
    return train([(row.text or "").encode() for row in sorted(rows)], [row.label for row in sorted(rows)])


def text_evidence(texts: list[bytes], model: TextModel) -> np.ndarray:
    """Log likelihood of each text in each language, up to a term that all languages share."""
    index = index_words(texts, lower=True)
    owner, bucket = features(index.words)
    out = np.zeros((len(texts), len(model.languages)))
    for column in range(out.shape[1]):
        word = np.bincount(owner, weights=model.logs[bucket, column], minlength=len(index.words))
        out[:, column] = sums(word[index.ids], index.lengths)
    return TEXT_WEIGHT * (out - out.max(axis=1, keepdims=True, initial=-np.inf)) if out.shape[1] else out


def _with_text_evidence(records: DataFrame, model: TextModel) -> DataFrame:
    """`records` with `evidence`, the log likelihoods of their text, in place of text; markup is left out of it."""
    shared = records.sparkSession.sparkContext.broadcast(model)
    kept = [x for x in records.columns if x not in ("text", "is_markup")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = [COMMON_ENTITIES.sub(b" ", HIDDEN.sub(b" ", text)) if markup else text for text, markup in zip(utf8(part["text"]), part["is_markup"].to_pylist())]
            evidence = pa.array(text_evidence(texts, shared.value).tolist(), pa.list_(pa.float64()))
            yield pa.record_batch([*(part[x] for x in kept), evidence], [*kept, "evidence"])

    schema = ", ".join(f"{name} {kind}" for name, kind in records.select(kept).dtypes)
    return records.mapInArrow(read, f"{schema}, evidence array<double>")


def _shares(evidence: Column) -> Column:
    """Probabilities from log likelihoods."""
    odds = F.transform(evidence, lambda x: F.exp(x - F.array_max(evidence)))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda total, y: total + y))


def _totals(rows: DataFrame, key: str, count: int, shares: str = "shares") -> DataFrame:
    """(key, totals): how many of a key's rows are in each language, by their shares."""
    sums_ = [F.sum(F.col(shares)[i]) for i in range(count)]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.array(*sums_).alias(f"{key}_totals"))


def _smoothed(totals: Column, wider: Column) -> Column:
    """Shares of each language by `totals`, with `PRIOR_ROWS` rows as in `wider`."""
    rows = F.aggregate(totals, F.lit(0.0), lambda total, x: total + x)
    return F.zip_with(totals, wider, lambda own, other: (own + PRIOR_ROWS * other) / (rows + PRIOR_ROWS))


def identify(records: DataFrame, model: TextModel) -> DataFrame:
    """`records` without their text, plus lang, probability and text_lang.

    `records` needs text, is_markup, declared, suffix, host and domain, each of
    which may be null, and may have ids of any kind beside them.  Where
    evidence is missing, the rest decides; a row without any gets the language
    that the corpus has most of.  lang is null only if the model knows none.
    """
    count = len(model.languages)
    if not count:
        return records.drop("text", "is_markup").select("*", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_lang"))
    rows = materialize(_with_text_evidence(records, model).withColumn("shares", _shares(F.col("evidence"))), "text-evidence")
    overall = rows.agg(*[F.sum(F.col("shares")[i]) for i in range(count)]).first()
    total = sum(x or 0.0 for x in overall)
    corpus = [((x or 0.0) + 1) / (total + count) for x in overall]
    everywhere = F.array(*map(F.lit, corpus))
    joined = rows
    for key in ("declared", "suffix", "host", "domain"):
        joined = joined.join(_totals(rows, key, count), key, "left")

    def without_own(key: str) -> Column:
        left = F.zip_with(f"{key}_totals", "shares", lambda all_, own: F.greatest(all_ - own, F.lit(0.0)))
        return F.coalesce(left, F.array(*[F.lit(0.0)] * count))

    host = _smoothed(without_own("host"), _smoothed(without_own("domain"), everywhere))
    posterior = F.zip_with("evidence", host, lambda x, y: x + F.log(y))
    for key in ("declared", "suffix"):
        # How much more often a language has this value than the corpus has the language.
        posterior = F.zip_with(posterior, F.zip_with(_smoothed(without_own(key), everywhere), everywhere, lambda x, y: F.log(x / y)), lambda x, y: x + y)
    names = F.array(*map(F.lit, model.languages))

    def best(values: str) -> Column:
        return F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))

    final = joined.withColumn("posterior", _shares(posterior))
    return final.select(*[x for x in records.columns if x not in ("text", "is_markup")], best("posterior").alias("lang"), F.array_max("posterior").alias("probability"), best("shares").alias("text_lang"))


def page_records(pages: DataFrame) -> DataFrame:
    """Pages with what their markup and address say."""
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    declared = F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit(""))
    return pages.select("page_id", F.col("html").alias("text"), F.lit(True).alias("is_markup"), declared.alias("declared"), F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"), F.substring_index(host, ".", -2).alias("domain"))


def corpus_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document (doc_id) and every page (page_id); a document's source is its host."""
    docs = read_table(spark, sf_dir, "documents")
    nothing = F.lit(None).cast("string")
    plain = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.lit(False).alias("is_markup"), nothing.alias("declared"), nothing.alias("suffix"), F.col("source").alias("host"), nothing.alias("domain"))
    pages = page_records(read_table(spark, sf_dir, "pages")).withColumn("doc_id", F.lit(None).cast("long"))
    return identify(plain.unionByName(pages), fit(docs))
