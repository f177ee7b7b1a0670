"""A text-quality classifier over subword embeddings.

Every word and every character n-gram of it (2 to 4 bytes, word ends marked)
is hashed to a learned vector; a word that repeats the one before it adds one
more vector, the same for all words.  A document is the mean of its vectors,
and a softmax layer turns the mean into the probability of good quality.  Vectors
and layer are trained together by stochastic gradient descent in numpy on a
bounded sample of labelled documents.  Because the output layer is linear,
scoring needs one number per hashed feature, so the model that tasks get is a
fixed-size table and whole texts are scored in one narrow pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlens.llm.words import WordIndex, index_words, slices, sums, utf8
from auctionlens.sources.tables import read_table

BUCKET_BITS = 17
SIZES = (2, 3, 4)
MAX_SAMPLE = 4_000
#: The bucket of repeated words, and how many n-grams' weight one repeat has.
REPEAT, REPEAT_WEIGHT = 1 << BUCKET_BITS, 8
GOOD_FROM = 0.7
#: Text scored at a time; the n-grams of its words take tens of times as much memory.
SLICE_BYTES = 2 << 20


class QualityModel(NamedTuple):
    """`weights` has each feature's share in the log odds of good quality; `bias` is theirs without text."""

    weights: np.ndarray
    bias: float


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of every feature of `words`: the word itself and its n-grams."""
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.int32)
    marked = [b"<%b>" % word for word in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    letters = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint32) + 1
    owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), 0x01000193, np.uint32), dtype=np.uint32)
    owners, hashes = [np.arange(len(words), dtype=np.int32)], [np.add.reduceat(letters * powers[place], starts, dtype=np.uint32)]
    left = np.repeat(starts + lengths, lengths) - np.arange(len(letters))
    gram = letters.copy()
    for size in range(2, max(SIZES) + 1):
        gram = gram[:-1] * np.uint32(0x9E3779B1) + letters[size - 1 :]
        if size in SIZES:
            inside = left[: len(gram)] >= size
            owners.append(owner[: len(gram)][inside])
            hashes.append(gram[inside] + np.uint32(size))
    mixed = np.concatenate(hashes) * np.uint32(0x85EBCA6B)
    return np.concatenate(owners), (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)


def repeats(index: WordIndex) -> np.ndarray:
    """How many words of each text are the same as the word before."""
    same = np.zeros(len(index.ids), bool)
    same[1:] = index.ids[1:] == index.ids[:-1]
    starts = (np.cumsum(index.lengths) - index.lengths)[index.lengths > 0]
    same[starts] = False
    return sums(same, index.lengths)


def train(texts: list[bytes], labels: list[int], size: int = 16, epochs: int = 8, rate: float = 1.0, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax layer; `labels` are 1 for good and 0 for bad.  No texts: every score is 0.5."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (REPEAT + 1, size)).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    rows = []
    for text in texts:
        index = index_words([text])
        owner, bucket = features(index.words)
        times = np.bincount(index.ids, minlength=len(index.words))[owner]
        total = np.bincount(bucket, weights=times, minlength=REPEAT + 1)
        total[REPEAT] = REPEAT_WEIGHT * repeats(index)[0]
        used = np.flatnonzero(total)
        rows.append((used, (total[used] / max(total.sum(), 1)).astype(np.float32)))
    wanted = np.eye(2, dtype=np.float32)[np.asarray(labels, np.int64)] if labels else np.empty((0, 2), np.float32)
    step, steps = 0, max(1, epochs * len(rows))
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            used, share = rows[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = share @ vectors[used]
            out = mean @ layer + bias
            out = np.exp(out - out.max())
            error = out / out.sum() - wanted[i]
            back = layer @ error
            layer -= now * np.outer(mean, error)
            bias -= now * 0.1 * error
            vectors[used] -= (now * 20 * share)[:, None] * back
    odds = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ odds).astype(np.float32), float(bias[1] - bias[0]))


def score_texts(texts: list[bytes], model: QualityModel) -> np.ndarray:
    """Probability of good quality of each whole text."""
    index = index_words(texts)
    owner, bucket = features(index.words)
    weight = np.bincount(owner, weights=model.weights[bucket], minlength=len(index.words))
    count = np.bincount(owner, minlength=len(index.words))
    again = REPEAT_WEIGHT * repeats(index)
    total = sums(weight[index.ids], index.lengths) + again * model.weights[REPEAT]
    odds = total / np.maximum(sums(count[index.ids], index.lengths) + again, 1)
    return 1 / (1 + np.exp(-(odds + model.bias)))


def quality_score(text: Column, spark: SparkSession, model: QualityModel) -> Column:
    """The score of a text column, 0 to 1; null and empty texts get the model's prior."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        batch = pa.record_batch([column], ["text"])
        parts = [score_texts(utf8(part["text"]), shared.value) for part in slices([batch], "text", SLICE_BYTES)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return score(text)


def fit(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> QualityModel:
    """Train on at most `max_sample` labelled documents, picked by a hash of their id.

    `labels` needs doc_id and quality (1 good, 0 bad; others are left out).
    A document or label held more than once counts once.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    picked = known.groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
    rows = sorted(texts.collect())
    return train([(row.text or "").encode() for row in rows], [row.label for row in rows])


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from a score of 0.7)."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(docs, read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of `docs`, all columns, whose text scores at least 0.7; all rows if the model has learned nothing."""
    if not model.weights.any() and not model.bias:
        return docs
    return docs.where(quality_score(docs["text"], docs.sparkSession, model) >= GOOD_FROM)
