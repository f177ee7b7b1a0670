"""Scores of whole documents under a language model, beside a word-frequency baseline.

The model is `attention`, trained on all documents that may be learned from, on
the ids of a public subword vocabulary.  Every task trains on its own documents,
and only weights, which have a fixed size, are brought together.  A text is its
words with A-Z in lower case, then an end.  A word's probability is a mixture:
most of it is what the attention model gives to the word's subwords in their
context, the rest is the word's share of the whole corpus.

Texts are split into subwords once.  Each task numbers the distinct words of a
slice of documents and writes the slice in these numbers; training and scoring
read that.

Both scores need each word's count over the corpus, more than one machine can
hold.  So a slice also has its words' hashes, with counts, in ranges of hashes.  A range's counts from all
slices are added up together, and each slice gets the totals of its own words
back.  So what moves is a few bytes for each slice's distinct word, however
often documents use it, and no word's rows meet in one place.
"""

from __future__ import annotations

import base64
import math
import os
import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from auctionlens.llm.attention import LEAST_WINDOWS, WINDOW, AttentionModel, Progress, Scorer, average, improve, train
from auctionlens.llm.bpe import PATTERN, RANK_FILE, read_ranks, spread
from auctionlens.llm.words import index_words, pack, slices, sums, unpack, utf8
from auctionlens.sources.tables import read_table
from auctionlens.sources.workspace import materialize

RANGE_BITS = 8
#: The attention model's part in a word's probability; word frequency has the rest.
ATTENTION_PART = 0.7
#: Text scored at a time; its arrays take tens of times as much memory.
SLICE_BYTES = 5 << 20
#: Stands for the end of a text among words, none of which is empty.
END = b""

SLICE = "slice bigint, doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, places binary, words binary, subwords binary, sizes binary, learned binary, used array<int>, counts array<bigint>, ranges array<struct<range: int, hashes: binary, counts: binary>>"
TOTALS = "slice bigint, range int, totals binary, tokens bigint, distinct bigint"
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@lru_cache(1)
def _subwords(ranks: bytes) -> tiktoken.Encoding:
    numbers = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=numbers, special_tokens={})


def _id_type(ranks: bytes) -> np.dtype:
    """The smallest type that holds all subword ids: every round of training unpacks the texts."""
    return np.min_scalar_type(_subwords(ranks).n_vocab)


@lru_cache(1)
def _subword_bytes(ranks: bytes) -> np.ndarray:
    """How many bytes each subword stands for."""
    encoding = _subwords(ranks)
    return np.fromiter(map(len, map(encoding.decode_single_token_bytes, range(encoding.n_vocab))), np.int64, encoding.n_vocab)


def word_subwords(words: list[bytes], ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all words in a row, each as after a space, and how many each has; the end has an id of its own."""
    encoding = _subwords(ranks)
    texts = [" " + word.decode("utf-8", "replace") if word else "" for word in words]
    # Words are encoded in one text, where each begins a new piece.  Only those with other white space around them could join their neighbours.
    joined = np.fromiter((len(text.strip()) == len(text) - 1 for text in texts), bool, len(texts))
    together = [text for text, some in zip(texts, joined.tolist()) if some]
    found = encoding.encode_to_numpy("".join(together), disallowed_special=())
    ends = np.cumsum(np.fromiter((len(text.encode()) for text in together), np.int64, len(together)))
    alone = [encoding.encode_ordinary(text) if text else [encoding.n_vocab] for text, some in zip(texts, joined.tolist()) if not some]
    lengths = np.empty(len(texts), np.int64)
    lengths[joined] = np.diff(np.searchsorted(np.cumsum(_subword_bytes(ranks)[found]), ends, side="right"), prepend=0)
    lengths[~joined] = list(map(len, alone))
    of_joined = np.repeat(joined, lengths)
    ids = np.empty(len(of_joined), np.int32)
    ids[of_joined] = found
    ids[~of_joined] = [x for part in alone for x in part]
    return ids, lengths


def split_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """A row for each slice of documents, written for several reads.

    `words` are its texts as word numbers, by frequency so that they pack well;
    `subwords` and `sizes` say what each distinct word consists of.  `learned`
    are the subwords of the texts to learn from; `used` and `counts` say how
    often each of them occurs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(slices(batches, "text", SLICE_BYTES)):
            index = index_words(utf8(part["text"]), lower=True, end=END)
            common = np.argsort(-np.bincount(index.ids, minlength=len(index.words)), kind="stable")
            by_use = np.empty(len(common), np.int32)
            by_use[common] = np.arange(len(common))
            words = by_use[index.ids]
            distinct = [index.words[i] for i in common.tolist()]
            subwords, sizes = word_subwords(distinct, shared.value)
            learn = np.repeat(~part["held_out"].to_numpy(zero_copy_only=False).astype(bool), index.lengths)
            learned = text_subwords(words[learn], subwords, sizes)
            counts = np.bincount(learned)
            used = np.flatnonzero(counts)

            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
            order = np.argsort(hashes, kind="stable")
            places = np.empty(len(order), np.int32)
            places[order] = np.arange(len(order))
            hashes, uses = hashes[order], np.bincount(words[learn], minlength=len(order))[order]
            bounds = np.searchsorted(hashes >> np.uint64(64 - RANGE_BITS), np.arange((1 << RANGE_BITS) + 1, dtype=np.uint64))
            ranges = [{"range": i, "hashes": hashes[a:b].tobytes(), "counts": pack(uses[a:b].astype(np.int64))} for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())) if b > a]
            row = {"slice": first + number, "doc_ids": part["doc_id"].to_pylist(), "held_out": part["held_out"].to_pylist(), "lengths": index.lengths, "places": pack(places), "words": pack(words), "subwords": pack(subwords), "sizes": pack(sizes.astype(np.int32)), "learned": pack(learned.astype(_id_type(shared.value))), "used": used, "counts": counts[used], "ranges": ranges}
            yield pa.RecordBatch.from_pylist([row], schema=_arrow_slice())

    return materialize(docs.select("doc_id", "text", "held_out").mapInArrow(split, SLICE), "split-documents")


def text_subwords(words: np.ndarray, subwords: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Subwords of numbered words in a row, given the subwords of all distinct words and how many each has."""
    starts = np.cumsum(sizes) - sizes
    return subwords[spread(starts[words], sizes[words])]


def fit(parts: DataFrame, ranks: bytes) -> AttentionModel:
    """Train on all texts to learn from in `parts`, which `split_documents` made."""
    counts = np.zeros(_subwords(ranks).n_vocab + 1, np.int64)
    pairs = parts.select(F.explode(F.arrays_zip("used", "counts")).alias("pair")).groupBy("pair.used").agg(F.sum("pair.counts").alias("count"))
    for subword, count in pairs.collect():
        counts[subword] = count
    windows = max(int(counts.sum()) // WINDOW, 1)
    passes = max(1.0, LEAST_WINDOWS / windows)
    # A task needs enough windows to learn from, so a small corpus is trained on in few tasks.
    packed, id_type = parts.select("learned"), _id_type(ranks)
    packed = packed.coalesce(max(1, min(packed.rdd.getNumPartitions(), windows // LEAST_WINDOWS)))

    def run_round(progress: Progress, model: AttentionModel, number: int) -> Progress | None:
        shared = parts.sparkSession.sparkContext.broadcast((progress, model))

        def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            progress, model = shared.value
            ids = (unpack(x.as_py(), id_type) for batch in batches for x in batch["learned"])
            learned = improve(progress, model, ids, number, passes)
            if learned.windows:
                yield pa.record_batch([pa.array([pickle.dumps(learned)], pa.binary())], ["learned"])

        def together(rows: Iterable[Row]) -> Iterator[Progress]:
            learned = average(pickle.loads(row.learned) for row in rows)
            return iter([] if learned is None else [learned])

        learned = packed.mapInArrow(learn, "learned binary").rdd
        # Groups of tasks are averaged before the driver sees them.
        groups = math.isqrt(learned.getNumPartitions())
        return average((learned.repartition(groups) if groups > 4 else learned).mapPartitions(together).collect())

    return train(counts, run_round)


def _arrow_slice() -> pa.Schema:
    part = pa.struct([("range", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])
    packed = [(name, pa.binary()) for name in ("places", "words", "subwords", "sizes", "learned")]
    return pa.schema([("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())), *packed, ("used", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64())), ("ranges", pa.list_(part))])


def _add_up(part: pa.Table) -> pa.Table:
    """Total counts of one range of hashes, for each slice's words in their order."""
    hashes = [np.frombuffer(x, np.uint64) for x in part["hashes"].to_pylist()]
    counts = np.concatenate([unpack(x, np.int64) for x in part["counts"].to_pylist()])
    distinct, number = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(number, weights=counts, minlength=len(distinct)).astype(np.int64)
    each = np.split(totals[number], np.cumsum([len(x) for x in hashes])[:-1])
    same = [pa.array([int(x)] * part.num_rows, pa.int64()) for x in (totals.sum(), np.count_nonzero(totals))]
    return pa.table([part["slice"], part["range"], pa.array(map(pack, each), pa.binary()), *same], ["slice", "range", "totals", "tokens", "distinct"])


def _text_scores(parts: DataFrame, totals: DataFrame, model: AttentionModel, tokens: int, distinct: int) -> DataFrame:
    """Documents of each slice with both scores, from the corpus totals of the slice's words.  A task holds one slice at a time."""
    shared = parts.sparkSession.sparkContext.broadcast(model)

    def score(part: pa.Table, found: pa.Table) -> pa.Table:
        row = part.to_pylist()[0]
        words, lengths = unpack(row["words"], np.int32), np.array(row["lengths"], np.int64)
        by_hash = np.concatenate([unpack(x, np.int64) for x in found.sort_by("range")["totals"].to_pylist()])
        totals = by_hash[unpack(row["places"], np.int32)][words]
        known_part = (1 - ATTENTION_PART if tokens else 0) * totals / max(tokens, 1)
        sizes = unpack(row["sizes"], np.int32)
        each = sizes[words]
        subwords = text_subwords(words, unpack(row["subwords"], np.int32), sizes)
        attention = Scorer(shared.value).log_probabilities(subwords, sums(each, lengths).astype(np.int64))
        logs = np.add.reduceat(attention, np.cumsum(each) - each).astype(np.float64) + np.log(ATTENTION_PART if tokens else 1)
        mixed = np.logaddexp(logs, np.log(known_part, where=known_part > 0, out=np.full(len(logs), -np.inf)))
        base = sums(np.log10((totals + 0.5) / (tokens + 0.5 * (distinct + 1))), lengths)
        known = sums(totals > 0, lengths).astype(np.int64)
        columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"]), pa.array(lengths), pa.array(known), pa.array([tokens] * len(lengths), pa.int64()), pa.array(base), pa.array(sums(mixed, lengths) / np.log(10))]
        return pa.table(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    rows = parts.select("slice", "doc_ids", "held_out", "lengths", "places", "words", "subwords", "sizes")
    return rows.groupBy("slice").cogroup(totals.select("slice", "range", "totals").groupBy("slice")).applyInArrow(score, SCORES)


def score_documents(docs: DataFrame, held_out: Column, ranks: bytes) -> DataFrame:
    """Log10 probability of every whole text: `score` by the model, `base_score` by smoothed word counts.

    Neither learns from rows where `held_out` is true (null: false).  A null
    text is empty and only has an end.  n_tokens are words and the end, n_known
    those that learned-from texts hold; train_tokens is the latter's size.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    parts = split_documents(rows, ranks)
    model = fit(parts, ranks)
    ranges = parts.select("slice", F.explode("ranges").alias("part")).select("slice", "part.*")
    totals = materialize(ranges.groupBy("range").applyInArrow(_add_up, TOTALS), "word-totals")
    size = totals.groupBy("range").agg(F.max("tokens").alias("tokens"), F.max("distinct").alias("distinct")).agg(F.sum("tokens"), F.sum("distinct")).first()
    return materialize(_text_scores(parts, totals, model, size[0] or 0, size[1] or 0), "text-scores")


def document_scores(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language-model scores of all documents; a fixed fifth of them is held out.

    The rank file is read from `tokenizer_dir`, or from the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_table(spark, sf_dir, "documents"), held_out, ranks)
