"""Documents that hold passages of a benchmark, word for word or with some words replaced.

Texts are compared by spaced seeds.  A mask has a window of words and leaves
some positions out, so two windows have equal hashes even if words differ there.
All benchmark windows are hashed under every mask, and so are all windows of all
documents; where hashes meet, the words around both are compared.  They overlap
as far as at least four in five words agree, and an overlap of `MIN_WORDS` words,
or of a whole shorter item, is contamination.

Nearly all document windows are turned away by a bitmap of the benchmark's
hashes, which has a fixed size; the rest are joined with the benchmark's exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlens.llm.words import index_words, slices, utf8
from auctionlens.sources.tables import read_table
from auctionlens.sources.workspace import materialize

#: 1: the word counts, 0: it may differ.
MASKS = ("111111", "11011011", "1110010101", "1010011011")
MIN_WORDS = 13
MIN_SHARE = 0.8
#: Words compared to each side of where a window starts.
AROUND = 32
BITMAP_BITS = 23
WINDOWS = "id bigint, seed bigint, place int, length int, words binary"


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, each text's length, and (place, seed) of all masked windows.

    Letters count as lower case.  A text shorter than a mask has no window under it.
    """
    index = index_words(text.decode("utf-8", "replace").lower().encode() for text in texts)
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, index.words), np.uint64, len(index.words))[index.ids]
    left = np.repeat(np.cumsum(index.lengths), index.lengths) - np.arange(len(words))
    places, seeds = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for number, mask in enumerate(MASKS, 1):
        count = max(len(words) - len(mask) + 1, 0)
        seed = np.full(count, number, np.uint64)
        for at in (i for i, mark in enumerate(mask) if mark == "1"):
            seed = (seed ^ words[at : at + count]) * np.uint64(0x9E3779B97F4A7C15)
            seed ^= seed >> np.uint64(29)
        inside = np.flatnonzero(left[:count] >= len(mask))
        places.append(inside)
        seeds.append(seed[inside])
    return words, index.lengths, np.concatenate(places), np.concatenate(seeds)


def _windows(texts: DataFrame, bitmap: np.ndarray | None = None) -> DataFrame:
    """Windows of `texts` (id, text) with the words around them; with `bitmap`, only those whose seed it may have."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, lengths, places, seeds = windows(utf8(part["text"]))
            if shared.value is not None:
                slot = (seeds >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                held = (shared.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                places, seeds = places[held], seeds[held]
            ends = np.cumsum(lengths)
            text = np.searchsorted(ends, places, side="right")
            starts = ends[text] - lengths[text]
            short = np.concatenate([np.zeros(AROUND, np.uint32), words.astype(np.uint32), np.zeros(AROUND, np.uint32)])
            for some in range(0, len(places), 20_000):
                pick = slice(some, some + 20_000)
                around = short[places[pick, None] + np.arange(2 * AROUND)]
                ids = part["id"].take(pa.array(text[pick]))
                yield pa.record_batch([ids, pa.array(seeds[pick].view(np.int64)), pa.array((places - starts)[pick].astype(np.int32)), pa.array(lengths[text[pick]].astype(np.int32)), pa.array([row.tobytes() for row in around], pa.binary())], ["id", "seed", "place", "length", "words"])

    return texts.mapInArrow(read, WINDOWS)


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """The seeds' first bits, as one bit each in a bitmap of 2^23; gathered as at most 256 parts of 4 KiB."""
    slot = F.shiftrightunsigned("seed", 64 - BITMAP_BITS)
    parts = seeds.select(F.shiftright(slot, 15).alias("part"), slot.bitwiseAND(2**15 - 1).alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    out = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for row in parts:
        out[row.part * 4096 : (row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return out


def overlap(doc: np.ndarray, item: np.ndarray, doc_place: np.ndarray, doc_length: np.ndarray, item_place: np.ndarray, item_length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words before the window's start, words from there on, agreeing words) of the best overlap around each pair of windows.

    Rows of `doc` and `item` are the words around.  The overlap is the longest
    span around the start in which at least `MIN_SHARE` of the words agree.  It
    begins and ends with an agreeing word or where the item does, so unrelated
    words beside a short match do not make it longer.
    """
    offsets = np.arange(-AROUND, AROUND)
    inside = (offsets >= -np.minimum(doc_place, item_place)[:, None]) & (offsets < np.minimum(doc_length - doc_place, item_length - item_place)[:, None])
    same = (doc == item) & inside
    edge = same | inside & ((offsets == -item_place[:, None]) | (offsets == (item_length - item_place - 1)[:, None]))
    # Agreeing words less the share that the span's length asks for; a word outside either text rules a span out.
    value = np.where(same, 1 - MIN_SHARE, np.where(inside, -MIN_SHARE, -1000))
    ahead = np.where(edge[:, AROUND:], np.cumsum(value[:, AROUND:], axis=1), -1000)
    behind = np.where(edge[:, :AROUND], np.cumsum(value[:, :AROUND][:, ::-1], axis=1)[:, ::-1], -1000)[:, ::-1]
    # The most that a span of at least so many words ahead can have: it falls, so counting finds the longest.
    best_ahead = np.maximum.accumulate(ahead[:, ::-1], axis=1)[:, ::-1]
    before, after = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
    for words in range(AROUND + 1):
        own = behind[:, words - 1] if words else np.zeros(len(doc))
        reach = (best_ahead + own[:, None] >= -1e-9).sum(axis=1)
        longer = (reach > 0) & (words + reach > before + after)
        before[longer], after[longer] = words, reach[longer]
    span = (offsets >= -before[:, None]) & (offsets < after[:, None])
    return before, after, (same & span).sum(axis=1)


def _verified(pairs: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, end_word): overlaps that are long and close enough."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, item = (np.frombuffer(b"".join(batch[x].to_pylist()), np.uint32).reshape(-1, 2 * AROUND) for x in ("words", "item_words"))
            place, length, item_place, item_length = (np.asarray(batch[x]).astype(np.int64) for x in ("place", "length", "item_place", "item_length"))
            before, after, agreeing = overlap(doc, item, place, length, item_place, item_length)
            good = (before + after >= np.minimum(MIN_WORDS, item_length)) & (agreeing >= MIN_SHARE * (before + after) - 1e-9)
            yield pa.record_batch([batch["id"], batch["item_id"], pa.array(place - before), pa.array(place + after)], ["doc_id", "item_id", "first_word", "end_word"]).filter(pa.array(good))

    return pairs.mapInArrow(verify, "doc_id bigint, item_id bigint, first_word bigint, end_word bigint")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, end_word) for each document and benchmark item whose words overlap.

    The span, in words from 0, covers all overlaps with the item.  Items of
    equal text are reported as the smallest item_id.  Null texts are empty and
    overlap with nothing, as do items shorter than the shortest mask (6 words).
    """
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").cast("long").alias("id"))
    seeds = materialize(_windows(items.select("id", "text")), "benchmark-windows")
    found = _windows(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), _bitmap(seeds))
    pairs = found.join(seeds.select("seed", F.col("id").alias("item_id"), F.col("place").alias("item_place"), F.col("length").alias("item_length"), F.col("words").alias("item_words")), "seed")
    return _verified(pairs).groupBy("doc_id", "item_id").agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold passages of the benchmark, with the items and where they are."""
    return contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, without any benchmark passage."""
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["leaked_id"]), "left_anti")
