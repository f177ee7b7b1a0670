"""SimHash near-duplicates, found by multi-index hashing.

A text's fingerprint has 64 bits, each the majority vote of its shingles'
hashes, so similar texts differ in few bits.  Fingerprints within
`max_bits` (0 to 2) are linked.  The index holds, for each segment of a
fingerprint, the small Hamming ball around that segment beside the unchanged
rest.  Two fingerprints differ in two bits or fewer exactly if they meet at an
entry, and at most 65 distinct ones can meet at one.  So matches are linked to
the smallest fingerprint at their entry, whole distances are verified, and no
group of near copies, however large, is expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auctionlens.llm.components import connected_components
from auctionlens.llm.words import slices, utf8
from auctionlens.sources.tables import read_table
from auctionlens.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SEGMENT_BITS = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as lower case.  A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(words) - shingle_words + 1)]
    stops = ends[min(len(words), shingle_words) - 1 :] - 1
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), stops.tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    votes = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) of every row; print is the fingerprint as a signed bigint."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            prints = np.array([fingerprint(text, shingle_words) for text in utf8(part["text"])], np.uint64)
            yield pa.record_batch([part["doc_id"].cast(pa.int64()), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id bigint, print bigint")


def _ball(start: int, max_bits: int) -> str:
    """SQL for the index entries of the segment from bit `start`: the print with one bit flipped, or cleared and named."""
    bit = f"shiftleft(1L, {start} + bit)"
    entry = f"print ^ {bit}, 'cleared', -1" if max_bits == 2 else f"print & ~{bit}, 'cleared', {start} + bit"
    return f"transform(sequence(0, {SEGMENT_BITS - 1}), bit -> named_struct('at', {entry}))"


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(print, hub): links that join all distinct fingerprints at most `max_bits` apart, hubs being the smallest.

    Two bits: balls of radius one around each segment meet at a common
    neighbour.  One bit: fingerprints agree once that bit is cleared.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits is 0, 1 or 2: wider balls grow with every further bit")
    if max_bits == 0:
        return prints.select("print", F.col("print").alias("hub")).limit(0)
    balls = ", ".join(_ball(start, max_bits) for start in range(0, 64, SEGMENT_BITS))
    itself = "array(named_struct('at', print, 'cleared', -1)), " if max_bits == 2 else ""
    entries = prints.select("print", F.explode(F.expr(f"concat({itself}{balls})")).alias("entry")).select("print", "entry.*")
    keys = ["at"] if max_bits == 2 else ["at", "cleared"]
    met = entries.select("print", F.min("print").over(Window.partitionBy(*keys)).alias("hub"))
    return met.where(f"print <> hub and bit_count(print ^ hub) <= {max_bits}")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of `docs`.

    `fingerprint` is written as 16 hex digits; `component_id` is the smallest
    doc_id reachable over links.  Equal fingerprints are always linked, so
    all texts without words are one group.  Rows without a doc_id take part
    but never name a group of which another row has an id.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = connected_components(links(distinct.select("print"), max_bits))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select("print", "first_doc", F.coalesce("component", "print").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = rooted.join(first, "root").select("print", "component_id")
    return prints.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents: doc_id, fingerprint, component_id."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def keep_firsts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of `docs`, all columns, that are the first of their group of near copies."""
    found = near_duplicates(docs, shingle_words, max_bits)
    first = found.where("doc_id <=> component_id").select(F.col("doc_id").alias("first_doc")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_doc"]), "left_semi")
