"""Reversible dedup of lines that many documents repeat.

The index has three tables in the shared folder:

* references: one row for each distinct long line of each document;
* counts: for each line, how many documents hold it and the largest doc_id;
* filters: for each shard of lines, a cuckoo filter of the repeated ones.

Adding or removing documents updates the counts of their lines and moves
only the lines that cross the threshold into or out of the filters, so the
index after a removal is the one that would have been built without them.

Dedup asks the filters first.  They turn nearly all lines away while the
references are read, and only the rest are looked up in the exact counts,
which decide.  Tasks get the filters of as many shards as fit
`MAX_FILTER_BYTES`; lines of other shards go straight to the exact counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auctionlens.llm.cuckoo import CuckooFilter
from auctionlens.llm.words import slices, utf8
from auctionlens.sources.tables import read_table
from auctionlens.sources.workspace import materialize

SPACE = b" \t\n\r\x0b\x0c"
MIN_CHARS = 40
MIN_DOCS = 5
SHARDS = 256
MAX_FILTER_BYTES = 64 << 20


class LineIndex(NamedTuple):
    references: DataFrame  # doc_id, line (16-byte digest of the key)
    counts: DataFrame  # line, docs, last_doc
    filters: DataFrame  # shard, filter


def line_digest(line: bytes) -> bytes | None:
    """Digest of a line's key: stripped of ASCII white space, A-Z in lower case.  None if the key is short."""
    key = line.strip(SPACE)
    if len(key) < MIN_CHARS or len(key) < 4 * MIN_CHARS and len(key.decode("utf-8", "replace")) < MIN_CHARS:
        return None
    return xxhash.xxh3_128_digest(key.lower())


def line_references(docs: DataFrame) -> DataFrame:
    """(doc_id, line): each distinct line of each row whose key has at least 40 characters."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [list({digest for line in text.split(b"\n") if (digest := line_digest(line))}) for text in utf8(part["text"])]
            ids = part["doc_id"].cast(pa.int64()).take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found])))
            yield pa.record_batch([ids, pa.array([x for lines in found for x in lines], pa.binary())], ["doc_id", "line"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id bigint, line binary")


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))


def _numbers(lines: pa.Array) -> np.ndarray:
    """Digests as rows of two unsigned 64-bit numbers."""
    return np.frombuffer(b"".join(lines.to_pylist()), np.uint64).reshape(-1, 2)


def _shard(numbers: np.ndarray) -> np.ndarray:
    """A line's shard: the last byte of its digest."""
    return (numbers[:, 1] >> np.uint64(56)).astype(np.int32)


def _updated_filters(filters: DataFrame | None, repeated: DataFrame, changes: DataFrame) -> DataFrame:
    """Filters after `changes` (line, added); a full or missing one is built from the `repeated` lines of its shard."""
    shard = F.conv(F.substring(F.hex("line"), -2, 2), 16, 10).cast("int").alias("shard")
    spark = repeated.sparkSession
    old = filters if filters is not None else spark.createDataFrame([], "shard int, filter binary")

    def update(held: pa.Table, lines: pa.Table) -> pa.Table:
        shard_id = (held if held.num_rows else lines)["shard"][0].as_py()
        flags = lines["added"].to_pylist()
        chosen = {flag: _numbers(lines["line"].filter(pa.array([x == flag for x in flags], pa.bool_()))) for flag in (0, 1, 2)}
        cuckoo = CuckooFilter.loads(held["filter"][0].as_py()) if held.num_rows else None
        if cuckoo is not None:
            cuckoo.remove(chosen[0])
        if cuckoo is None or not cuckoo.add(chosen[1]):
            every = np.concatenate([chosen[1], chosen[2]])
            room = max(len(every), 1)
            while not (cuckoo := CuckooFilter.sized(room)).add(every):
                room *= 2
        return pa.table({"shard": pa.array([shard_id], pa.int32()), "filter": pa.array([cuckoo.dumps()], pa.binary())})

    added = changes.select(shard, "line", F.col("added").cast("int").alias("added"))
    kept = repeated.join(changes, "line", "left_anti").select(shard, "line", F.lit(2).alias("added"))
    return old.groupBy("shard").cogroup(added.union(kept).groupBy("shard")).applyInArrow(update, "shard int, filter binary")


def add_documents(docs: DataFrame, index: LineIndex | None = None, min_docs: int = MIN_DOCS) -> LineIndex:
    """The index with the rows of `docs`, each counted as one document; without `index`, a new one."""
    new = materialize(line_references(docs), "line-references")
    if index is None:
        counts = materialize(_count(new), "line-counts")
        repeated = counts.where(F.col("docs") >= min_docs).select("line")
        changes = repeated.withColumn("added", F.lit(True))
        return LineIndex(new, counts, materialize(_updated_filters(None, repeated, changes), "line-filters"))
    both = index.counts.union(_count(new)).groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))
    return _changed(index, index.references.union(new), both, min_docs)


def remove_documents(index: LineIndex, doc_ids: DataFrame, min_docs: int = MIN_DOCS) -> LineIndex:
    """The index without the documents that `doc_ids` (doc_id) names, as if they had never been added."""
    gone = doc_ids.select("doc_id").distinct()
    left = materialize(index.references.join(gone, "doc_id", "left_anti"), "line-references")
    touched = materialize(index.references.join(gone, "doc_id", "left_semi").select("line").distinct(), "touched-lines")
    recounted = _count(left.join(touched, "line", "left_semi"))
    return _changed(index, left, index.counts.join(touched, "line", "left_anti").union(recounted), min_docs)


def _changed(index: LineIndex, references: DataFrame, counts: DataFrame, min_docs: int) -> LineIndex:
    counts = materialize(counts, "line-counts")
    before, now = (x.where(F.col("docs") >= min_docs).select("line") for x in (index.counts, counts))
    changes = now.join(before, "line", "left_anti").withColumn("added", F.lit(True)).union(before.join(now, "line", "left_anti").withColumn("added", F.lit(False)))
    return LineIndex(references, counts, materialize(_updated_filters(index.filters, now, changes), "line-filters"))


def _screened(references: DataFrame, filters: DataFrame) -> DataFrame:
    """References whose line may be repeated, by the filters that fit `MAX_FILTER_BYTES`."""
    sized = filters.select("shard", F.octet_length("filter").alias("bytes")).orderBy("bytes", "shard").collect()
    fitting = [row.shard for row, total in zip(sized, np.cumsum([row.bytes for row in sized], dtype=np.int64)) if total <= MAX_FILTER_BYTES]
    shards = references.sparkSession.sparkContext.broadcast({row.shard: bytes(row["filter"]) for row in filters.where(F.col("shard").isin(fitting)).collect()})
    unscreened = {row.shard for row in sized} - set(fitting)

    def screen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = {shard: CuckooFilter.loads(data) for shard, data in shards.value.items()}
        for batch in batches:
            numbers = _numbers(batch["line"])
            order = np.argsort(shard := _shard(numbers), kind="stable")
            ends = np.searchsorted(shard[order], np.arange(SHARDS + 1))
            keep = np.isin(shard, list(unscreened))
            for at, cuckoo in loaded.items():
                rows = order[ends[at] : ends[at + 1]]
                keep[rows] = cuckoo.find(numbers[rows])
            yield batch.filter(pa.array(keep))

    return references.mapInArrow(screen, "doc_id bigint, line binary")


@F.arrow_udf(T.StructType().add("text", T.StringType()).add("n_lines", T.LongType()).add("n_dropped", T.LongType()))
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    out, totals, gone = [], [], []
    for text, drop in zip(utf8(texts), dropped.to_pylist()):
        lines = text.split(b"\n")
        kept = lines
        if drop:
            drop = set(drop)
            kept = [line for line in lines if line_digest(line) not in drop]
        out.append(b"\n".join(kept))
        totals.append(len(lines))
        gone.append(len(lines) - len(kept))
    return pa.StructArray.from_arrays([pa.array(out, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex, min_docs: int = MIN_DOCS) -> DataFrame:
    """`docs` without the lines that at least `min_docs` documents of `index` hold, plus n_lines and n_dropped.

    The document with the largest doc_id holding a line keeps it, each time it
    has it.  A null or empty text is one empty line and comes back empty.
    Columns named n_lines or n_dropped are replaced; all others stay.  Rows
    that share a doc_id are treated as one document's, and a row without
    doc_id never is the largest unless all holders are without.
    """
    repeated = index.counts.where(F.col("docs") >= min_docs).select("line", "last_doc")
    found = _screened(index.references, index.filters).join(repeated, "line").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    drops = found.groupBy(F.col("doc_id").alias("drop_id")).agg(F.collect_set("line").alias("drop_lines"))
    joined = docs.alias("docs").join(drops.alias("drops"), F.col("docs.doc_id").eqNullSafe(F.col("drops.drop_id")), "left")
    kept = joined.select("docs.*", _without_lines(F.col("docs.text"), F.col("drops.drop_lines")).alias("kept_lines_result"))
    return kept.withColumns({x: F.col(f"kept_lines_result.{x}") for x in ("text", "n_lines", "n_dropped")}).drop("kept_lines_result")


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line dedup over all documents: doc_id, n_lines, n_dropped, and the digest of the text kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, add_documents(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
