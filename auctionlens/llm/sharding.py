"""Sharding on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring.  A document's key is hashed to
a slot of the ring and belongs to the next node clockwise; once that node's
shard is full, it continues clockwise to the first one with room.  Shards hold
as many rows as any other, or one more.

What decides is the number of rows in each of the ring's 65,536 slots, a table
of fixed size.  So the ring is laid out from those counts, and documents
find their shard by slot and by place in the slot, without any task or the
driver seeing a whole shard.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auctionlens.sources.tables import read_table

RING_BITS = 16
SHARDS = 16
NODES_PER_SHARD = 128


class Piece(NamedTuple):
    """Rows `first` to `last` of a ring slot, which go to `shard` from `base` on."""

    ring: int
    first: int
    last: int
    shard: int
    base: int


def ring_nodes(shards: int, per_shard: int = NODES_PER_SHARD) -> list[tuple[int, int]]:
    """(ring slot, shard) of all virtual nodes, clockwise; more shards keep the others' nodes in place."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{i}") >> (64 - RING_BITS), shard) for shard in range(shards) for i in range(per_shard))


def lay_out(counts: Sequence[int], shards: int, per_shard: int = NODES_PER_SHARD) -> list[Piece]:
    """Divide the rows counted in each ring slot among `shards` of equal size.

    Rows stay with their own node's shard as far as it has room; the rest of
    each slot moves clockwise.
    """
    nodes = ring_nodes(shards, per_shard)
    places = [slot for slot, _ in nodes]
    total = sum(counts)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    held, pieces = [0] * shards, []

    def put(ring: int, first: int, count: int, shard: int) -> int:
        taken = min(count, room[shard] - held[shard])
        if taken:
            pieces.append(Piece(ring, first, first + taken - 1, shard, held[shard]))
            held[shard] += taken
        return taken

    waiting = []
    for ring, count in enumerate(counts):
        if count:
            at = bisect_left(places, ring) % len(nodes)
            taken = put(ring, 0, count, nodes[at][1])
            if taken < count:
                waiting.append((ring, taken, count - taken, at))
    for ring, first, count, at in waiting:
        while count:
            at = (at + 1) % len(nodes)
            taken = put(ring, first, count, nodes[at][1])
            first, count = first + taken, count - taken
    return pieces


def assign_shards(docs: DataFrame, shards: int = SHARDS, nodes_per_shard: int = NODES_PER_SHARD) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row of `docs`.

    `size` is the text's UTF-8 bytes plus one (a null text: one), `slot` the
    row's place in its shard, without gaps from 0.  The key is doc_id; rows
    that share it, nulls too, are told apart by their text's checksum and
    size, and equal rows may take each other's place.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.xxhash64("doc_id")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.shiftrightunsigned(key, 64 - RING_BITS).cast("int").alias("ring"))
    counts = [0] * (1 << RING_BITS)
    for ring, count in docs.groupBy(F.shiftrightunsigned(key, 64 - RING_BITS).cast("int")).count().collect():
        counts[ring] = count
    plan = docs.sparkSession.createDataFrame(lay_out(counts, shards, nodes_per_shard), "ring int, first long, last long, shard int, base long")
    order = Window.partitionBy("ring").orderBy("doc_id", "text_crc32", "size")
    placed = rows.withColumn("place", F.row_number().over(order) - 1)
    found = placed.join(F.broadcast(plan), "ring").where("place between first and last")
    return found.select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts are at most one apart."""
    found = assign_shards(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
