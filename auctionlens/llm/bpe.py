"""Byte-level BPE encoding and decoding of whole texts by relational queries.

Each task splits its texts, and an in-process DuckDB encodes the distinct
pieces together.  A piece that is a token is done.  Of every other piece, a
table has one row for each token position, at first one for each byte.  A
recursive query joins neighbouring positions to the merge table and contracts
each piece's leftmost pair of the lowest rank until no pair is left that the
vocabulary knows.  Decoding joins ids to the vocabulary and aggregates the
bytes of each text in order of position.

The vocabulary is a public rank file: a line has a token in base64 and its
rank, which is its id.  Its contents are handed to tasks by broadcast.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import count

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auctionlens.llm.words import slices, utf8
from auctionlens.sources.tables import read_table

#: How the vocabulary's tokenizer cuts a text into pieces, which it encodes one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text encoded at a time; DuckDB's tables need several times as much memory.
SLICE_BYTES = 3 << 20
#: Pieces that a worker remembers, the vocabulary's tokens among them.
KEPT = 400_000
#: Bytes from which a piece is contracted in fewer, costlier steps; at most 255.
LONG = 64
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: All pairs of tokens whose bytes together are a token.  `alone` marks a merge
#: after which a lower rank may appear beside the new token.
MERGES = """
create table merges as
with pairs as (
    select a.id as left_id, b.id as right_id, v.id as merged
    from (select id, token, unnest(range(1, length(token))) as cut from vocabulary) v
    join vocabulary a on a.token = left(v.token, v.cut)
    join vocabulary b on b.token = substr(v.token, v.cut + 1)
), lowest as (
    select id, min(merged) as next from (
        select left_id as id, merged from pairs union all select right_id, merged from pairs
    ) group by id
)
select left_id, right_id, (left_id::bigint << 32) | right_id as pair, merged, coalesce(next < merged, false) as alone
from pairs left join lowest on lowest.id = merged
"""

#: `start` has (piece, pos, id), a row for each byte, with a free position after
#: each piece.  A token's neighbour is the row at its end.  `best` packs the
#: merged token, its position and the size of its left part into one number, the
#: smallest of which is the leftmost pair of the lowest rank.
ENCODE = """
with recursive state as (
    select piece, pos, id, 1 as size, 0 as step from start
    union all
    (with best as (
        select s.piece, min((m.merged::bigint << 44) | (s.pos << 8) | s.size) as best
        from state s join state t on t.pos = s.pos + s.size
        join merges m on m.pair = (s.id::bigint << 32) | t.id
        group by s.piece
    ), chosen as (
        select piece, (best >> 44)::int as merged, (best >> 8) & 68719476735 as pos, (best & 255)::int as left_size from best
    )
    select s.piece, s.pos,
        case when s.pos = c.pos then c.merged else s.id end,
        case when s.pos = c.pos then v.size else s.size end, s.step + 1
    from state s join chosen c using (piece) join vocabulary v on v.id = c.merged
    where s.pos <> c.pos + c.left_size)
), final as (select piece, max(step) as step from state group by piece)
select piece, id from state join final using (piece, step) order by pos
"""

#: The same for long pieces, in fewer steps.  Where no lower rank can follow, all
#: of a piece's pairs of the lowest rank are contracted at once, every second one
#: within a run of equal tokens, which is what contracting the leftmost again and
#: again comes to.
ENCODE_LONG = """
with recursive state as (
    select piece, pos, id, 0 as step, true as more from start
    union all
    select piece, pos, case when taken then low else id end, step + 1, true
    from (
        select *, coalesce(lag(taken) over (partition by piece order by pos), false) as gone
        from (
            select *, hit and case when alone then pos = min(pos) filter (hit) over (partition by piece)
                else (row_number() over (partition by piece, hit, run order by pos)) % 2 = 1 end as taken
            from (
                select *, sum(case when hit then 0 else 1 end) over (partition by piece order by pos) as run
                from (
                    select *, coalesce(merged = low, false) as hit
                    from (
                        select p.*, m.merged, m.alone, min(m.merged) over (partition by p.piece) as low
                        from (select piece, pos, id, step, lead(id) over (partition by piece order by pos) as next from state) p
                        left join merges m on m.left_id = p.id and m.right_id = p.next
                    ) where low is not null
                )
            )
        )
    ) where not gone
)
select piece, id from state
qualify step = max(step) over (partition by piece)
order by pos
"""

DECODE = """
select string_agg(token, '' order by pos) as bytes
from ids join vocabulary using (id) group by text order by text
"""


class Codec:
    """A vocabulary in a DuckDB of its own; bytes are held as the characters of the same number."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        vocabulary = pa.table({"id": pa.array(self.ids.values(), pa.int32()), "token": [token.decode("latin-1") for token in self.ids]})
        self.db.register("given", vocabulary)
        self.db.execute("create table vocabulary as select id, token, length(token)::int as size from given")
        self.db.execute(MERGES)
        self.seen = {token: number for number, token in enumerate(self.ids)}
        self.flat = np.fromiter(self.ids.values(), np.int32, len(self.ids))
        self.lengths = np.ones(len(self.flat), np.int64)
        self.bytes = np.array([self.ids[bytes([byte])] for byte in range(256)], np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each piece has.

        The first `KEPT` pieces ever seen, mostly common ones, are remembered.
        """
        number = np.fromiter((self.seen.get(piece, -1) for piece in pieces), np.int64, len(pieces))
        new = np.flatnonzero(number < 0)
        sizes = np.fromiter((len(pieces[i]) for i in new), np.int64, len(new))
        parts = [self._contract(pieces, new[chosen], query) for chosen, query in ((sizes <= LONG, ENCODE), (sizes > LONG, ENCODE_LONG)) if chosen.any()]
        if parts:
            owner, ids = (np.concatenate(x) for x in zip(*parts))
            number[new] = len(self.lengths) + np.arange(len(new))
            lengths = np.concatenate([self.lengths, np.bincount(owner, minlength=len(pieces))[new]])
            flat = np.concatenate([self.flat, ids[np.argsort(owner, kind="stable")]])
        else:
            lengths, flat = self.lengths, self.flat
        out = flat[spread((np.cumsum(lengths) - lengths)[number], lengths[number])]
        if room := min(len(new), KEPT - len(self.lengths)):
            self.seen.update(zip((pieces[i] for i in new[:room]), range(len(self.lengths), len(self.lengths) + room)))
            self.lengths = lengths[: len(self.lengths) + room]
            self.flat = flat[: self.lengths.sum()]
        return out, lengths[number]

    def _contract(self, pieces: list[bytes], chosen: np.ndarray, query: str) -> tuple[np.ndarray, np.ndarray]:
        """(piece, id) of every token of the `chosen` pieces, in order within each."""
        sizes = np.fromiter((len(pieces[i]) for i in chosen), np.int64, len(chosen))
        letters = np.frombuffer(b"".join(pieces[i] for i in chosen), np.uint8)
        place = np.arange(len(letters)) + np.repeat(np.arange(len(chosen)), sizes)
        self.db.register("start", pa.table({"piece": np.repeat(chosen, sizes), "pos": place, "id": self.bytes[letters]}))
        found = self.db.execute(query).fetchnumpy()
        self.db.unregister("start")
        return np.asarray(found["piece"], np.int64), np.asarray(found["id"], np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each whole text; strings of special tokens are ordinary text."""
        seen: defaultdict[str, int] = defaultdict(count().__next__)
        parts = []
        for text in texts:
            pieces = _splitter().findall(text)
            parts.append(np.fromiter(map(seen.__getitem__, pieces), np.int32, len(pieces)))
        ids, lengths = self.encode_pieces([piece.encode() for piece in seen])
        starts = np.cumsum(lengths) - lengths
        return [ids[spread(starts[part], lengths[part])] for part in parts]

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        flat = np.concatenate([np.empty(0, np.int32), *texts])
        self.db.register("ids", pa.table({"text": np.repeat(np.arange(len(texts)), lengths), "pos": np.arange(len(flat)), "id": flat}))
        found = iter(self.db.execute(DECODE).fetchall())
        self.db.unregister("ids")
        return [next(found)[0].encode("latin-1") if length else b"" for length in lengths]


@lru_cache(1)
def _splitter() -> regex.Pattern:
    return regex.compile(PATTERN)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Numbers start to start + length - 1 of each pair, in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@lru_cache(1)
def _codec(ranks: bytes) -> Codec:
    """One codec for each Python worker, kept from task to task."""
    return Codec(ranks)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _map_coded(docs: DataFrame, ranks: bytes, build: Callable[[pa.RecordBatch, list[np.ndarray], list[bytes]], pa.RecordBatch], schema: T.StructType) -> DataFrame:
    """What `build` makes of rows of `docs`, their texts' ids, and the bytes that these decode to, a slice at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for part in slices(batches, "text", SLICE_BYTES):
            ids = codec.encode([text.decode("utf-8", "replace") for text in utf8(part["text"])])
            yield build(part, ids, codec.decode(ids))

    return docs.mapInArrow(code, schema)


def decoded(ids: Column, spark: SparkSession, ranks: bytes) -> Column:
    """The bytes that a column of token ids stands for; null ids stand for none."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        out = []
        for start, end in _id_slices(column):
            part = column.slice(start, end - start)
            lengths = np.asarray(part.value_lengths().fill_null(0))
            out += _codec(shared.value).decode(np.split(np.asarray(part.flatten(), np.int32), np.cumsum(lengths)[:-1]))
        return pa.array(out, pa.binary())

    return decode(ids)


def _id_slices(column: pa.Array, most: int = 2_000_000) -> list[tuple[int, int]]:
    """Bounds of runs of rows that hold about `most` ids each."""
    part = np.cumsum(np.asarray(column.value_lengths().fill_null(0)), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *rows]), pa.int32()))


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """`docs` plus `ids` and `decoded`, the bytes that the ids stand for; columns of those names are replaced.

    A null text has no ids and decodes to no bytes.
    """
    kept = docs.drop("ids", "decoded")

    def build(part: pa.RecordBatch, ids: list[np.ndarray], decoded: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch([*part.columns, _lists(ids), pa.array(decoded, pa.binary())], [*part.schema.names, "ids", "decoded"])

    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())])
    return _map_coded(kept, ranks, build, schema)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them.

    The rank file is read from `tokenizer_dir`, or from the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return token_digests(read_table(spark, sf_dir, "documents"), ranks)


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit numbers) and decoded_sha256."""

    def build(part: pa.RecordBatch, ids: list[np.ndarray], decoded: list[bytes]) -> pa.RecordBatch:
        digests = [[sha256(x).hexdigest() for x in values] for values in ((x.astype("<u4").tobytes() for x in ids), decoded)]
        return pa.record_batch([part["doc_id"], pa.array(map(len, ids), pa.int64()), *digests], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = T.StructType([docs.schema["doc_id"]]).add("n_tokens", T.LongType()).add("ids_sha256", T.StringType()).add("decoded_sha256", T.StringType())
    return _map_coded(docs.select("doc_id", "text"), ranks, build, schema)
