"""Stretches of text that repeat themselves: list rows, boilerplate loops, stuck generators.

A run is a stretch of words with period q: words q apart are equal, it holds at
least two periods and `MIN_WORDS` words, and no neighbouring word continues it.
All runs of a text are found, whatever their period, at a cost that grows with
the text's length and not with its square.

Periods below `SHORT` are found by comparing the text with itself at every such
lag.  Longer ones are looked for on scales that double.  On each scale, the least
hash in every window of the text marks a place, a minimizer.  Windows a period
apart have the same words inside a run, so their minimizers stand a period apart
too; pairs of equal minimizers are seeds, and each is extended both ways as far as
the words agree.  Equal minimizers in close succession lie within a run of a
shorter period, which a smaller scale finds; such a chain is paired as a whole, so
that a text of one repeated word doesn't give all pairs of its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlens.llm.words import index_words, slices, utf8

MIN_WORDS = 12
#: Periods from here on are found by minimizers; a power of two, 8 at least.
SHORT = 16
SLICE_BYTES = 2 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Repeats:
    """Texts in a row, longest first, with hashes of all blocks of 1, 2, 4, ... words.

    `ids` numbers the words; every text is followed by one number of its own, so
    no block across two texts equals another.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ends = np.cumsum(lengths + 1)
        self.lengths = lengths
        words = np.empty(self.ends[-1] if len(lengths) else 0, np.int64)
        inside = np.ones(len(words), bool)
        inside[self.ends - 1] = False
        words[inside] = ids
        words[self.ends - 1] = -1 - np.arange(len(lengths))
        self.words = words
        self.blocks = [_mixed(words.astype(np.uint64) + MIX)]
        while self._reach(2 << len(self.blocks)) > 0:
            half = 1 << (len(self.blocks) - 1)
            last = self.blocks[-1][: self._reach(4 * half)]
            self.blocks.append(_mixed(last[:-half] * MIX + last[half:]))

    def _reach(self, words: int) -> int:
        """How far the texts go that have at least so many words."""
        count = int(np.searchsorted(-self.lengths, -words, side="right"))
        return int(self.ends[count - 1]) if count else 0

    def _agree(self, a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
        block = self.blocks[level]
        fits = (a >= 0) & (b < len(block))
        return fits & (block[np.where(fits, a, 0)] == block[np.where(fits, b, 0)])

    def extend(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, end) of the longest stretch around `at` in which words `period` apart agree."""
        before, after = np.zeros_like(at), np.zeros_like(at)
        for level in reversed(range(len(self.blocks))):
            size = 1 << level
            # A level is tried twice, since blocks of the next one may not reach into this text.
            for _ in range(2):
                after += size * self._agree(at + after, at + after + period, level)
                before += size * self._agree(at - before - size, at - before - size + period, level)
        return at - before, at + after + period

    def lagged(self, period: int) -> tuple[np.ndarray, np.ndarray]:
        """(start, end) of all stretches with a short `period` that are long enough for a run."""
        words = self.words[: self._reach(MIN_WORDS)]
        same = np.concatenate([[False], words[:-period] == words[period:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= max(MIN_WORDS, 2 * period)
        return start[long], end[long]

    def seeds(self, scale: int) -> tuple[np.ndarray, np.ndarray]:
        """(place, period) of pairs of equal minimizers that are `scale` to twice `scale` words apart."""
        level = scale.bit_length() - 3
        size, hashes = 1 << level, self.blocks[level][: self._reach(2 * scale)]
        least = hashes
        for step in (1 << i for i in range(level + 1)):
            least = np.minimum(least[:-step], least[step:])
        # `least` has the minimum of the window from each place on; a place is a minimizer if a window over it has its hash.
        width = 1 << (level + 1)
        most = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
        for step in (1 << i for i in range(level + 1)):
            most = np.maximum(most[:-step], most[step:])
        places = np.flatnonzero(most == hashes)
        places = places[np.lexsort((places, hashes[places]))]
        values = hashes[places]

        # Chains of equal minimizers whose blocks overlap by half or more, with the step between them.
        gap = np.diff(places, prepend=0)
        head = np.concatenate([[True], (values[1:] != values[:-1]) | (gap[1:] > size // 2)])[: len(places)]
        first = places[head]
        heads = np.flatnonzero(head)
        tails = np.concatenate([heads[1:], [len(places)]])[: len(heads)] - 1
        last, value = places[tails], values[heads]
        step = np.where(tails > heads, gap[np.minimum(heads + 1, len(places) - 1)], 0)

        at, period = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        chains = np.arange(len(first))
        for ahead in range(1, len(first)):
            chains = chains[chains + ahead < len(first)]
            other = chains + ahead
            near = (value[chains] == value[other]) & (first[other] - last[chains] < 2 * scale)
            chains, other = chains[near], other[near]
            if not len(chains):
                break
            low, high = first[other] - last[chains], last[other] - first[chains]
            each = np.maximum(step[chains], step[other])
            count = np.where(each > 0, (np.minimum(high, 2 * scale) - low) // np.maximum(each, 1), 0) + 1
            row = np.repeat(np.arange(len(chains)), count)
            lag = low[row] + each[row] * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
            fits = (lag >= scale) & (lag < 2 * scale)
            row, lag = row[fits], lag[fits]
            at.append(np.maximum(first[chains[row]], first[other[row]] - lag))
            period.append(lag)
        return np.concatenate(at), np.concatenate(period)

    def runs(self) -> np.ndarray:
        """Rows (text, start, length, period) of all runs, by text, start and period."""
        found = []
        for period in range(1, SHORT):
            start, end = self.lagged(period) if self._reach(MIN_WORDS) > period else (np.empty(0, np.int64),) * 2
            found.append((start, end, np.full(len(start), period)))
        scale = SHORT
        while self._reach(2 * scale):
            at, period = self.seeds(scale)
            start, end = self.extend(at, period)
            long = end - start >= np.maximum(2 * period, MIN_WORDS)
            found.append((start[long], end[long], period[long]))
            scale *= 2
        start, end, period = (np.concatenate(x).astype(np.int64) for x in zip(*found))
        # A stretch has every multiple of its period as well; the smallest counts.
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        smallest = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[: len(start)]
        start, end, period = start[smallest], end[smallest], period[smallest]
        text = np.searchsorted(self.ends, start, side="right")
        rows = np.column_stack([text, start - (self.ends - self.lengths - 1)[text], end - start, period])
        return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def find_runs(texts: list[bytes]) -> tuple[list[np.ndarray], list[bytes]]:
    """Each text's runs as rows (start, length, period), and the text with every run cut to its first period."""
    index = index_words(texts)
    order = np.argsort(-index.lengths, kind="stable")
    starts = np.cumsum(index.lengths) - index.lengths
    parts = [index.ids[starts[i] : starts[i] + index.lengths[i]] for i in order]
    repeats = Repeats(np.concatenate([np.empty(0, np.int32), *parts]), index.lengths[order])
    rows = repeats.runs() if len(texts) else np.empty((0, 4), np.int64)
    cuts = np.searchsorted(rows[:, 0], np.arange(len(texts) + 1))
    runs: list[np.ndarray] = [rows[:0, 1:]] * len(texts)
    collapsed = [b""] * len(texts)
    for place, text in enumerate(order.tolist()):
        own = rows[cuts[place] : cuts[place + 1], 1:]
        runs[text] = own
        ids = parts[place]
        if len(own):
            edges = np.zeros(len(ids) + 1, np.int64)
            np.add.at(edges, own[:, 0] + own[:, 2], 1)
            np.add.at(edges, own[:, 0] + own[:, 1], -1)
            ids = ids[np.cumsum(edges[:-1]) == 0]
        collapsed[text] = b" ".join(map(index.words.__getitem__, ids.tolist()))
    return runs, collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of `docs` (doc_id, text; other columns are left out).

    `runs` lists start, length and period in words, by start, then period.
    `collapsed` is the text with each run cut to its first period, its words
    joined by one space.  Null and empty texts have no runs; repeated rows give
    repeated results.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            runs, collapsed = find_runs(utf8(part["text"]))
            table = np.concatenate([np.empty((0, 3), np.int64), *runs])
            offsets = np.concatenate([[0], np.cumsum([len(own) for own in runs])]).astype(np.int32)
            structs = pa.StructArray.from_arrays([pa.array(column) for column in table.T], ["start", "length", "period"])
            yield pa.record_batch([part["doc_id"].cast(pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), structs), pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: how many runs it has, the longest of them, and checksums of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, run -> struct(run.length as length, -run.start as start, -run.period as period)))")
    listed = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')")
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
    ).selectExpr(
        "doc_id", "n_runs", "-longest.start as start", "longest.length as length", "-longest.period as period",
        "1000 * longest.length div -longest.period as exponent_milli", "runs_sha256", "collapsed_sha256",
    )
