"""Words of whole texts, as numbers that numpy can work on.

A word is a run of bytes other than ASCII white space.  Tasks see texts as
UTF-8 bytes in slices of bounded size, so one task's memory does not follow
the length of its texts or the size of its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SLICE_BYTES = 8 << 20


class WordIndex(NamedTuple):
    """Texts as numbers of distinct words: `ids` runs over all texts, `lengths` has each text's share."""

    words: list[bytes]
    ids: np.ndarray
    lengths: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in order, cut so that `column` holds about `max_bytes` in each slice."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; a null text is an empty one."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def index_words(texts: Iterable[bytes], lower: bool = False, end: bytes | None = None) -> WordIndex:
    """Number the distinct words of `texts` as they come up; `lower` turns A-Z to lower case first, `end`, which is no word, is added to each text's words."""
    column = pa.array(list(texts), pa.large_binary()).view(pa.large_string())
    split = pc.ascii_split_whitespace(pc.ascii_lower(column) if lower else column)
    # White space around a text leaves empty words.
    words = split.flatten()
    real = pc.binary_length(words).to_numpy() > 0
    lengths = np.diff(np.append(0, np.cumsum(real))[split.offsets.to_numpy()])
    coded = words.filter(pa.array(real)).dictionary_encode()
    distinct = coded.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    ids = coded.indices.to_numpy()
    if end is not None and len(lengths):
        number = int(ids[: lengths[0]].max(initial=-1)) + 1
        distinct.insert(number, end)
        ids = np.insert(ids + (ids >= number), np.cumsum(lengths), number)
        lengths = lengths + 1
    return WordIndex(distinct, ids.astype(np.int32), lengths.astype(np.int64))


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each consecutive run of `lengths` values; an empty run gives zero."""
    out = np.zeros(len(lengths), np.float64)
    full = lengths > 0
    if full.any():
        out[full] = np.add.reduceat(values.astype(np.float64), (np.cumsum(lengths) - lengths)[full])
    return out


def pack(values: np.ndarray) -> bytes:
    """`values` in little space: bytes of equal weight stand together and are compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()
