"""A cuckoo filter: set membership in two bytes a key, with deletion.

Keys are rows of two unsigned 64-bit numbers.  `find` may rarely say yes to a
key that isn't there, never no to one that is.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 500


class CuckooFilter:
    """`cells` has four slots of 16-bit tags a bucket; the bucket count is a power of two."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for `keys` at a load of 80 per cent."""
        buckets = 1 << max(1, int(np.ceil(np.log2(max(keys, 1) / (SLOTS * 0.8) + 1))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def loads(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def dumps(self) -> bytes:
        return self.cells.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.cells) - 1)
        tags = (keys[:, 0] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = keys[:, 1] & mask
        return tags, first.astype(np.int64), self._other(first, tags).astype(np.int64)

    def _other(self, bucket: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return (bucket ^ (tags.astype(np.uint64) * np.uint64(0x5BD1E995))) & np.uint64(len(self.cells) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been added."""
        tags, first, second = self._places(keys)
        return ((self.cells[first] == tags[:, None]) | (self.cells[second] == tags[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add each key once more; False if the filter is too full, which then must be built anew."""
        tags, first, second = self._places(keys)
        for tag, a, b in zip(tags, first.tolist(), second.tolist()):
            for move in range(MAX_MOVES):
                free = next((at for at in (a, b) if not self.cells[at].all()), None)
                if free is not None:
                    self.cells[free, int(np.argmin(self.cells[free]))] = tag
                    break
                slot = move % SLOTS
                tag, self.cells[b, slot] = self.cells[b, slot], tag
                a = b = int(self._other(np.uint64(b), tag))
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Take back one addition of each key; every key must have been added."""
        tags, first, second = self._places(keys)
        for tag, a, b in zip(tags, first.tolist(), second.tolist()):
            for at in (a, b):
                if len(held := np.flatnonzero(self.cells[at] == tag)):
                    self.cells[at, held[0]] = 0
                    break
