"""The words of whole text columns as pointers into one byte buffer, without an object for each word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Every byte with A-Z lower-cased.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Bytes that belong to words: all but ASCII white space, and only ASCII letters or parts of other characters.
NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
LETTERS = np.array([bytes([b]).isalpha() or b >= 0x80 for b in range(256)])
STEP = 8
MASKS = np.array([(1 << 8 * n) - 1 for n in range(STEP + 1)], np.uint64)
#: Words are read in steps of eight bytes up to this many; what follows is hashed.
MOST_STEPS = 32
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all others (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Lower-cased bytes, and the first byte, length and row of every word in them, in order."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    def step(self, at: int, words: np.ndarray) -> np.ndarray:
        """Bytes 8 at to 8 at + 7 of the given words as integers; zero beyond a word's end."""
        eight = np.ndarray(len(self.data) - STEP + 1, "<u8", self.data, strides=(1,))
        left = self.lengths[words] - STEP * at
        return eight[np.where(left > 0, self.starts[words] + STEP * at, 0)] & MASKS[np.clip(left, 0, STEP)]

    def rest(self, words: np.ndarray) -> np.ndarray:
        """Hashes of what follows the last step of the given words."""
        ends = (self.starts[words] + self.lengths[words]).tolist()
        firsts = (self.starts[words] + STEP * MOST_STEPS).tolist()
        return np.array([xxhash.xxh64_intdigest(self.data[a:b].data) if a < b else 0 for a, b in zip(firsts, ends, strict=True)], np.uint64)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        found = self.lengths.astype(np.uint64) * ODD
        left = np.arange(len(found))
        for at in range(MOST_STEPS):
            if not len(left):
                return found
            found[left] = mix(found[left] ^ self.step(at, left)) + ODD
            left = left[self.lengths[left] > STEP * (at + 1)]
        if len(left):
            found[left] = mix(found[left] ^ self.rest(left))
        return found

    def texts(self, words: np.ndarray) -> pa.Array:
        """The given words as an Arrow string array."""
        lengths = self.lengths[words]
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        data = self.data[np.repeat(self.starts[words] - offsets[:-1], lengths) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Point at all longest runs of ``word_bytes`` in a string array; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + STEP, np.uint8)
    if size:
        np.take(LOWER, np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], out=data[:size])
    inside = np.zeros(size + 1, bool)
    np.take(word_bytes, data[:size], out=inside[:size])
    borders = np.zeros(size + 1, bool)
    borders[offsets - offsets[0]] = True
    first, last = inside[:size].copy(), inside[:size].copy()
    first[1:] &= ~inside[:size - 1] | borders[1:size]
    last &= ~inside[1:] | borders[1:]
    starts = np.flatnonzero(first)
    rows = np.searchsorted(offsets - offsets[0], starts, "right") - 1
    return Words(data, starts, np.flatnonzero(last) + 1 - starts, rows)


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each come to ``most_bytes`` or, if it is longer, one text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end
