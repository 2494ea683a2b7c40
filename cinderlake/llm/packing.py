"""Pack documents into token windows with next to no padding.

Each task packs the documents of its own partition, block by block, so no text is shuffled.
A block's whole windows stand alone. The histogram of the remaining tails is matched by
combinations of two or three tails that fill a window: non-negative least squares gives how
often each combination is used. What rounding leaves over is packed greedily, and cut to fill
the last gaps.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cinderlake.llm.encoding import ID_BYTES, pack_ids, rows_of, text_encoder

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
GRAINS = 128
SEQUENCES_PER_TASK = 2**33


def window_combinations(grains: int) -> np.ndarray:
    """Counts of each tail size, 1 to ``grains``, in every pair and triple that fills a window."""
    sizes = [(a, grains - a) for a in range(1, grains // 2 + 1)]
    sizes += [(a, b, grains - a - b) for a in range(1, grains // 3 + 1) for b in range(a, (grains - a) // 2 + 1)]
    table = np.zeros((grains + 1, len(sizes) + 1))
    table[grains, -1] = 1
    for column, combination in enumerate(sizes):
        for size in combination:
            table[size, column] += 1
    return table


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-8) -> np.ndarray:
    """The x >= 0 with the smallest |ax - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * len(b)):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gradient))
        if gradient[best] <= tolerance * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            solution = np.zeros_like(x)
            solution[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            falling = active & (solution <= tolerance)
            if not falling.any():
                break
            step = np.min(x[falling] / np.maximum(x[falling] - solution[falling], 1e-300))
            x += step * (solution - x)
            active &= x > tolerance
            x[~active] = 0
        x = solution
    return x


def plan_windows(histogram: np.ndarray, combinations: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Combinations of tail sizes and whole numbers of repeats that the histogram can serve."""
    repeats, left, plan = non_negative_least_squares(combinations, histogram), histogram.copy(), []
    for column in np.argsort(-repeats):
        wanted = combinations[:, column]
        sizes = np.flatnonzero(wanted)
        times = int(min(round(repeats[column]), (left[sizes] // wanted[sizes]).min()))
        if times <= 0:
            continue
        left -= times * wanted
        plan.append((np.repeat(sizes, wanted[sizes].astype(int)), times))
    return plan


def pack_lengths(lengths: list[int], window: int, combinations: np.ndarray) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (document number, start, length) that hold every token once; only the last may have a gap."""
    grain = -(-window // (len(combinations) - 1))
    tails: dict[int, list[int]] = {}
    for number, length in enumerate(lengths):
        for start in range(0, length - window + 1, window):
            yield [(number, start, window)]
        if length % window:
            tails.setdefault(-(-(length % window) // grain), []).append(number)
    histogram = np.array([len(tails.get(size, ())) for size in range(len(combinations))], float)
    planned = []
    for sizes, times in plan_windows(histogram, combinations):
        planned += [[tails[size].pop() for size in sizes] for _ in range(times)]
    left = sorted((lengths[number] % window, number) for numbers in tails.values() for number in numbers)
    while planned or left:
        sequence, room = [], window
        for number in planned.pop() if planned else ():
            tail = lengths[number] % window
            sequence.append((number, lengths[number] - tail, tail))
            room -= tail
        while room and left:
            tail, number = left.pop(max(0, bisect_right(left, (room, len(lengths))) - 1))
            piece = min(tail, room)
            sequence.append((number, lengths[number] - tail, piece))
            room -= piece
            if tail > piece:
                insort(left, (tail - piece, number))
        yield sequence


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0,
                   block_tokens: int = 8_000_000) -> DataFrame:
    """One row per piece of a document: its ids and its place in a sequence of at most ``window`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored. A null text is an empty one and
    holds only the end id. Repeated rows are packed each. Sequences are filled whole except for
    the last of each block of about ``block_tokens`` tokens.
    """
    def pack(batches):
        encoder, end = text_encoder(tokenizer), pack_ids([end_id])
        combinations = window_combinations(min(GRAINS, window))
        sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_TASK

        def packed(block):
            nonlocal sequence_id
            rows = []
            for sequence in pack_lengths([len(ids) // ID_BYTES for _, ids in block], window, combinations):
                offset = 0
                for number, start, length in sequence:
                    doc_id, ids = block[number]
                    piece = ids[start * ID_BYTES:(start + length) * ID_BYTES]
                    rows.append((doc_id, start, length, len(ids) // ID_BYTES, sequence_id, offset, piece))
                    offset += length
                sequence_id += 1
                if len(rows) >= 4096:
                    yield piece_batch(rows)
                    rows = []
            if rows:
                yield piece_batch(rows)

        block, size = [], 0
        for doc_id, text in rows_of(batches, "doc_id", "text"):
            ids = encoder.encode(text) + end
            block.append((doc_id, ids))
            size += len(ids) // ID_BYTES
            if size >= block_tokens:
                yield from packed(block)
                block, size = [], 0
        if block:
            yield from packed(block)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)
