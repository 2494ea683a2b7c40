"""Group documents whose 64-bit SimHash fingerprints differ in few bits.

Equal fingerprints are merged first. Of six bands of bits, two fingerprints within a radius of
two agree on at least four, so each distinct fingerprint is compared only with those that share
four whole bands. A bucket leaves at most 22 bits open, which bounds its size whatever the
number of copies.

Within a bucket the fingerprints are stored as bit planes: one integer per bit position, holding
that bit of every fingerprint. One exclusive-or compares a fingerprint with all others in that
position, binary carry-save counters add up all distances at once, and the comparison is
abandoned as soon as every counter has passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.operators.graph import connected_components

BITS = 64


def fingerprint(text: str | None, shingle: int, seed: int) -> int:
    """Bits set in over half of the hashes of a text's word shingles, repeats included; 0 without words.

    Words are split at ASCII white space and A-Z lower-cased; a text of fewer words is one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in map(b" ".join, shingles)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """doc_id and fingerprint, a signed 64-bit integer, of every document."""
    def hashed(batches):
        for batch in batches:
            prints = np.array([fingerprint(text, shingle, seed) for text in batch.column("text").to_pylist()], "<u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(prints.view("<i8"))],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def band_masks(radius: int) -> list[int]:
    """Masks of the band choices of which two fingerprints within the radius agree on one at least."""
    bands = radius + 4
    edges = [round(i * BITS / bands) for i in range(bands + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(masks, bands - radius)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


class BitPlanes:
    """Fingerprints stored by bit position, to measure all distances from one of them together."""

    def __init__(self, prints: np.ndarray, radius: int):
        bits = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        varying = bits[:, (bits != bits[0]).any(axis=0)]
        self.rows = varying.tolist()
        self.planes = [int.from_bytes(np.packbits(c, bitorder="little").tobytes(), "little") for c in varying.T]
        self.all = (1 << len(prints)) - 1
        self.counters = radius.bit_length()
        self.start = (1 << self.counters) - 1 - radius

    def near(self, row: int, among: int) -> int:
        """The members of the bit set ``among`` within the radius of this row."""
        counters = [self.all if self.start >> i & 1 else 0 for i in range(self.counters)]
        for bit, plane in zip(self.rows[row], self.planes, strict=True):
            carry = plane ^ self.all if bit else plane
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            among &= ~carry
            if not among:
                break
        return among


def members(bit_set: int) -> Iterator[int]:
    while bit_set:
        lowest = bit_set & -bit_set
        yield lowest.bit_length() - 1
        bit_set ^= lowest


def chains(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join each fingerprint to the first of those it reaches in steps within the radius."""
    planes = BitPlanes(prints, radius)
    unseen = planes.all
    while unseen:
        first = (unseen & -unseen).bit_length() - 1
        unseen ^= 1 << first
        waiting = [first]
        while waiting and unseen:
            found = planes.near(waiting.pop(), unseen)
            unseen ^= found
            for row in members(found):
                yield int(prints[first]), int(prints[row])
                waiting.append(row)


def link_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join exactly those within reach in steps of the radius."""
    keys = [F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask))).alias("bits"))
            for i, mask in enumerate(band_masks(radius))]
    buckets = (prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).groupBy("key")
               .agg(F.sort_array(F.collect_list("fingerprint")).alias("prints")).where(F.size("prints") > 1)
               .select("prints").distinct())

    def compare(batches):
        for batch in batches:
            found = [link for prints in batch.column("prints") for link in chains(np.array(prints.as_py(), "<i8"), radius)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    return buckets.mapInArrow(compare, "a long, b long")


def group_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over near fingerprints.

    ``docs`` needs doc_id and text; other columns are ignored. Texts without words, null ones
    among them, share the fingerprint 0. Repeated rows stay, each with the same component.
    """
    hashed = simhash(docs, shingle, seed).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(link_fingerprints(distinct, radius))
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
