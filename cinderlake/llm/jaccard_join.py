"""Group documents whose sets of word n-grams are similar, without comparing all pairs.

Two sets that overlap enough share one of the rarest n-grams of each. So documents meet in the
groups of those that share such an n-gram. There a token-group matrix decides whom a document is
compared with: similar documents are put together in blocks, the matrix holds for each block which
n-grams any of its documents has, as bits, and a block is opened only if enough n-grams of the
document asked for are found in its row. What still looks similar is joined to clusters, and the
n-grams themselves are compared once within each cluster, so no bit decides a link.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.llm.word_arrays import NOT_SPACE, ODD, find_words, mix, slices
from cinderlake.operators.graph import connected_components
from cinderlake.session import work_dir

#: Documents in one block of the matrix.
BLOCK = 2
#: Bytes that the documents of one group may take in a task; larger groups are compared in parts.
GROUP_BYTES = 1 << 22
#: N-grams found this often in one block of texts are counted over all documents, and so many of
#: the most frequent are known to every task. They only decide the order in which n-grams are taken.
OFTEN, MOST_KNOWN = 4, 1 << 18
#: Slots of the table that tells which documents are in clusters, and slots in one of its rows.
SLOTS, ROW_SLOTS = 1 << 26, 1 << 15
SETS = "doc_id long, n_shingles long, key long, rarest binary, bits binary"


class Sets:
    """The distinct n-grams of each text, as sorted 64-bit hashes, text after text."""

    def __init__(self, texts: pa.Array, words: int):
        found = find_words(texts, NOT_SPACE)
        hashes, counts = found.hashes(), np.bincount(found.rows, minlength=len(texts))
        first = np.cumsum(counts) - counts
        rows, values = [], []
        for size in range(1, words + 1):
            at = np.flatnonzero(found.rows[:max(len(hashes) - words + 1, 0)] == found.rows[words - 1:]) if size == words else first[counts == size]
            value = np.full(len(at), size, np.uint64)
            for i in range(size):
                value = mix(value * ODD ^ hashes[at + i])
            rows.append(found.rows[at])
            values.append(value)
        row, value = np.concatenate(rows), np.concatenate(values)
        order = np.lexsort((value, row))
        row, value = row[order], value[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
        self.rows, self.values = row[new], value[new]
        self.sizes = np.bincount(self.rows, minlength=len(texts))
        self.ends = np.cumsum(self.sizes)

    def keys(self) -> np.ndarray:
        """A hash of each whole set, 0 for the empty one."""
        totals = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(self.values ^ ODD))))
        return np.where(self.sizes > 0, mix(totals[self.ends] - totals[self.ends - self.sizes] + self.sizes.astype(np.uint64)), 0)


def least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """N-grams that a set of this size shares at least with any similar one."""
    return -(-percent * size // 100)


def frequent(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams in order of their hashes, and how often they were counted."""
    def often(batches):
        for batch in slices(batches):
            values, times = np.unique(Sets(batch.column("text"), words).values, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values[times >= OFTEN].view(np.int64)), pa.array(times[times >= OFTEN])], ["gram", "n"])

    counts = docs.select("text").mapInArrow(often, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    known = counts.orderBy(F.desc("n"), "gram").limit(MOST_KNOWN).toArrow()
    grams, times = known.column("gram").to_numpy().view(np.uint64), known.column("n").to_numpy()
    order = np.argsort(grams)
    return grams[order], times[order]


def size_band(size: np.ndarray) -> np.ndarray:
    return np.frexp(size.astype(np.float64))[1] - 1


def row_bytes(band: int) -> int:
    """Bytes of a matrix row: two to four bits for each n-gram of a set, 64 at least."""
    return max(8, 1 << band >> 1)


def describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """SETS: for each document the size and key of its set, its rarest n-grams and its matrix row."""
    known = docs.sparkSession.sparkContext.broadcast(frequent(docs, words))

    def described(batches):
        grams, times = known.value
        for batch in slices(batches):
            sets = Sets(batch.column("text"), words)
            times_found = np.zeros(len(sets.values), np.int64)
            if len(grams):
                at = np.minimum(np.searchsorted(grams, sets.values), len(grams) - 1)
                times_found = np.where(grams[at] == sets.values, times[at], 0)
            by_rarity = sets.values[np.lexsort((sets.values, times_found, sets.rows))]
            rarest, bits = [], []
            for end, size, band, most in zip(sets.ends.tolist(), sets.sizes.tolist(), size_band(sets.sizes).tolist(),
                                             (sets.sizes - least_overlap(sets.sizes, percent) + 1).tolist(), strict=True):
                rarest.append(by_rarity[end - size:end - size + most].tobytes() if size else None)
                if size:
                    row = np.zeros(row_bytes(band) * 8, bool)
                    row[sets.values[end - size:end] % np.uint64(len(row))] = True
                bits.append(np.packbits(row, bitorder="little").tobytes() if size else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sets.sizes), pa.array(sets.keys().view(np.int64)),
                 pa.array(rarest, pa.binary()), pa.array(bits, pa.binary())], ["doc_id", "n_shingles", "key", "rarest", "bits"])

    return docs.select("doc_id", "text").mapInArrow(described, SETS)


def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """gram, band and key for each of a set's rarest n-grams.

    Similar sets differ by a quarter in size at most, so sets meet by bands of sizes from one power
    of two to the next, and those just above a power also join the band below.
    """
    for batch in batches:
        sizes = batch.column("n_shingles").to_numpy()
        bands = size_band(sizes)
        rarest = [np.frombuffer(r, np.int64) for r in batch.column("rarest").to_pylist()]
        for lower in (0, 1):
            rows = np.flatnonzero(~lower & 1 | (sizes * 4 <= 5 << bands) & (bands > 0))
            if len(rows):
                counts = [len(rarest[row]) for row in rows.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([rarest[row] for row in rows.tolist()])), pa.array(np.repeat(bands[rows] - lower, counts).astype(np.int32)),
                     pa.array(np.repeat(batch.column("key").to_numpy()[rows], counts))], ["gram", "band", "key"])


def in_parts(members: DataFrame, group: str, size: Column, most: Column) -> DataFrame:
    """Deal groups of more than ``most`` members into parts, and bring each two parts together once."""
    parts = F.ceil(size / most).cast("int")
    own = F.pmod(F.xxhash64("key", group), parts).cast("int")
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    return members.withColumn("meeting", F.explode(meets))


def chains(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs that join each item to all that it reaches in steps of ``near``, looking only at items not yet reached."""
    unseen = np.ones(count, bool)
    for first in range(count):
        waiting = [first] if unseen[first] else []
        unseen[first] = False
        while waiting and len(others := np.flatnonzero(unseen)):
            found = near(waiting.pop(), others)
            unseen[found] = False
            waiting += found.tolist()
            yield from ((first, other) for other in found.tolist())


class TokenGroupMatrix:
    """Bits of the n-grams of blocks of similar documents, and of the documents in them."""

    def __init__(self, rows: list[bytes], sizes: np.ndarray, band: int, percent: int):
        width = row_bytes(band)
        self.rows = np.stack([np.bitwise_or.reduce(np.frombuffer(row, np.uint64).reshape(-1, width // 8), axis=0) for row in rows])
        self.sizes, self.percent = sizes, percent
        self.blocks = np.bitwise_or.reduceat(self.rows, np.arange(0, len(rows), BLOCK), axis=0)

    def near(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of the others that may be similar to this document; no similar one is left out."""
        row, size = self.rows[one], self.sizes[one]
        missing = np.bitwise_count(row & ~self.blocks).sum(axis=1, dtype=np.int64)
        others = others[(size - missing >= least_overlap(size, self.percent))[others // BLOCK]]
        shared = np.minimum(size - np.bitwise_count(row & ~self.rows[others]).sum(axis=1, dtype=np.int64),
                            self.sizes[others] - np.bitwise_count(self.rows[others] & ~row).sum(axis=1, dtype=np.int64))
        return others[shared * (100 + self.percent) >= self.percent * (size + self.sizes[others])]


class Overlaps:
    """Compares one set of n-grams with many others at once."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.sizes, self.percent = sets, np.array([len(s) for s in sets]), percent
        self.load(np.arange(len(sets)))

    def load(self, rows: np.ndarray) -> None:
        self.loaded, self.grams = rows, np.concatenate([self.sets[row] for row in rows.tolist()])
        self.starts = np.cumsum(self.sizes[rows]) - self.sizes[rows]

    def near(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of the others that are similar to this set; later calls ask for no further ones."""
        if 2 * len(others) <= len(self.loaded):
            self.load(others)
        mine = self.sets[one]
        at = np.minimum(np.searchsorted(mine, self.grams), len(mine) - 1)
        shared = np.add.reduceat(mine[at] == self.grams, self.starts, dtype=np.int64)[np.searchsorted(self.loaded, others)]
        return others[100 * shared >= self.percent * (len(mine) + self.sizes[others] - shared)]


def links_of(batch: pa.RecordBatch, pairs_of: Callable) -> pa.RecordBatch:
    """a and b, the keys of the pairs that ``pairs_of`` finds in each row's members."""
    found = [(keys[a], keys[b]) for row in range(batch.num_rows)
             for keys, pairs in [pairs_of(batch.slice(row, 1))] for a, b in pairs]
    return pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def column_of(members: pa.StructArray, name: str) -> list:
    return members.field(name).to_pylist()


def likely_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b between keys of sets that may be similar, which join all that are."""
    one_each = sets.where("n_shingles > 0").dropDuplicates(["key"])
    found = one_each.select("key", "n_shingles", "rarest").mapInArrow(postings, "gram long, band int, key long")
    # Many n-grams bring the same documents together; they need to meet only once.
    same = Window.partitionBy("gram", "band")
    groups = found.select("band", "key", F.count("*").over(same).alias("size"), F.bit_xor(F.xxhash64("key", "band")).over(same).alias("group"))
    members = groups.where("size > 1").distinct()
    most = F.greatest(F.lit(GROUP_BYTES) / F.pow(F.lit(2.0), F.greatest("band", F.lit(3))), F.lit(2 * BLOCK))
    members = in_parts(members, "group", F.col("size"), most)
    rows = one_each.select("key", F.col("n_shingles").alias("n"), F.substring("rarest", 1, 8).alias("rare"), "bits")
    gathered = members.join(rows, "key").groupBy("group", "size", "band", "meeting").agg(
        F.sort_array(F.collect_list(F.struct("rare", "key", "n", "bits"))).alias("members"))

    def pairs_of(row):
        members = row.column("members").flatten()
        matrix = TokenGroupMatrix(column_of(members, "bits"), members.field("n").to_numpy(), row.column("band")[0].as_py(), percent)
        return column_of(members, "key"), chains(len(members), matrix.near)

    return gathered.select("band", "members").mapInArrow(lambda batches: (links_of(b, pairs_of) for b in batches), "a long, b long")


def only_wanted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and text of all documents whose id is wanted, and of few others, without a shuffle.

    A table of one bit for each of SLOTS hashes goes to every task, so its size never grows.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    rows = wanted.groupBy(F.floor(slot / ROW_SLOTS).alias("row")).agg(F.bitmap_construct_agg(slot % ROW_SLOTS).alias("bits")).collect()
    table = np.zeros((SLOTS // ROW_SLOTS, ROW_SLOTS // 8), np.uint8)
    for row in rows:
        table[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    table = docs.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def kept(batches):
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            yield batch.select(["doc_id", "text"]).filter(pa.array((table.value[slots >> 3] >> (slots & 7) & 1).astype(bool)))

    found = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text", slot.alias("slot"))
    return found.mapInArrow(kept, "doc_id long, text string")


def similar_within(clusters: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links a, b between keys that join exactly the sets that are similar, found inside each cluster."""
    wanted = sets.groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(clusters, "key").checkpoint()

    def grams(batches):
        for batch in slices(batches):
            found = Sets(batch.column("text"), words)
            values = [found.values[end - size:end].tobytes() for end, size in zip(found.ends.tolist(), found.sizes.tolist(), strict=True)]
            same = pc.equal(batch.column("key"), pa.array(found.keys().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("cluster"), pa.array(values, pa.binary())],
                                             ["key", "cluster", "grams"]).filter(same)

    members = only_wanted(docs, wanted).join(wanted, "doc_id").select("key", "cluster", "text").mapInArrow(
        grams, "key long, cluster long, grams binary").dropDuplicates(["key"])
    sizes = members.groupBy("cluster").agg(F.count("*").alias("size"), F.max(F.octet_length("grams")).alias("longest"))
    most = F.greatest(F.lit(GROUP_BYTES) / F.col("longest"), F.lit(2 * BLOCK))
    gathered = in_parts(members.join(sizes, "cluster"), "cluster", F.col("size"), most).groupBy("cluster", "meeting").agg(
        F.collect_list(F.struct("key", "grams")).alias("members"))

    def pairs_of(row):
        members = row.column("members").flatten()
        overlaps = Overlaps([np.frombuffer(grams, np.uint64) for grams in column_of(members, "grams")], percent)
        return column_of(members, "key"), chains(len(members), overlaps.near)

    return gathered.select("members").mapInArrow(lambda batches: (links_of(b, pairs_of) for b in batches), "a long, b long")


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    ``docs`` needs doc_id and text; other columns are ignored. A document's set holds its distinct
    runs of ``words`` words, split at ASCII white space with A-Z lower-cased, or all its words if it
    has fewer; texts without words, null ones among them, are similar to nothing. Two documents are
    linked if their sets share at least ``percent`` per cent of all n-grams in either;
    component_id is the smallest doc_id reachable over links, the document's own included. Repeated
    rows stay. N-grams and whole sets are told apart by 64-bit hashes.
    """
    path = f"{work_dir(docs.sparkSession)}/sets-{uuid.uuid4().hex}"
    describe(docs, words, percent).write.parquet(path)
    sets = docs.sparkSession.read.parquet(path)
    clusters = connected_components(likely_links(sets, percent)).select(F.col("node").alias("key"), F.col("component").alias("cluster"))
    found = connected_components(similar_within(clusters, docs, sets, words, percent))
    first = sets.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"))
    named = first.join(found, first.key == found.node, "left").select("key", "first_id", F.coalesce("component", "key").alias("component"))
    labels = named.join(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select("key", "component_id")
    return sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).alias("key")).join(labels, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
