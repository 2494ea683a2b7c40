"""Exact nearest vectors by inner product, read through quantised approximations.

The vectors are dealt to parts, and each part keeps two things: for every component a cell, one
byte wide, of a grid over the part, and apart from them the exact vectors. The cells alone bound
every inner product from both sides, with a single matrix product. Exact vectors are then read one
by one in the order of their bounds, until no vector left can enter the result. Only the queries are
copied to every part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinderlake.llm.encoding import rows_of

CELLS = 256
#: Whole numbers up to here are exact in single precision.
SINGLE = 2**24
BLOCK = "part int, length int, asks boolean, ids binary, exact binary, cells binary, lowest binary, width binary"
NAMES = [field.split()[0] for field in BLOCK.split(", ")]
MATCHES = "query_id long, vec_id long, score long"


def blocks(scale: int, asks: bool):
    """Pack the vectors of a partition into blocks of one length; those that are searched get grid cells."""
    def pack(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted(rows_of([batch], "vec_id", "embedding"), key=lambda row: len(row[1]))
            for length, same in groupby(rows, key=lambda row: len(row[1])):
                ids, values = zip(*same, strict=True)
                exact = np.floor(np.array(values, np.float64) * scale).astype("<i8")
                grid = [None] * 3
                if not asks:
                    lowest = exact.min(axis=0)
                    width = (exact.max(axis=0) - lowest) // CELLS + 1
                    grid = [a.tobytes() for a in (((exact - lowest) // width).astype(np.uint8), lowest, width)]
                row = (TaskContext.get().partitionId(), length, asks, np.array(ids, "<i8").tobytes(), exact.tobytes(), *grid)
                types = [pa.int32(), pa.int32(), pa.bool_()] + [pa.binary()] * 5
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], NAMES)

    return pack


def best_of_block(queries, query_ids, vectors, ids, cells, lowest, width, k: int) -> Iterator[tuple[int, int, int]]:
    """The k best vectors of one block for each query, without rows of the query's own id.

    A vector's score is at least that of its cell's corner plus ``least``, and at most that plus
    ``most``; both depend on the query alone.
    """
    steps = queries * width
    exact_type = np.float32 if np.abs(steps).sum(axis=1).max() * CELLS < SINGLE else np.float64
    corner = steps.astype(exact_type) @ cells.astype(exact_type).T
    corner[query_ids[:, None] == ids[None, :]] = -np.inf
    base = queries @ lowest
    least, most = (part(queries, 0) @ (width - 1) for part in (np.minimum, np.maximum))
    sure = np.partition(corner, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(queries), -np.inf)
    possible = (corner >= (sure + (least - most))[:, None]) & (corner > -np.inf)
    for number, query in enumerate(queries):
        candidates = np.flatnonzero(possible[number])
        bounds = corner[number, candidates].astype(np.float64) + (base[number] + most[number])
        order = np.argsort(-bounds, kind="stable")
        candidates, bounds = candidates[order], bounds[order]
        best, at, step = [], 0, 2 * k
        while at < len(candidates) and (len(best) < k or bounds[at] >= -best[-1][0]):
            read = candidates[at:at + step]
            scores = vectors[read] @ query
            best = sorted([*best, *zip((-scores).tolist(), ids[read].tolist(), strict=True)])[:k]
            at, step = at + step, 2 * step
        for score, vec_id in best:
            yield int(query_ids[number]), vec_id, -score


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, query_block: int = 1024,
          block: int = 4096) -> DataFrame:
    """query_id, rank from 1, vec_id and score: the k best vectors for each id that has a query row.

    ``vectors`` needs vec_id and embedding; components become floor(scale * x), and the score is
    their integer inner product, exact while sums stay below 2**53. Ties go to the smaller vec_id.
    Rows without an id, and vectors that are null, empty, or hold a null or non-finite component take
    no part; vectors of different lengths never meet. A query doesn't find rows of its own vec_id.
    If several query rows have one id, the least of their vectors in array order is asked for, once;
    repeated rows among the vectors found each take a rank. Every block of queries meets every part of
    about ``block`` vectors, and each pair returns k rows per query at most.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    counts = rows.agg(F.count("*").alias("all"), F.count_if(is_query).alias("asked")).first()
    parts, slots = (max(1, -(-n // size)) for n, size in ((counts["all"], block), (counts["asked"], query_block)))
    stored = rows.select("vec_id", "embedding").repartition(parts).mapInArrow(blocks(scale, asks=False), BLOCK)
    asked = queries.repartition(slots).mapInArrow(blocks(scale, asks=True), BLOCK).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(batches):
        whole = lambda data: np.frombuffer(data, "<i8")
        held, current = [], None
        for length, asks, ids, exact, cells, lowest, width in rows_of(batches, *NAMES[1:]):
            if length != current:
                held, current = [], length
            exact = whole(exact).reshape(-1, length)
            if not asks:
                held.append((exact, whole(ids), np.frombuffer(cells, np.uint8).reshape(-1, length), whole(lowest), whole(width)))
                continue
            for part in held:
                found = list(best_of_block(exact, whole(ids), *part, k))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)],
                                                     ["query_id", "vec_id", "score"])

    dealt = stored.union(asked.select(NAMES)).repartitionById(parts, F.col("part")).sortWithinPartitions("length", "asks")
    matches = dealt.mapInArrow(search, MATCHES)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
