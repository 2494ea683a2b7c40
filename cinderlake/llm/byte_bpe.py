"""Byte-level BPE over a corpus, merging each distinct word once.

Documents are cut into chunks, and a chunk keeps its texts as numbers into its own list of distinct
words. Only those lists are shuffled, dealt by a hash of the word: the task that holds a word's hash
merges it once, whichever chunks ask for it, and sends its ids back to them. A chunk then puts its
documents together again by position. Lists travel compressed, so a common word costs a few bytes
per chunk and no word is a hot key.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderlake.llm.encoding import pack_ids, rows_of, split_words

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
PARCEL = "chunk long, part int, data binary"
#: A task forgets the words that it has merged once it knows this many.
MOST_KNOWN_WORDS = 2**19
MOVED = "the documents lay in other partitions when read again; store them as a table first"
LEAST_SPLITS = "spark.sql.files.minPartitionNum"


@cache
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def load_encoding(path: str):
    from tiktoken import Encoding

    return Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})


class WordNumbers(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


def parcel(**columns: pa.Array) -> bytes:
    """Columns of one length as compressed Arrow data."""
    table = pa.record_batch(list(columns.values()), list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_batch(table)
    return zstandard.compress(sink.getvalue().to_pybytes(), 3)


def unpack(data: bytes) -> pa.Table:
    with pa.ipc.open_stream(zstandard.decompress(data)) as stream:
        return stream.read_all()


def chunked(batches, parts: int, chunk_chars: int) -> Iterator[tuple]:
    """(chunk, doc_ids, word numbers of each document, words by part); numbers count through the parts in order.

    ``chunk`` is a hash of the chunk's place, documents and words, so it differs if the rows have moved.
    """
    rows, more, place_in_task = rows_of(batches, "doc_id", "text", "task"), True, 0
    while more:
        more, size, doc_ids, texts, numbers = False, 0, [], [], WordNumbers()
        for doc_id, text, task in rows:
            first, *rest = split_words(text or "")
            doc_ids.append(doc_id)
            texts.append(np.fromiter((numbers[first,], *map(numbers.__getitem__, rest)), "<u4"))
            size += len(text or "")
            if size >= chunk_chars:
                more = True
                break
        if doc_ids:
            words = [" " + word if isinstance(word, str) else word[0] for word in numbers]
            part_of = np.array([xxhash.xxh32_intdigest(word) % parts for word in words])
            order = np.argsort(part_of, kind="stable")
            place = np.empty(len(order), "<u4")
            place[order] = np.arange(len(order))
            ends = np.searchsorted(part_of[order], np.arange(parts + 1))
            by_part = [[words[i] for i in order[a:b]] for a, b in zip(ends, ends[1:], strict=False)]
            content = xxhash.xxh64(repr((task, place_in_task, doc_ids)))
            content.update("\0".join(words))
            yield content.intdigest() - 2**63, doc_ids, [place[text] for text in texts], by_part
            place_in_task += 1


def parcels(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.binary()), strict=True)], ["chunk", "part", "data"])


def encode_texts(docs: DataFrame, ranks: str, chunk_chars: int = 12_000_000) -> DataFrame:
    """doc_id and packed ids of every whole text, as tiktoken's ``encode_ordinary`` gives them.

    ``docs`` needs doc_id and text, and must return the same rows in the same partitions when read
    twice, as a stored table does; other columns are ignored. Null texts are empty and get no ids;
    repeated rows are encoded each. Spark cuts stored tables by the number of cores it has at the
    moment, so that number is fixed for the session here: executors may come and go between the reads.
    """
    session = docs.sparkSession
    parts = int(session.conf.get("spark.sql.shuffle.partitions"))
    if not session.conf.get(LEAST_SPLITS, None):
        session.conf.set(LEAST_SPLITS, session.sparkContext.defaultParallelism)

    def ask(batches):
        for chunk, _, _, by_part in chunked(batches, parts, chunk_chars):
            yield parcels([(chunk, part, parcel(word=pa.array(words, pa.large_string())))
                           for part, words in enumerate(by_part) if words])

    def merge(batches):
        encoding, current, known = load_encoding(ranks), None, {}
        for chunk, part, data in rows_of(batches, "chunk", "part", "data"):
            if part != current:
                current, known = part, {}
            if len(known) > MOST_KNOWN_WORDS:
                known = {}
            words = unpack(data)["word"].to_pylist()
            for word in words:
                if word not in known:
                    known[word] = pack_ids(encoding.encode_ordinary(word))
            yield parcels([(chunk, part, parcel(ids=pa.array(map(known.__getitem__, words), pa.large_binary())))])

    def keep(batches):
        for chunk, doc_ids, texts, _ in chunked(batches, parts, chunk_chars):
            texts = pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, texts)]), np.concatenate(texts))
            yield parcels([(chunk, parts, parcel(doc_id=pa.array(doc_ids, pa.int64()), words=texts))])

    def assemble(batches):
        current, ids = None, []
        for chunk, part, data in rows_of(batches, "chunk", "part", "data"):
            if ids and chunk != current:
                raise RuntimeError(MOVED)
            current = chunk
            if part < parts:
                ids += unpack(data)["ids"].to_pylist()
                continue
            documents = unpack(data)
            if pc.max(pc.list_flatten(documents["words"])).as_py() != len(ids) - 1:
                raise RuntimeError(MOVED)
            for rows in documents.to_batches(max_chunksize=1024):
                texts = [b"".join(map(ids.__getitem__, words)) for words in rows["words"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(texts, pa.binary())], ["doc_id", "ids"])
            ids = []
        if ids:
            raise RuntimeError(MOVED)

    texts = docs.select("doc_id", "text", F.spark_partition_id().cast("long").alias("task"))
    merged = texts.mapInArrow(ask, PARCEL).repartitionById(parts, "part").sortWithinPartitions("part").mapInArrow(merge, PARCEL)
    return (merged.union(texts.mapInArrow(keep, PARCEL)).repartition(parts, "chunk")
            .sortWithinPartitions("chunk", "part").mapInArrow(assemble, "doc_id long, ids binary"))


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows of ``encoded`` with the bytes that their packed ids stand for, looked up in the token table."""
    def decode(batches):
        table = {rank: token for token, rank in load_ranks(ranks).items()}
        for batch in batches:
            texts = [b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
