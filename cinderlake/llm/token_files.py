"""Write token ids to seekable compressed files, and read single documents back.

A file holds one zstandard frame for each document, in document order, each with its own
checksum. Two skippable frames close it: the document ids, and the seek table of the public
zstandard seekable format (compressed size, size and checksum of every frame). Any zstandard
tool can unpack the whole file, and a reader can fetch one document by reading the file's end
and that document's frame alone.

Tasks write files under names of their own attempt; the manifest table lists the files of the
attempts that succeeded, so a lost executor or a repeated task leaves no doubled document.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.llm.encoding import ID_BYTES, pack_ids, rows_of, text_encoder

MANIFEST = "part long, path string, documents long, tokens long"
DOCUMENT_IDS_MAGIC, SEEK_TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY, FOOTER, SKIPPABLE = struct.Struct("<III"), struct.Struct("<IBI"), struct.Struct("<II")


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Append documents to an open binary file; ``close`` adds the document ids and the seek table."""

    def __init__(self, sink):
        self.sink, self.entries, self.doc_ids = sink, [], []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.sink.write(frame)
        self.entries.append((len(frame), len(ids), checksum(ids)))
        self.doc_ids.append(doc_id)

    def close(self) -> None:
        column = pa.record_batch([pa.array(self.doc_ids, pa.int64())], ["doc_id"])
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, column.schema) as writer:
            writer.write_batch(column)
        body = self.compressor.compress(stream.getvalue().to_pybytes())
        self.sink.write(SKIPPABLE.pack(DOCUMENT_IDS_MAGIC, len(body)) + body)
        self.entries.append((SKIPPABLE.size + len(body), 0, checksum(b"")))
        table = b"".join(ENTRY.pack(*entry) for entry in self.entries)
        footer = FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.sink.write(SKIPPABLE.pack(SEEK_TABLE_MAGIC, len(table) + len(footer)) + table + footer)


class TokenFileReader:
    """Read chosen documents of a token file; only their frames are fetched and unpacked."""

    def __init__(self, source, size: int):
        self.source, self.decompressor = source, zstandard.ZstdDecompressor()
        frames, _, magic = FOOTER.unpack(self.fetch(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a seekable token file")
        table = self.fetch(size - FOOTER.size - frames * ENTRY.size, frames * ENTRY.size)
        self.entries, offset = [], 0
        for packed_size, length, check in ENTRY.iter_unpack(table):
            self.entries.append((offset, packed_size, length, check))
            offset += packed_size
        start, packed_size, _, _ = self.entries.pop()
        body = self.fetch(start + SKIPPABLE.size, packed_size - SKIPPABLE.size)
        with pa.ipc.open_stream(self.decompressor.decompress(body)) as stream:
            self.doc_ids = stream.read_all()["doc_id"].to_pylist()

    def fetch(self, offset: int, size: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(size)

    def document(self, number: int) -> bytes:
        """Packed ids of the file's document at this place, checked against its checksum."""
        offset, packed_size, length, check = self.entries[number]
        ids = self.decompressor.decompress(self.fetch(offset, packed_size), max_output_size=length)
        if len(ids) != length or checksum(ids) != check:
            raise ValueError(f"damaged frame {number}")
        return ids

    def documents(self) -> Iterator[tuple[int | None, bytes]]:
        for number, doc_id in enumerate(self.doc_ids):
            yield doc_id, self.document(number)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each, and write them in ascending doc_id order.

    ``docs`` needs doc_id and text; other columns are ignored. A null text is an empty one, a
    null doc_id sorts first, and repeated rows are written each. ``folder`` is a path or URI that
    all executors share. Returns the manifest, one row per file, which is also stored as Parquet
    in a new folder under ``folder``.
    """
    run = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}"

    def write(batches):
        encoder, end, context = text_encoder(tokenizer), pack_ids([end_id]), TaskContext.get()
        rows = rows_of(batches, "doc_id", "text")
        first = next(rows, None)
        if first is None:
            return
        store, root = pyarrow.fs.FileSystem.from_uri(run)
        store.create_dir(root)
        name = f"part-{context.partitionId():06d}-{context.taskAttemptId()}.zst"
        tokens = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as sink:
            writer = TokenFileWriter(sink)
            while first is not None:
                ids = encoder.encode(first[1]) + end
                writer.add(first[0], ids)
                tokens += len(ids) // ID_BYTES
                first = next(rows, None)
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [context.partitionId()], "path": [f"{run}/{name}"],
                                          "documents": [len(writer.doc_ids)], "tokens": [tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{run}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{run}/manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start (tokens of all documents before it) and packed ids."""
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.withColumn("start", F.coalesce(before, F.lit(0)))

    def read(batches):
        for path, start in rows_of(batches, "path", "start"):
            store, name = pyarrow.fs.FileSystem.from_uri(path)
            rows = []
            with store.open_input_file(name) as source:
                for doc_id, ids in TokenFileReader(source, source.size()).documents():
                    rows.append((doc_id, start, ids))
                    start += len(ids) // ID_BYTES
                    if len(rows) == 2048:
                        yield document_batch(rows)
                        rows = []
            if rows:
                yield document_batch(rows)

    return files.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def document_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["doc_id", "start", "ids"])
