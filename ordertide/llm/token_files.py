"""Token ids in seekable files: one zstandard frame per document and a trailing seek table.

A file is a run of independent frames, one per document, each the document's
ids as little-endian unsigned 32-bit integers.  Two skippable frames follow,
which any zstandard decoder passes over: the document ids (64-bit), and the seek
table of the public "seekable format": per frame its compressed size, content
size and checksum, then the number of frames and a magic number.  A reader
finds the tables from the file's end and decompresses only what it is asked for.
"""

from __future__ import annotations

import math
import posixpath
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.tokens import encoder
from ordertide.llm.words import bounded_slices

# Frame marks and layout of the public seekable format; the mark before the document ids is one free for own use.
SKIPPABLE_IDS, SKIPPABLE_SEEK, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
HAS_CHECKSUMS = 0x80
FILE_TEXT_BYTES = 64 << 20
# Stored in place of a null document id.
NO_ID = -(2**63)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI (or an absolute local path)."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_frames(out, documents: Iterable[tuple[int, bytes]], level: int = 3) -> tuple[int, int]:
    """Write ``(document id, ids)`` in the order given; returns the counts of documents and ids."""
    packer = zstandard.ZstdCompressor(level=level, write_checksum=True)
    doc_ids, entries, tokens = [], [], 0
    for doc_id, data in documents:
        frame = packer.compress(data)
        out.write(frame)
        doc_ids.append(doc_id)
        entries.append((len(frame), len(data), _checksum(data)))
        tokens += len(data) // 4
    listed = np.array(doc_ids, dtype="<i8").tobytes()
    table = np.array(entries, dtype=SEEK_ENTRY).tobytes() + FOOTER.pack(len(entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
    out.write(struct.pack("<II", SKIPPABLE_IDS, len(listed)) + listed)
    out.write(struct.pack("<II", SKIPPABLE_SEEK, len(table)) + table)
    return len(entries), tokens


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, 2)
        source.seek(end - FOOTER.size)
        count, _, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a seekable token file")
        table = end - FOOTER.size - count * SEEK_ENTRY.itemsize
        source.seek(table - 8 - 8 * count)
        self.doc_ids = np.frombuffer(source.read(8 * count), dtype="<i8")
        source.seek(table)
        self.entries = np.frombuffer(source.read(count * SEEK_ENTRY.itemsize), dtype=SEEK_ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])

    def __len__(self) -> int:
        return len(self.entries)

    def read(self, number: int) -> bytes:
        """The ids of the file's document ``number``; only its frame is read and decompressed."""
        entry = self.entries[number]
        self.source.seek(int(self.starts[number]))
        data = zstandard.ZstdDecompressor().decompress(self.source.read(int(entry["packed"])), max_output_size=int(entry["size"]))
        if len(data) != entry["size"] or _checksum(data) != entry["checksum"]:
            raise ValueError(f"checksum of document {self.doc_ids[number]} does not match")
        return data

    def find(self, doc_id: int) -> Iterator[bytes]:
        """The ids of every document stored under ``doc_id`` (files are sorted by it)."""
        for number in range(*np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])):
            yield self.read(number)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, words_apart: bool = False,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write every document's ids to files under ``folder``, in ascending id order, and list the files.

    The result has ``file``, ``documents``, ``tokens`` and ``start`` (ids in all
    files before it).  ``folder`` must be reachable from every
    executor.  A task writes under a name of its own and reports it when done, so
    a repeated task leaves at most a file that no list names.  A null text has
    only the end id.  Rows with a null id come first and are read back with a null
    id; repeated ids keep all their rows.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    files = max(1, math.ceil(size / FILE_TEXT_BYTES), spark.sparkContext.defaultParallelism)
    keyed = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    order = ("doc_id", F.xxhash64("text"))
    ordered = keyed.repartitionByRange(files, *order).sortWithinPartitions(*order)

    def documents(batches):
        encode = encoder(tokenizer_path, end_id, words_apart).encode_array
        for batch in batches:
            ids, texts = batch.columns
            for part in bounded_slices(texts):
                tokens, lengths = encode(texts[part])
                for number, end, length in zip(ids[part].to_pylist(), np.cumsum(lengths).tolist(), lengths.tolist()):
                    yield number, tokens[end - length:end].tobytes()

    def write(batches):
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        number = TaskContext.get().partitionId()
        name = f"tokens-{number:06d}-{uuid.uuid4().hex[:12]}.zst"
        with store.open_output_stream(posixpath.join(base, name), compression=None) as out:
            count, tokens = write_frames(out, documents(batches))
        yield pa.RecordBatch.from_pydict({"number": [number], "file": [name], "documents": [count], "tokens": [tokens]},
                                         schema=pa.schema({"number": pa.int32(), "file": pa.string(),
                                                           "documents": pa.int64(), "tokens": pa.int64()}))

    listed = ordered.mapInArrow(write, "number int, file string, documents long, tokens long")
    manifest = f"{folder}/manifest"
    listed.write.parquet(manifest)
    listed = spark.read.schema(listed.schema).parquet(manifest)
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return listed.select("file", "documents", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` (ids before it in all files) and ``ids``."""

    def read(batches):
        store, base = _open(folder)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                with store.open_input_file(posixpath.join(base, name)) as source:
                    content = TokenFile(source)
                    starts = start + np.cumsum(content.entries["size"], dtype=np.int64) // 4 - content.entries["size"] // 4
                    for at in range(0, len(content), 500):
                        ids = [content.read(i) for i in range(at, min(at + 500, len(content)))]
                        yield pd.DataFrame({"doc_id": content.doc_ids[at:at + 500], "start": starts[at:at + 500], "ids": ids})

    spread = files.select("file", "start").repartition(max(1, files.count()))
    rows = spread.mapInPandas(read, "doc_id long, start long, ids binary")
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
