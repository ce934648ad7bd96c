"""Token ids of documents in compressed files that can be read one document at a time.

A file holds one independent Zstandard frame for each document and ends with a
seek table in the public "seekable format": the packed and plain size of every
frame and a checksum of its content. Any Zstandard tool can unpack such a file.
A Parquet table beside the files, the index, says in which frame a document lies.
"""

from __future__ import annotations

import contextlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwatch.llm.shared_files import locate
from barwatch.llm.text_batches import SLICE_BYTES, slices, text_column
from barwatch.llm.word_tokens import load_word_tokenizer

# From the description of the seekable format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Writes frames to an open file, and the seek table at the end."""

    def __init__(self, file, level: int = 3):
        self.file = file
        self.pack = zstandard.ZstdCompressor(level=level).compress
        self.entries = bytearray()
        self.frames = 0

    def add(self, content: bytes) -> int:
        """Write ``content`` as a frame and return the frame's number."""
        packed = self.pack(content)
        self.file.write(packed)
        self.entries += struct.pack("<III", len(packed), len(content), checksum(content))
        self.frames += 1
        return self.frames - 1

    def close(self) -> None:
        size = len(self.entries) + FOOTER.size
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, size) + self.entries)
        self.file.write(FOOTER.pack(self.frames, HAS_CHECKSUMS, SEEKABLE_MAGIC))


class FrameReader:
    """Reads single frames of an open file."""

    def __init__(self, file):
        self.file = file
        end = file.seek(0, 2)
        file.seek(end - FOOTER.size)
        frames, flags, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("the file does not end with a seek table with checksums")
        file.seek(end - FOOTER.size - frames * ENTRY.itemsize)
        self.table = np.frombuffer(file.read(frames * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])
        self.unpack = zstandard.ZstdDecompressor().decompress

    def read(self, frames: np.ndarray) -> list[bytes]:
        """The content of some frames; those in a row are fetched at once."""
        found = []
        for run in np.split(frames, np.flatnonzero(np.diff(frames) != 1) + 1):
            start, end = self.starts[run[0]], self.starts[run[-1] + 1]
            self.file.seek(start)
            packed = memoryview(self.file.read(end - start))
            for n in run:
                content = self.unpack(packed[self.starts[n] - start : self.starts[n + 1] - start])
                if checksum(content) != self.table["checksum"][n]:
                    raise ValueError(f"frame {n} is damaged")
                found.append(content)
        return found


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, id_column: str = "doc_id", text_column_name: str = "text") -> None:
    """Write the ids of every document, in ascending order of ``id_column``, into a new folder.

    Each document's ids are followed by ``end_id``; a null or empty text has
    only that. Ids are little-endian unsigned 32-bit numbers. Rows with equal
    ids in ``id_column`` keep a frame each, in no stated order; null ids come
    first. An empty table gives an empty index. Other columns are not looked
    at. ``tokenizer`` is the local path, on every machine, of a tokenizer that
    drops white space; ``folder`` must be shared by all machines.

    A task that runs again writes a file of its own, and the index names only
    files of tasks that ended well.
    """
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column_name).alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load_word_tokenizer(tokenizer)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.zst"
        system, path = locate(f"{folder}/{name}")
        with contextlib.ExitStack() as opened:
            writer, before = None, 0
            for batch in slices(batches, "_text"):
                if writer is None:
                    system.create_dir(path.rpartition("/")[0])
                    writer = FrameWriter(opened.enter_context(system.open_output_stream(path, compression=None)))
                ids, starts = own.encode(text_column(batch, "_text"))
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                starts = starts + np.arange(len(starts))
                frames = [writer.add(ids[a:b].tobytes()) for a, b in zip(starts.tolist(), starts[1:].tolist())]
                rows = len(frames)
                columns = [
                    batch.column("_id"),
                    pa.array([part] * rows, pa.int32()),
                    pa.array([name] * rows),
                    pa.array(frames, pa.int32()),
                    pa.array(before + starts[:-1]),
                    pa.array(np.diff(starts)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["_id", "part", "file", "frame", "start", "n_tokens"])
                before += int(starts[-1])
            if writer:
                writer.close()

    ordered = texts.repartitionByRange("_id").sortWithinPartitions("_id")
    index = ordered.mapInArrow(write, f"_id {kind}, part int, file string, frame int, start bigint, n_tokens bigint")
    index.withColumnRenamed("_id", id_column).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """The documents of a folder written by ``write_token_files``, or only those in ``wanted``.

    Gives the id column, ``start`` (the number of ids of all documents before
    it) and ``ids``, the document's ids as bytes. ``wanted`` has the id column;
    nothing but the frames of its documents is unpacked. A frame that doesn't
    fit its checksum raises an error.
    """
    index = spark.read.parquet(f"{folder}/index")
    id_column = index.columns[0]
    # One row per file.
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("_total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = totals.select("part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_first"))
    if wanted is not None:
        index = index.join(wanted.select(id_column), id_column, "left_semi")
    places = index.join(first, "part").select(
        F.col(id_column).alias("_id"), (F.col("start") + F.col("_first")).alias("start"), "file", "frame", "n_tokens"
    )
    kind = places.schema["_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = reader = None
        for batch in batches:
            files, frames = batch.column("file").to_pylist(), batch.column("frame").to_numpy()
            filled = np.cumsum(batch.column("n_tokens").to_numpy()) * 4 // SLICE_BYTES
            start = 0
            while start < batch.num_rows:
                stop = start + 1
                while stop < batch.num_rows and files[stop] == files[start] and filled[stop] == filled[start]:
                    stop += 1
                if files[start] != name:
                    name = files[start]
                    system, path = locate(f"{folder}/{name}")
                    reader = FrameReader(system.open_input_file(path))
                some = batch.slice(start, stop - start)
                ids = pa.array(reader.read(frames[start:stop]), pa.binary())
                yield pa.RecordBatch.from_arrays([some.column("_id"), some.column("start"), ids], ["_id", "start", "ids"])
                start = stop

    found = places.sortWithinPartitions("file", "frame").mapInArrow(read, f"_id {kind}, start bigint, ids binary")
    return found.withColumnRenamed("_id", id_column)
