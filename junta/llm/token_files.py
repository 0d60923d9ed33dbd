"""Token ids of documents in compressed files from which single documents can be read.

A file is a row of independent zstandard frames, each with a checksum. Data frames hold the ids of whole documents,
one after another; the frame after them holds the documents' ids and lengths. A skippable frame with the seek table
ends the file, in the layout of zstandard's seekable format, so that plain zstandard tools read the file as well.

    frame, frame, ..., index frame, seek table
    seek table: magic, size | compressed size, size, checksum of each frame | frames, flags, magic
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from junta.llm.word_tokens import encoder, read_definition
from junta.llm.words import chunks
from junta.session import work_dir

SKIPPABLE, SEEKABLE, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
FRAME_IDS = 1 << 17
# Stands for a missing document id.
NO_ID = -(1 << 63)
FILES = "part int, file string, documents long, tokens long"
TOKENS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class TokenFileWriter:
    """Writes documents in the order given. ``wide`` stores ids in 32 bits, else in 16."""

    def __init__(self, out, wide: bool):
        self.out, self.type = out, "<u4" if wide else "<u2"
        self.press = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)
        self.frames: list[tuple[int, int, int]] = []
        self.ids, self.lengths, self.waiting, self.held = [], [], [], 0

    def frame(self, data: bytes) -> None:
        packed = self.press.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def flush(self) -> None:
        if self.waiting:
            self.frame(np.frombuffer(b"".join(self.waiting), "<u4").astype(self.type).tobytes())
            self.waiting, self.held = [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.held += len(ids) // 4
        if self.held >= FRAME_IDS:
            self.flush()

    def close(self) -> None:
        self.flush()
        self.frame(np.array([len(self.ids), int(self.type == "<u4"), *self.ids, *self.lengths], "<i8").tobytes())
        table = np.array(self.frames, "<u4").tobytes()
        self.out.write(np.array([SKIPPABLE, len(table) + 9], "<u4").tobytes() + table)
        self.out.write(np.array([len(self.frames)], "<u4").tobytes() + bytes([WITH_CHECKSUMS]) + np.array([SEEKABLE], "<u4").tobytes())


class TokenFileReader:
    """Reads documents of one file by their place; only the frames that hold them are decompressed."""

    def __init__(self, source):
        self.source, size = source, source.size()
        tail = source.read_at(9, size - 9)
        count, magic = int.from_bytes(tail[:4], "little"), int.from_bytes(tail[5:], "little")
        if magic != SEEKABLE:
            raise ValueError("not a token file: it has no seek table")
        self.frames = np.frombuffer(source.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.at = np.concatenate(([0], np.cumsum(self.frames[:, 0])))
        index = np.frombuffer(self.frame(count - 1), "<i8")
        n, wide = int(index[0]), bool(index[1])
        self.type = "<u4" if wide else "<u2"
        self.doc_ids, self.lengths = index[2 : 2 + n], index[2 + n :]
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))
        self.frame_starts = np.concatenate(([0], np.cumsum(self.frames[:-1, 1]))) // (4 if wide else 2)
        self.open: tuple[int, np.ndarray] = (-1, np.zeros(0))

    def frame(self, k: int) -> bytes:
        data = zstandard.ZstdDecompressor().decompress(self.source.read_at(int(self.frames[k, 0]), int(self.at[k])))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.frames[k, 2]:
            raise ValueError(f"frame {k} is damaged")
        return data

    def document(self, place: int) -> np.ndarray:
        if self.lengths[place] == 0:
            return np.zeros(0, "<u4")
        k = int(np.searchsorted(self.frame_starts, self.starts[place], side="right")) - 1
        if self.open[0] != k:
            self.open = (k, np.frombuffer(self.frame(k), self.type))
        low = int(self.starts[place] - self.frame_starts[k])
        return self.open[1][low : low + int(self.lengths[place])].astype("<u4")


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system a URI names, and the path on it; a plain path is local."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}")


def uri(path: str) -> str:
    return re.sub(r"^file:/+", "file:///", path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, files: int | None = None) -> DataFrame:
    """Encode every text, add ``end_id`` after it, and write all in ascending order of ``doc_id``; returns the file list.

    ``tokenizer``: path of a definition for the tokenizers library. ``folder``: a new folder that all executors reach.
    ``files``: how many at most (default: the session's shuffle partitions). A task writes under a name of its own and
    the list, written last, names the files of the attempts that counted, so lost or repeated tasks leave no trace in
    what is read. Null texts are empty. Rows that share an id follow each other, ordered by a hash of the text; rows
    without an id come first.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer)
    shared = spark.sparkContext.broadcast(definition)
    wide = Tokenizer.from_str(definition.decode()).get_vocab_size(with_added_tokens=True) > 1 << 16 or end_id >= 1 << 16
    end = np.array([end_id], "<u4").tobytes()
    target = uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, writer, out, code = TaskContext.get().partitionId(), None, None, encoder(shared.value)
        store, path = opened(f"{target}/tokens-{part:06d}-{uuid.uuid4().hex}.zst")
        for batch in chunks(batches):
            if writer is None:
                store.create_dir(os.path.dirname(path), recursive=True)
                out = store.open_output_stream(path, compression=None)
                writer = TokenFileWriter(out, wide)
            ids, begin = code.encode(batch.column("text"))
            for doc_id, low, high in zip(batch.column("doc_id").to_pylist(), begin, begin[1:]):
                writer.add(doc_id, ids[low:high].astype("<u4").tobytes() + end)
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "file": [f"{target}/{os.path.basename(path)}"],
                "documents": [len(writer.ids)], "tokens": [int(sum(writer.lengths))],
            })

    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/list")
    return spark.read.schema(FILES).parquet(f"{folder}/list")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: its id, the ids before it, its own ids' number and checksum."""
    before = F.sum("tokens").over(Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row a file
    listed = files.withColumn("start", F.coalesce(before, F.lit(0))).select("file", "start")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = opened(row["file"])
            with store.open_input_file(path) as source:
                file = TokenFileReader(source)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(file.doc_ids, mask=file.doc_ids == NO_ID), "start": file.starts[:-1] + row["start"], "n_tokens": file.lengths,
                    "ids_crc32": np.array([zlib.crc32(file.document(i).tobytes()) for i in range(len(file.doc_ids))], np.int64),
                })

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(n).mapInArrow(read, TOKENS)


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write the documents' token files into a new shared folder and read them back, a row per document."""
    return read_token_files(write_token_files(docs, work_dir(spark, "tokens"), tokenizer, end_id))
