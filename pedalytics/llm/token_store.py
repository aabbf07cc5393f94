"""Write token ids as seekable Zstandard files, and read single documents back.

A file holds the ids of its documents, one after another, as little-endian
unsigned 32-bit integers. They are cut into frames of a fixed number of ids,
and each frame is compressed on its own. Then follow two skippable frames:

* the document index, an Arrow stream with the columns ``doc_id``, ``start``
  (ids before the document in this file) and ``n_tokens``;
* the seek table of the public Zstandard seekable format: for each frame its
  compressed size, its size and the low half of the XXH64 of its content,
  then the number of frames, a descriptor byte and a magic number.

Any Zstandard tool can decompress such a file as a whole. A reader that
wants one document takes the seek table from the end, then the index, and
decompresses only the frames that hold the document.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pedalytics.llm.encoding import END_ID, encoder, tokenizer_path
from pedalytics.operators.lineage import checkpointed

INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
#: Descriptor bit that says the seek table has checksums.
HAS_CHECKSUMS = 0x80
#: Ids in a frame.
FRAME_IDS = 1 << 16
TEXTS_AT_ONCE = 1000


class TokenFileWriter:
    """Writes one file; ``add`` takes documents in the order they shall have."""

    def __init__(self, out, frame_ids: int = FRAME_IDS):
        self.out, self.frame_bytes = out, 4 * frame_ids
        self.compressor = zstandard.ZstdCompressor(level=1)
        self.held, self.frames, self.ids = bytearray(), [], 0
        self.index: list[tuple[int | None, int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.index.append((doc_id, self.ids, len(ids) // 4))
        self.ids += len(ids) // 4
        self.held += ids
        while len(self.held) >= self.frame_bytes:
            self._frame(bytes(self.held[: self.frame_bytes]))
            del self.held[: self.frame_bytes]

    def _frame(self, content: bytes) -> None:
        packed = self.compressor.compress(content)
        self.out.write(packed)
        self.frames.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.held:
            self._frame(bytes(self.held))
        columns = list(zip(*self.index)) or [[], [], []]
        table = pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("doc_id", "start", "n_tokens"), columns)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(table)
        index = sink.getvalue().to_pybytes()
        self.out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        self.frames.append((8 + len(index), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table_bytes = b"".join(struct.pack("<III", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table_bytes) + len(footer)) + table_bytes + footer)


class TokenFileReader:
    """Reads documents from a file opened for random access."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, 2) or source.tell()
        n, _, magic = struct.unpack("<IBI", self._bytes(size - 9, 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a seekable Zstandard file")
        entries = np.frombuffer(self._bytes(size - 9 - 12 * n, 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.places = np.concatenate([[0], np.cumsum(entries[:, 0])])
        self.contents = np.concatenate([[0], np.cumsum(entries[:, 1])])
        self.checksums = entries[:, 2]
        index = self._bytes(int(self.places[n - 1]) + 8, int(entries[n - 1, 0]) - 8)
        self.index = pa.ipc.open_stream(index).read_all()
        self.kept: tuple[int, bytes] = (-1, b"")

    def _bytes(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def _frame(self, k: int) -> bytes:
        if self.kept[0] != k:
            packed = self._bytes(int(self.places[k]), int(self.places[k + 1] - self.places[k]))
            content = zstandard.ZstdDecompressor().decompress(packed)
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.checksums[k]:
                raise ValueError(f"frame {k} is damaged")
            self.kept = (k, content)
        return self.kept[1]

    def ids(self, start: int, n_tokens: int) -> bytes:
        """Ids ``start`` to ``start + n_tokens - 1`` of the file; only their frames are decompressed."""
        a, b, parts = 4 * start, 4 * (start + n_tokens), []
        k = int(np.searchsorted(self.contents, a, "right")) - 1
        while a < b:
            base = int(self.contents[k])
            parts.append(self._frame(k)[a - base : b - base])
            a, k = base + len(self._frame(k)), k + 1
        return b"".join(parts)

    def documents(self, doc_ids: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """``(doc_id, start, ids)`` of all documents, or of the wanted ones."""
        for batch in self.index.to_batches(max_chunksize=10_000):
            for doc, start, n in zip(*(c.to_pylist() for c in batch.columns)):
                if doc_ids is None or doc in doc_ids:
                    yield doc, start, self.ids(start, n)


def _place(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all texts and write them to ``folder`` in ascending ``doc_id`` order, one file per task.

    ``folder`` is a path or URI that every executor can write to. Each text
    ends with the end token; a null text is written like an empty one. Rows
    without a ``doc_id`` come first, and repeated rows are written once
    each. Returns the list of files: ``part, path, n_docs, n_tokens``. A
    task that runs again writes a new file, and the list names the file of
    the run that counted.
    """
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _place(folder)
        filesystem.create_dir(base, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        end = END_ID.to_bytes(4, "little")
        with filesystem.open_output_stream(f"{base}/{name}", compression=None) as out:
            writer = TokenFileWriter(out)
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    some = batch.slice(at, TEXTS_AT_ONCE)
                    for doc, ids in zip(some.column(0).to_pylist(), encoder(path).encode(some.column(1).to_pylist())):
                        writer.add(doc, ids + end)
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"], "n_docs": [len(writer.index)], "n_tokens": [writer.ids]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(run, "part long, path string, n_docs long, n_tokens long")
    return checkpointed(files, "token_files").where("n_docs > 0")


def read_token_files(files: DataFrame, digest: bool = False) -> DataFrame:
    """All documents of the listed files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, over all files, and
    ``ids`` holds little-endian unsigned 32-bit integers; with ``digest``,
    their unsigned CRC-32 comes instead, as ``ids_crc32``. One task reads
    one file at a time, frame by frame.
    """
    last, kind = ("ids_crc32", pa.int64()) if digest else ("ids", pa.binary())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("part", "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist()):
                filesystem, place = _place(path)
                with filesystem.open_input_file(place) as source:
                    rows, held = [], 0
                    for doc, start, ids in TokenFileReader(source).documents():
                        rows.append((doc, base + start, len(ids) // 4, zlib.crc32(ids) if digest else ids))
                        held += len(ids)
                        if held > 1 << 24:
                            yield as_batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), kind)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "start", "n_tokens", last])

    tasks = max(files.count(), 1)
    return listed.repartition(tasks).mapInArrow(run, f"doc_id long, start long, n_tokens long, {last} {'long' if digest else 'binary'}")


def find_documents(files: DataFrame, doc_ids: list[int]) -> dict[int, np.ndarray]:
    """Token ids of a few documents, decompressing only their frames. For lookups by hand, not for joins."""
    wanted, found = set(doc_ids), {}
    for row in files.toLocalIterator():
        filesystem, place = _place(row["path"])
        with filesystem.open_input_file(place) as source:
            found |= {doc: np.frombuffer(ids, "<u4") for doc, _, ids in TokenFileReader(source).documents(wanted)}
    return found
