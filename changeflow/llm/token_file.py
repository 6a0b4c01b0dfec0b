"""Token files of directly addressable codes.

A file holds the ids of consecutive documents. Each id is cut into chunks of eight bits, lowest
first; level 0 holds the first chunk of every id, level 1 the second chunk of those ids that need
one, and so on. A bitmap per level tells which ids go on, and a rank directory counts its set bits
up to each 64-byte block, so any single id is found by one look-up per level, with no decoding of
what stands around it.

Layout, little-endian: magic; counts of documents, ids and levels (3 x uint64); document ids
(int64), first positions and the end (uint64); then per level its length (uint64), chunks (uint8),
bitmap (uint8) and rank directory (uint64).
"""

from __future__ import annotations

import zlib
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.frames import map_batches, saved, table, work_path
from changeflow.llm.tokens import encoder, tokenizer_path
from changeflow.session import storage, write_bytes

MAGIC = b"DACIDS01"
BLOCK = 64
#: Stands for a null document id in a file.
NO_ID = -(2**63)


def pack(doc_ids: list[int], starts: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of a file. ``starts`` has one entry more than there are documents."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), BLOCK), dtype=np.uint64) if len(bits) else []
        ranks = np.concatenate([[0], np.cumsum(ones)]).astype("<u8")
        levels += [np.uint64(len(rest)).tobytes(), (rest & 255).astype(np.uint8).tobytes(), bits.tobytes(), ranks.tobytes()]
        rest = rest[more] >> 8
    head = np.array([len(doc_ids), len(ids), len(levels) // 4], "<u8")
    return b"".join([MAGIC, head.tobytes(), np.array(doc_ids, "<i8").tobytes(), starts.astype("<u8").tobytes(), *levels])


class TokenFile:
    """Reads a file's bytes: single ids at any place, or all of them."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.data, self.at = data, 8
        documents, self.n_tokens, levels = map(int, self._take("<u8", 3))
        self.doc_ids, self.starts = self._take("<i8", documents), self._take("<u8", documents + 1)
        self.levels = []
        for _ in range(levels):
            n = int(self._take("<u8", 1)[0])
            chunks, bits = self._take("u1", n), self._take("u1", -(-n // 8))
            self.levels.append((chunks, bits, self._take("<u8", -(-len(bits) // BLOCK) + 1)))

    def _take(self, kind: str, n: int) -> np.ndarray:
        out = np.frombuffer(self.data, kind, n, self.at)
        self.at += out.nbytes
        return out

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``, by one look-up per level."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            byte, bit = divmod(i, 8)
            if not bits[byte] >> bit & 1:
                break
            block = byte // BLOCK
            before = np.bitwise_count(bits[block * BLOCK : byte]).sum() + (int(bits[byte]) & (1 << bit) - 1).bit_count()
            i = int(ranks[block]) + int(before)
        return value

    def ids(self) -> np.ndarray:
        """All ids, level by level from the last to the first."""
        above = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            value = chunks.astype(np.uint32)
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)
            value[more] |= above << 8
            above = value
        return above


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, file_tokens: int = 4_000_000) -> DataFrame:
    """Encode whole texts and write them below ``folder`` in ascending ``doc_id`` order.

    Returns the manifest: ``path, first_doc, part, n_docs, n_tokens`` per file. A file is closed at
    the first document that brings it to ``file_tokens`` ids. Only files that the manifest lists
    count: a task that runs twice writes under new names. A null text counts as empty, null ids come
    first, repeated ids stay as they are, other columns are left out.
    """
    schema = "path string, first_doc long, part int, n_docs long, n_tokens long"
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.length("text")))
    out = pa.schema([("path", pa.string()), ("first_doc", pa.int64()), ("part", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])

    def write(batches):
        part, ids, coded, size = 0, [], [], 0

        def close():
            starts = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])])
            path = f"{folder}/{uuid4().hex}.ids"
            write_bytes(path, pack(ids, starts, np.frombuffer(b"".join(coded), "<u4")))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((path, ids[0], part, len(ids), int(starts[-1])), out)], schema=out)

        for batch in batches:
            texts = batch.column(1)
            for i in range(0, len(batch), 256):
                some = encoder(tokenizer, end_id).encode(texts[i : i + 256].to_pylist())
                for doc_id, code in zip(batch.column(0)[i : i + 256].to_pylist(), some):
                    ids.append(NO_ID if doc_id is None else doc_id)
                    coded.append(code)
                    size += len(code) // 4
                    if size >= file_tokens:
                        yield close()
                        part, ids, coded, size = part + 1, [], [], 0
        if ids:
            yield close()

    return saved(ordered.mapInArrow(write, schema), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Documents as the files hold them: ``doc_id, start, n_tokens, ids_crc32``; ``start`` counts the
    ids of all documents before it. One small row per file passes through the window."""
    before = Window.orderBy("first_doc", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    files = placed.select("path", "base").repartition(max(1, manifest.count()))

    def make():
        def read(batch):
            out = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
            for path, base in zip(*(c.to_pylist() for c in batch.columns)):
                filesystem, name = storage(path)
                with filesystem.open_input_stream(name) as f:
                    held = TokenFile(f.read())
                ids, starts = held.ids().astype("<u4"), held.starts.astype(np.int64)
                out["doc_id"] += [None if d == NO_ID else d for d in held.doc_ids.tolist()]
                out["start"] += (starts[:-1] + base).tolist()
                out["n_tokens"] += np.diff(starts).tolist()
                out["ids_crc32"] += [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])]
            return out
        return read

    return map_batches(files, "doc_id long, start long, n_tokens long, ids_crc32 long", make)


def token_file_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files and list them as read back."""
    manifest = write_token_files(table(spark, root, "documents"), work_path(spark, "token-files"), tokenizer_path(tokenizer_dir))
    return read_token_files(manifest)
