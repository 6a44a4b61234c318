"""Token-id shards as wavelet matrices: compressed, yet open to random access.

A shard holds the ids of a run of documents as one bit-plane per id bit, each
plane ordered by the bits above it, with a running count of ones every 512
bits. One file thus gives an id by position, counts an id in any prefix, and
finds its occurrences, without being unpacked.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from foldwise import session
from foldwise.llm.support import SLICE_BYTES, key_and_text, prepare, slices
from foldwise.llm.vocab import encoder, tokenizer_path
from foldwise.sources.tables import read_table

MAGIC = b"WVLT"
BLOCK = 512  # bits between two stored counts
# Ids that a shard takes at about; one document is never split.
SHARD_TOKENS = 1 << 20


class WaveletMatrix:
    """Succinct id sequence with access, rank and select."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length, self.planes = length, planes  # highest bit first, packed
        self.counts = [self._running(p) for p in planes]
        self.zeros = [length - int(self._rank(p, c, length)) for p, c in
                      zip(planes, self.counts, strict=True)]

    @staticmethod
    def _running(plane: np.ndarray) -> np.ndarray:
        words = np.bitwise_count(np.pad(plane, (0, -len(plane) % (BLOCK // 8))))
        return np.concatenate([[0], np.cumsum(words.reshape(-1, BLOCK // 8).sum(axis=1))])

    @staticmethod
    def _rank(plane: np.ndarray, counts: np.ndarray, end: int) -> int:
        """Ones among the first `end` bits."""
        block = end // BLOCK
        rest = np.unpackbits(plane[block * BLOCK // 8:(end + 7) // 8])[:end - block * BLOCK]
        return int(counts[block]) + int(rest.sum())

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        planes = []
        for b in range(bits - 1, -1, -1):
            ones = (ids >> b & 1).astype(bool)
            planes.append(np.packbits(ones))
            ids = np.concatenate([ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))])
        return cls(len(ids), planes)

    def decode(self) -> np.ndarray:
        """All ids in their order: each plane puts its two halves back in place."""
        ids = np.zeros(self.length, np.uint32 if len(self.planes) > 16 else np.uint16)
        for b, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1], strict=True)):
            ones = np.unpackbits(plane, count=self.length).astype(bool)
            before = np.empty_like(ids)
            before[np.flatnonzero(~ones)] = ids[:zeros]
            before[np.flatnonzero(ones)] = ids[zeros:] | ids.dtype.type(1 << b)
            ids = before
        return ids

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for plane, counts, zeros in zip(self.planes, self.counts, self.zeros, strict=True):
            one = plane[at // 8] >> (7 - at % 8) & 1
            ones = self._rank(plane, counts, at)
            at = zeros + ones if one else at - ones
            value = value << 1 | int(one)
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for b, plane, counts, zeros in zip(range(len(self.planes) - 1, -1, -1), self.planes,
                                           self.counts, self.zeros, strict=True):
            low, high = self._rank(plane, counts, start), self._rank(plane, counts, end)
            start, end = (zeros + low, zeros + high) if token >> b & 1 else (start - low, end - high)
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often an id occurs among the first `end` ids, by default among all."""
        if token >> len(self.planes):
            return 0
        start, stop = self._range(token, self.length if end is None else end)
        return stop - start

    def select(self, token: int, k: int) -> int:
        """Position of the k-th occurrence (from 0) of an id."""
        if k >= self.rank(token):
            raise IndexError(f"id {token} occurs {self.rank(token)} times")
        at = self._range(token, self.length)[0] + k
        for b, plane, counts, zeros in zip(range(len(self.planes)), self.planes[::-1],
                                           self.counts[::-1], self.zeros[::-1], strict=True):
            one = token >> b & 1
            want = at - zeros if one else at
            # The block in which the wanted bit lies, then the bit in it.
            seen = counts if one else np.minimum(np.arange(len(counts)) * BLOCK, self.length) - counts
            block = int(np.searchsorted(seen, want, "right")) - 1
            bits = np.unpackbits(plane[block * BLOCK // 8:(block + 1) * BLOCK // 8])
            at = block * BLOCK + int(np.flatnonzero(bits == one)[want - int(seen[block])])
        return at

    def to_bytes(self) -> bytes:
        """File image: magic, checksum, length, planes; counts are rebuilt on opening."""
        body = struct.pack("<QB", self.length, len(self.planes)) + b"".join(
            p.tobytes() for p in self.planes)
        return MAGIC + struct.pack("<I", zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC or zlib.crc32(data[8:]) != struct.unpack("<I", data[4:8])[0]:
            raise ValueError("not a whole wavelet matrix")
        length, bits = struct.unpack("<QB", data[8:17])
        size = (length + 7) // 8
        return cls(length, [np.frombuffer(data, np.uint8, size, 17 + i * size) for i in range(bits)])


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                       id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts in ascending id order and write them as shards under `path`.

    Each row written is one shard: first_doc, doc_ids, lengths (ids per
    document, the end id included), n_tokens and matrix (the file image). A
    null text counts as empty. Ids should be unique; equal ones stay together
    in any order.
    """
    def shard(docs: list[pa.Array], ids: list[np.ndarray],
              lengths: list[np.ndarray]) -> pa.RecordBatch:
        matrix, keys = WaveletMatrix.build(np.concatenate(ids)), pa.concat_arrays(docs)
        return pa.record_batch([
            keys[:1], pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
            pa.array([np.concatenate(lengths)], pa.list_(pa.int32())),
            pa.array([matrix.length], pa.int64()), pa.array([matrix.to_bytes()], pa.binary())],
            names=["first_doc", "doc_ids", "lengths", "n_tokens", "matrix"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer, spaced=True, dtype="<u2")
        keys, ids, lengths, size = [], [], [], 0
        for batch in batches:
            for part in slices(batch, limit=2 * SLICE_BYTES):
                new, starts = coder.encode(part.column("text"))
                keys.append(part.column("doc_id"))
                ids.append(np.insert(new, starts[1:], end_id))
                lengths.append(np.diff(starts) + 1)
                size += len(ids[-1])
                if size >= SHARD_TOKENS:
                    yield shard(keys, ids, lengths)
                    keys, ids, lengths, size = [], [], [], 0
        if keys:
            yield shard(keys, ids, lengths)

    prepare(docs.sparkSession)
    rows = key_and_text(docs, id_col, text_col, missing="")
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "first_doc long, doc_ids array<long>, lengths array<int>, n_tokens long, "
                      "matrix binary").write.option("compression", "zstd").parquet(path))


def read_token_shards(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (array of int).

    With `checksums`, ids_crc32 instead of the ids: that of the ids as 32-bit little-endian integers.
    """
    last = "ids_crc32 long" if checksums else "ids array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(row["matrix"]).decode().astype("<i4")
                ends = np.concatenate([[0], np.cumsum(row["lengths"])])
                if checksums:
                    found = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())
                else:
                    found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.record_batch([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends[:-1]),
                    pa.array(np.diff(ends)), found], names=["doc_id", "start", "n_tokens", last.split()[0]])

    prepare(spark)
    shards = spark.read.parquet(path)
    # One small row per shard gives the ids before it.
    before = F.sum("n_tokens").over(W.orderBy("first_doc").rowsBetween(W.unboundedPreceding, -1))
    starts = shards.select("first_doc", "n_tokens").select(
        "first_doc", F.coalesce(before, F.lit(0)).alias("start"))
    return shards.join(starts, "first_doc").select("doc_ids", "lengths", "start", "matrix").mapInArrow(
        run, f"doc_id long, start long, n_tokens long, {last}")


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token shards, read them back, and sum up each document's ids."""
    path = session.scratch_path(spark, "token-shards")
    write_token_shards(read_table(spark, data_dir, "documents"), path,
                       tokenizer or tokenizer_path("byte_bpe_50k.json"))
    return read_token_shards(spark, path, checksums=True)
