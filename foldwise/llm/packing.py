"""Pack token sequences into as few fixed-length training sequences as possible.

Items are packed by best-fit decreasing inside partitions. Dual feasible
functions give each partition a lower bound on its sequences; where packing
meets the bound, the partition is certified and done. The others hand the
items of their emptiest sequences to fewer, mixed partitions, which pack again,
until all are certified or one last partition holds what is left.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.support import key_and_text, prepare, slices, stored
from foldwise.llm.vocab import encoder, tokenizer_path
from foldwise.sources.tables import read_table

CAPACITY = 2048
# Items of one partition at about, and by how much each further round has fewer partitions.
PARTITION_ITEMS = 100_000
SHRINK = 8


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of `sizes` can go below.

    For each threshold t up to half the capacity, a dual feasible function
    counts sizes over capacity - t as a whole bin and drops sizes below t;
    rounding functions u_k count multiples of 1 / (k + 1).
    """
    if not len(sizes):
        return 0
    count = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = math.ceil((count * size).sum() / capacity)
    number, volume = np.cumsum(count), np.cumsum(count * size)
    t = np.arange(1, capacity // 2 + 1)
    large = number[-1] - number[capacity - t]
    between = volume[capacity - t] - volume[t - 1]
    best = max(best, int((large + np.ceil(between / capacity)).max()))
    for k in range(1, 21):
        whole = size * (k + 1) % capacity == 0
        value = np.where(whole, size / capacity, np.floor(size * (k + 1) / capacity) / k)
        best = max(best, math.ceil(float((count * value).sum()) - 1e-6))
    return best


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, largest first, each into the fullest bin that has room."""
    order = np.argsort(-sizes, kind="stable")
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0  # rooms: bit r is set while some bin has room r left
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, at, made = capacity, made, made + 1
        bins[i], offsets[i] = at, capacity - room
        if room > size:
            open_bins[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins, offsets


def _packer(length: str, capacity: int, turn: int, last: bool) -> Callable:
    """Packs one partition; items to hand on get sequence_id -1, unless it is the last one."""
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows[length].to_numpy()
        bins, offsets = best_fit(sizes, capacity)
        fill = np.bincount(bins, weights=sizes).astype(np.int64)
        gap = len(fill) - lower_bound(sizes, capacity)
        free = np.zeros(len(fill), bool)
        if gap and not last:  # give up the emptiest bins: four for each one over the bound
            free[np.argsort(fill)[:4 * gap + 4]] = True
        return rows.drop(columns="_part").assign(
            sequence_id=np.where(free[bins], -1, (turn << 56) + (int(key[0]) << 32) + bins),
            offset=offsets)

    return pack


def pack_items(items: DataFrame, capacity: int = CAPACITY,
               partition_items: int = PARTITION_ITEMS) -> DataFrame:
    """`items` (with an int column length, 1 to capacity) plus sequence_id and offset.

    Rows may repeat and tie; each is placed once. An empty table gives no rows.
    """
    names = items.columns
    inner = [f"_{i}" for i in range(len(names))]
    fields = ", ".join(f"{i} {items.schema[n].dataType.simpleString()}"
                       for i, n in zip(inner, names, strict=True))
    length = inner[names.index("length")]
    parts = max(1, math.ceil(items.count() / partition_items))
    left, done, turn = items.toDF(*inner), [], 0
    while True:
        last = parts == 1
        pack = _packer(length, capacity, turn, last)
        spread = F.pmod(F.xxhash64(F.lit(turn), *inner), F.lit(parts)).cast("int")
        packed = (left.withColumn("_part", spread).groupBy("_part")
                  .applyInPandas(pack, f"{fields}, sequence_id long, offset long"))
        if last:
            done.append(packed)
            break
        packed = stored(packed, "packing")
        done.append(packed.where("sequence_id >= 0"))
        left = packed.where("sequence_id < 0").select(*inner)
        parts, turn = max(1, parts // SHRINK), turn + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.toDF(*names, "sequence_id", "offset")


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids with `end_id` behind, cut every `capacity` ids.

    Returns doc_id, piece, start, length, ids_crc32 and ids (packed unsigned
    32-bit little-endian). A null text counts as empty: its piece holds the
    end id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer, spaced=False)
        for batch in batches:
            for part in slices(batch):
                rows = []
                ids, starts = coder.encode(part.column("text"))
                data = np.insert(ids, starts[1:], end_id).tobytes()
                ends = (4 * (starts + np.arange(len(starts)))).tolist()
                for doc, a, b in zip(part.column("doc_id").to_pylist(), ends, ends[1:], strict=False):
                    for i, at in enumerate(range(a, b, 4 * capacity)):
                        cut = data[at:min(b, at + 4 * capacity)]
                        rows.append((doc, i, (at - a) // 4, len(cut) // 4, zlib.crc32(cut), cut))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), PIECES.types, strict=True)], schema=PIECES)

    prepare(docs.sparkSession)
    return key_and_text(docs, id_col, text_col, missing="").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes: pieces plus sequence_id and offset, without ids.

    Only placing needs all pieces together, so ids stay out of the shuffles;
    `token_pieces` gives them again for writing the sequences.
    """
    pieces = token_pieces(docs, tokenizer, capacity=capacity).drop("ids")
    return pack_items(stored(pieces, "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str,
                     tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          tokenizer or tokenizer_path("word_bpe_49k.json"))
