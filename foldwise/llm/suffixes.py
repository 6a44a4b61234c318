"""Remove passages that also stand in an earlier document, by merging sorted suffixes.

A passage of SPAN bytes always holds an anchor: the k-gram with the smallest
hash among those it contains. Equal passages have equal anchors at equal
places, so only suffixes that start at anchors need sorting, and only those
whose k-gram occurs in several documents.

Documents lie in blocks. Each block sorts its anchored suffixes, and sends them
as front-coded runs: of each suffix only what the one before it lacks. Runs
meet by their first k bytes and are merged by loser trees which keep for each
run the prefix it shares with the last output, and never compare it again. The
shared prefixes of neighbours, with the bytes before each anchor, give the
smallest document for every passage around it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.shingles import mix, powers
from foldwise.llm.support import prepare
from foldwise.sources.tables import read_table

SPAN = 50  # bytes; any longer repeat is made of repeats of this length
GRAM = 16  # bytes of an anchor
BLOCK_BYTES = 8 << 20
PIECE_BYTES = 1 << 17  # anchors are found for so much text at a time, within processor caches
HASH_ROWS = 1 << 12  # surroundings of anchors hashed at a time; as whole numbers they take eight times the room


_VALUE = np.random.default_rng(23).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
# An anchor whose surroundings are known: bit a of `starts` says that the
# passage starting a bytes before it also stands in an earlier document.
HIT = np.dtype([("doc", "<i8"), ("at", "<i8"), ("starts", "<u8")])
RUNS = ("bucket long, block long, doc binary, at binary, reach binary, shared binary, "
        "tails binary, left_bytes binary, done binary")


def _sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """best (minimum or maximum) of each run of `width` values."""
    size = 1
    while 2 * size <= width:
        x, size = best(x[:-size], x[size:]), 2 * size
    return best(x[:size - width], x[width - size:]) if size < width else x


def find_anchors(data: np.ndarray, ends: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all passages of `span` bytes within documents."""
    width = span - GRAM + 1
    if len(data) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers(len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUE[data] * up[:len(data)])])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1])
    least = _sliding(np.minimum, grams, width)
    for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False):
        least[max(a, b - span + 1):b] = 0  # passages that would cross into the next document
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), width) == grams)
    return at, grams[at]


class Block:
    """The texts of one block, end to end, and their anchors."""

    def __init__(self, table: pa.Table, span: int, anchored: bool = True):
        self.order = order = np.argsort(table.column("doc_id").to_numpy(), kind="stable")
        self.ids = table.column("doc_id").to_numpy()[order]
        texts = table.column("text").to_pylist()
        self.texts = [texts[i] for i in order]
        self.ends = np.concatenate([[0], np.cumsum([len(t) for t in self.texts])]).astype(np.int64)
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)
        if not anchored:
            return
        at, grams, start = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
        while start < len(self.texts):
            stop = max(start + 1, int(np.searchsorted(self.ends, self.ends[start] + PIECE_BYTES)))
            a, b = self.ends[start], self.ends[min(stop, len(self.texts))]
            found, hashes = find_anchors(self.data[a:b], self.ends[start:stop + 1] - a, span)
            at.append(found + a)
            grams.append(hashes)
            start = stop
        self.at, self.grams = np.concatenate(at), np.concatenate(grams)
        self.doc = np.searchsorted(self.ends, self.at, "right") - 1


def _block_grams(span: int, buckets: int) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Distinct anchor k-grams of a block by bucket; twice if two of its documents have it."""
        block = Block(table, span)
        order = np.lexsort((block.doc, block.grams))
        grams, doc = block.grams[order], block.doc[order]
        fresh = np.ones(len(grams), bool)
        fresh[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
        grams = grams[fresh]
        third = np.zeros(len(grams), bool)
        third[2:] = grams[2:] == grams[:-2]
        grams = grams[~third]
        bucket = (grams % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        names, starts = np.unique(bucket[order], return_index=True)
        parts = np.split(grams[order], starts[1:]) if len(names) else []
        return pa.table({"bucket": pa.array(names, pa.int64()),
                         "block": pa.array([key[0].as_py()] * len(names), pa.int64()),
                         "grams": pa.array([p.tobytes() for p in parts], pa.binary())})
    return run


def _repeated_grams(key: tuple, table: pa.Table) -> pa.Table:
    """Tell each block which of its k-grams occur in several documents."""
    held = [np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()]
    grams = np.sort(np.concatenate(held))
    repeated = np.unique(grams[1:][grams[1:] == grams[:-1]])
    found = []
    for own in held:
        own = np.unique(own)
        if len(repeated):
            own = own[repeated[np.searchsorted(repeated, own).clip(max=len(repeated) - 1)] == own]
        found.append(own.tobytes() if len(repeated) else b"")
    return pa.table({"block": table.column("block"), "grams": pa.array(found, pa.binary())})


def _shared_prefixes(rows: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the row before."""
    differ = rows[1:] != rows[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.concatenate([[0], shared]).astype(np.uint8)


def packed(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, after their length."""
    data = values.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _row_hashes(*parts: np.ndarray) -> np.ndarray:
    """One hash for each row of byte columns side by side."""
    weights = mix(np.arange(1, sum(p.shape[1] for p in parts) + 1, dtype=np.uint64)) | np.uint64(1)
    sums = np.empty(len(parts[0]), np.uint64)
    for at in range(0, len(sums), HASH_ROWS):
        some = np.hstack([p[at:at + HASH_ROWS] for p in parts])
        sums[at:at + HASH_ROWS] = some.astype(np.uint64) @ weights
    return mix(sums)


def _sorted_runs(span: int, buckets: int) -> Callable:
    left = span - GRAM

    def run(key: tuple, texts: pa.Table, repeated: pa.Table) -> pa.Table:
        """Front-coded runs of a block's anchored suffixes, one for each bucket."""
        known = [np.frombuffer(g, np.uint64) for g in repeated.column("grams").to_pylist()]
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *known]))
        columns = {n.split()[0]: [] for n in RUNS.split(", ")}
        if len(known):
            block = Block(texts, span)
            at, gram, doc = block.at, block.grams, block.doc
            use = known[np.searchsorted(known, gram).clip(max=len(known) - 1)] == gram
            at, gram, doc = at[use], gram[use], doc[use]
            data = np.concatenate([np.zeros(left, np.uint8), block.data, np.zeros(span, np.uint8)])
            after = np.minimum(block.ends[doc + 1] - at, span)
            before = np.minimum(at - block.ends[doc], left)
            right = sliding_window_view(data, span)[at + left]
            right[np.arange(span) >= after[:, None]] = 0
            back = sliding_window_view(data, left)[at][:, ::-1]
            back[np.arange(left) >= before[:, None]] = 0
            reach = np.stack([before, after], axis=1).astype(np.uint8)
            same = _row_hashes(right, back, reach)
            # Equal surroundings in a later document of the block are repeats as they stand.
            order = np.lexsort((doc, same))
            group = np.concatenate([[0], np.cumsum(same[order][1:] != same[order][:-1])])
            first = doc[order][np.unique(group, return_index=True)[1]][group]
            later = np.zeros(len(at), bool)
            later[order] = doc[order] > first
            done = np.zeros(int(later.sum()), HIT)
            done["doc"], done["at"] = block.ids[doc[later]], (at - block.ends[doc])[later]
            done["starts"] = _all_starts(reach[later], span)
            bucket = (gram % np.uint64(buckets)).astype(np.int64)
            rest = np.flatnonzero(~later)
            rest = rest[np.argsort(np.ascontiguousarray(right[rest]).view(f"S{span}").ravel(),
                                   kind="stable")]
            rest = rest[np.argsort(bucket[rest], kind="stable")]
            names, starts = np.unique(bucket[rest], return_index=True)
            done_bucket = bucket[later]
            for name, items in zip(names.tolist(), np.split(rest, starts[1:]), strict=True):
                rows = right[items]
                shared = _shared_prefixes(rows)
                values = (name, key[0].as_py(), block.ids[doc[items]], (at - block.ends[doc])[items],
                          reach[items], shared, rows[np.arange(span) >= shared[:, None]],
                          back[items], done[done_bucket == name])
                for column, value in zip(columns.values(), values, strict=True):
                    column.append(value if isinstance(value, int) else packed(value))
        return pa.table({n: pa.array(v, pa.int64() if n in ("bucket", "block") else pa.binary())
                         for n, v in columns.items()})
    return run


def _all_starts(reach: np.ndarray, span: int) -> np.ndarray:
    """Bits of all passages around an anchor that lie within its document."""
    before, after = reach[:, 0].astype(np.uint64), reach[:, 1].astype(np.uint64)
    one = np.uint64(1)
    upto = (one << before + one) - one
    return upto & ~((one << np.uint64(span) - after) - one)


def _decode(shared: np.ndarray, tails: np.ndarray, span: int) -> np.ndarray:
    """The rows of a front-coded run."""
    rows = np.zeros((len(shared), span), np.uint8)
    rows[np.arange(span) >= shared[:, None]] = tails
    places = np.arange(len(shared), dtype=np.int32)
    for i in range(span):  # by column, as the places take more room than the bytes
        source = np.maximum.accumulate(np.where(shared <= i, places, 0))
        rows[:, i] = rows[source, i]
    return rows


def merge_runs(runs: list[list[int]], shared: list[list[int]], span: int) -> tuple[list, list]:
    """Merge sorted runs of suffixes (whole numbers of `span` bytes) with a loser tree.

    Returns (run, place) in order, and the bytes each suffix shares with the one
    before. Each run's head carries the prefix it shares with the last output:
    a longer one wins unseen, and only equal ones are compared, from there on.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    ended = 1 << 8 * span
    heads = [r[0] if r else ended for r in runs] + [ended] * (leaves - len(runs))
    common, places = [0] * leaves, [0] * leaves
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two heads."""
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        x, y = heads[a], heads[b]
        if x > y:
            a, b = b, a
        common[b] = span - ((x ^ y).bit_length() + 7) // 8
        return a, b

    row = list(range(leaves))
    while len(row) > 1:
        matches = [play(a, b) for a, b in zip(row[::2], row[1::2], strict=True)]
        for i, (_, loser) in enumerate(matches):
            losers[len(row) // 2 + i] = loser
        row = [winner for winner, _ in matches]
    winner, order, lengths = row[0], [], []
    while heads[winner] != ended:
        place = places[winner]
        order.append((winner, place))
        lengths.append(common[winner])
        place += 1
        places[winner] = place
        if place < len(runs[winner]):
            heads[winner], common[winner] = runs[winner][place], shared[winner][place]
        else:
            heads[winner], common[winner] = ended, -1
        node = winner + leaves >> 1
        while node:
            other = losers[node]
            a, b = common[winner], common[other]
            if a < b:
                losers[node], winner = winner, other
            elif a == b:
                x, y = heads[winner], heads[other]
                if x > y:
                    losers[node], winner, other = winner, other, winner
                if x != ended or y != ended:
                    common[other] = span - ((x ^ y).bit_length() + 7) // 8
            node >>= 1
    return order, lengths


def _repeats(span: int) -> Callable:
    left = span - GRAM

    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Merge the runs of a bucket; mark the passages that an earlier document has."""
        rows = table.to_pylist()
        load = lambda name, kind: [np.frombuffer(unpacked(r[name]), kind) for r in rows]
        shared = load("shared", np.uint8)
        runs = []
        for s, tails in zip(shared, load("tails", np.uint8), strict=True):
            data = _decode(s, tails, span).tobytes()
            runs.append([int.from_bytes(data[i:i + span]) for i in range(0, len(data), span)])
        order, lengths = merge_runs(runs, [s.tolist() for s in shared], span)
        order, lengths = np.array(order).reshape(-1, 2), np.array(lengths)
        base = np.cumsum([0, *map(len, runs)])
        order = base[order[:, 0]] + order[:, 1]
        doc = np.concatenate(load("doc", np.int64))
        reach = np.concatenate(load("reach", np.uint8)).reshape(-1, 2)
        back = np.concatenate(load("left_bytes", np.uint8)).reshape(-1, left)
        starts = np.zeros(len(doc), np.uint64)
        behind = np.zeros(len(order), np.uint64)  # hash of the bytes before the anchor so far
        for a in range(left + 1):
            if a:
                behind = mix(behind + back[order, a - 1] + np.uint64(1))
            # Suffixes that agree in the rest of the passage are neighbours.
            together = np.cumsum(lengths < span - a).astype(np.uint64)
            fits = np.flatnonzero((reach[order, 0] >= a) & (reach[order, 1] >= span - a))
            if len(fits) < 2:
                continue
            name = mix(behind[fits] * np.uint64(0xD6E8FEB86659FD93) + together[fits])
            by = np.argsort(name, kind="stable")
            at = np.flatnonzero(np.concatenate([[True], name[by][1:] != name[by][:-1]]))
            own = order[fits[by]]
            least = np.repeat(np.minimum.reduceat(doc[own], at), np.diff([*at, len(own)]))
            starts[own[least < doc[own]]] |= np.uint64(1 << a)
        hits = np.zeros(len(doc), HIT)
        hits["doc"], hits["at"], hits["starts"] = doc, np.concatenate(load("at", np.int64)), starts
        parts = [h[h["starts"] > 0].tobytes() + unpacked(r["done"])
                 for h, r in zip(np.split(hits, base[1:-1]), rows, strict=True)]
        return pa.table({"block": table.column("block"), "hits": pa.array(parts, pa.binary())})
    return run


def _cut(span: int, least: int, characters: bool) -> Callable:
    def run(key: tuple, texts: pa.Table, found: pa.Table) -> pa.Table:
        """Take the marked passages out of the texts of a block."""
        block = Block(texts, span, anchored=False)
        hits = np.frombuffer(b"".join(found.column("hits").to_pylist()), HIT)
        # Room before the first text, so that each byte looks back over a whole passage.
        begins = np.zeros(len(block.data) + span - 1, np.uint8)
        at = block.ends[np.searchsorted(block.ids, hits["doc"])] + hits["at"]
        for a in range(span - GRAM + 1):
            begins[at[(hits["starts"] >> np.uint64(a) & np.uint64(1)).astype(bool)] - a + span - 1] = 1
        covered = _sliding(np.maximum, begins, span)
        out = {"n_bytes": [], "starts": [], "ends": [], "kept": []}
        for text, a, b in zip(block.texts, block.ends.tolist(), block.ends[1:].tolist(), strict=False):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], covered[a:b].view(np.int8), [0]])))
            edges = edges.reshape(-1, 2)
            if characters:  # leave characters whole that reach over an edge
                inner = np.append(block.data[a:b] >> 6 == 2, [False])
                for _ in range(3):
                    edges = edges + inner[edges] * np.array([1, -1])
            edges = edges[edges[:, 1] - edges[:, 0] >= max(1, least)]
            cuts = [0, *edges.ravel().tolist(), len(text)]
            out["n_bytes"].append(len(text))
            out["starts"].append(edges[:, 0])
            out["ends"].append(edges[:, 1])
            out["kept"].append(b"".join(text[i:j] for i, j in zip(cuts[::2], cuts[1::2], strict=True)))
        lists = pa.list_(pa.int64())
        return pa.table({"doc_id": pa.array(block.ids), "n_bytes": pa.array(out["n_bytes"], pa.int64()),
                         "starts": pa.array(out["starts"], lists), "ends": pa.array(out["ends"], lists),
                         "kept": pa.array(out["kept"], pa.binary()),
                         "rest": texts.column("rest").combine_chunks().take(pa.array(block.order))})
    return run


def remove_repeats(docs: DataFrame, span: int = SPAN, least: int = SPAN, id_col: str = "doc_id",
                   text_col: str = "text", characters: bool = False,
                   block_bytes: int = BLOCK_BYTES, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each text without the bytes of passages that a document with a smaller id also has.

    A passage is any `span` bytes (17 to 79) of the UTF-8 text; overlapping ones
    count, and all are judged on the texts as given. Stretches of fewer than
    `least` bytes stay. With `characters`, so do characters of which only a part
    is repeated; else a cut may fall within one. Returns doc_id, n_bytes, starts
    and ends of the removed stretches, kept (binary), and rest: the columns
    `carry` as c0, c1 and so on, which saves a join. Null texts count as empty. Ids must be unique; rows that share one are compared with
    other ids only.
    """
    prepare(docs.sparkSession)
    kinds = ["c:int", *(f"c{i}:{docs.schema[c].dataType.simpleString()}" for i, c in enumerate(carry))]
    kind = f"struct<{','.join(kinds)}>"
    rest = F.struct(F.lit(0), *[F.col(f"`{c}`") for c in carry]).cast(kind)  # so all of it may be null
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.coalesce(
        F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"), rest.alias("rest"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    # One shuffle of the texts serves all three passes over the blocks.
    texts = rows.select(F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("block"), "doc_id",
                        F.col("text").cast("binary").alias("text"), "rest").repartition(n, "block")
    blocks = lambda: texts.select(*(F.col(c).alias(c) for c in texts.columns)).groupBy("block")
    grams = (blocks().applyInArrow(_block_grams(span, n), "bucket long, block long, grams binary")
             .groupBy("bucket").applyInArrow(_repeated_grams, "block long, grams binary"))
    runs = blocks().cogroup(grams.groupBy("block")).applyInArrow(_sorted_runs(span, n), RUNS)
    hits = runs.groupBy("bucket").applyInArrow(_repeats(span), "block long, hits binary")
    return blocks().cogroup(hits.groupBy("block")).applyInArrow(
        _cut(span, least, characters), "doc_id long, n_bytes long, starts array<long>, ends array<long>, "
                                       f"kept binary, rest {kind}")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digests of all documents without the passages of earlier ones."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate(F.arrays_zip("starts", "ends"), F.lit(0).cast("long"),
                          lambda n, s: n + s["ends"] - s["starts"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("starts").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
