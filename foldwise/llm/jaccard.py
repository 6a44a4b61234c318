"""Join of near-equal texts by the Jaccard similarity of their word n-grams.

The steps, each over all documents:

1. Every text becomes the set of its hashed n-grams. Texts with equal sets form
   one class, which one of them stands for.
2. Two sets that are similar enough share most of any common sample. A sample
   of hashes per set shows which sets have too few n-grams in common with all
   others; these have no partner, and leave.
3. The n-grams of the others are ordered rare first. Similar sets share an
   n-gram in their prefixes, so sets meet only where prefixes do. All sets that
   share prefix n-grams with the same smallest set form one group.
4. Within groups, three filters leave few pairs: by length, by suffix (how far
   counts by hash bucket differ) and by position (what can still be shared after
   the first common n-gram of the prefixes). Each is verified by its exact
   overlap, in its first common group only. Large groups are compared in
   blocks: first all against one block, then only blocks not yet linked whole.
5. Links become components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from foldwise.llm.graph import components
from foldwise.llm.shingles import mix, shingle_sets
from foldwise.llm.support import key_and_text, prepare, slices, stored
from foldwise.sources.tables import read_table

WORDS, PERCENT = 5, 80
BLOCK_SETS = 1_024
BLOCK_GRAMS = 1_024  # a set of so many n-grams more takes the room of one set more
BUCKETS = 64  # of the suffix filter


def prefix_length(size: np.ndarray | int, percent: int):
    """N-grams of a set of `size` among which any partner shares one."""
    return size - -(-size * percent // 100) + 1


def _summaries(words: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Set size, a 128-bit key of the set, and the sample: its smallest hashes."""
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), words)
                keys = [(int(mix(s).sum()), int(mix(s ^ np.uint64(77)).sum())) for s in sets]
                keys = np.array(keys, np.uint64).view(np.int64).reshape(-1, 2)
                sample = [s[:2 * prefix_length(len(s), percent) - 1] for s in sets]
                ends = np.cumsum([0, *map(len, sample)], dtype=np.int32)
                yield pa.record_batch([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.ListArray.from_arrays(
                        pa.array(ends), pa.array(np.concatenate(sample).view(np.int64)))],
                    names=["doc_id", "n_shingles", "key_a", "key_b", "sample"])
    return run


def _whole_sets(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), words)
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                grams = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(grams))], names=["doc_id", "grams"])
    return run


def _shared_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by n-gram: how many n-grams of each set occur in another one too."""
    # The first and last row of a partition may have a neighbour in the next one: they count.
    held = (np.zeros(0, np.int64), np.zeros(0, np.int64), True)
    for batch in chain(batches, [None]):
        if batch is None:
            gram, doc = held[0], held[1]
        else:
            gram = np.concatenate([held[0], batch.column("gram").to_numpy()])
            doc = np.concatenate([held[1], batch.column("doc_id").to_numpy()])
        if not len(gram):
            continue
        same = np.concatenate([[held[2]], gram[1:] == gram[:-1], [batch is None]])
        shared = same[:-1] | same[1:]
        cut = len(gram) if batch is None else len(gram) - 1  # the last row waits for the next one
        found, times = np.unique(doc[:cut][shared[:cut]], return_counts=True)
        held = (gram[cut:], doc[cut:], bool(same[cut]))
        yield pa.record_batch([pa.array(found), pa.array(times.astype(np.int64))],
                              names=["doc_id", "shared"])


def with_possible_partners(sets: DataFrame, percent: int) -> DataFrame:
    """doc_id of the sets (doc_id, n_shingles, sample) that may have a partner.

    With p the prefix length, samples are the 2p - 1 smallest hashes, at most
    p - 1 of which a similar set lacks. Two similar sets thus have as many
    sampled hashes in common as the prefix of the smaller one is long, so each
    set is held to the prefix length of its smallest possible partner. N-grams
    are dealt out in ranges, so one that very many sets hold is spread over
    tasks; there each row only looks at its neighbour.
    """
    grams = sets.select("doc_id", F.explode("sample").alias("gram"))
    ordered = grams.repartitionByRange("gram", "doc_id").sortWithinPartitions("gram", "doc_id")
    shared = (ordered.mapInArrow(_shared_counts, "doc_id long, shared long")
              .groupBy("doc_id").agg(F.sum("shared").alias("shared")))
    least = F.ceil(F.col("n_shingles") * percent / 100)  # size of the smallest possible partner
    return sets.select("doc_id", "n_shingles").join(shared, "doc_id").where(
        F.col("shared") >= least - F.ceil(least * percent / 100) + 1).select("doc_id")


def rare_first_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, gram, place, room): the n-grams of each set's prefix that other sets have too.

    Prefixes follow the number of sets that hold an n-gram, rarest first;
    n-grams of a single set come first of all and need no rows. `room` is how
    much of a block the set takes.
    """
    grams = sets.select("doc_id", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    spread = grams.groupBy("gram").agg(F.count("*").alias("held")).where("held > 1")
    shared = grams.join(spread, "gram")
    own = W.partitionBy("doc_id")
    rank = F.row_number().over(own.orderBy("held", "gram"))
    alone = F.col("n") - F.count("*").over(own)
    p = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    return shared.select("doc_id", "gram", (rank + alone).cast("int").alias("place"), p.alias("p"),
                         (1 + F.floor(F.col("n") / BLOCK_GRAMS)).alias("room")).where("place <= p").drop("p")


def prefix_groups(prefixes: DataFrame) -> DataFrame:
    """(hub, doc_id, room): sets that share a prefix n-gram, under the smallest set that has it."""
    hubs = prefixes.groupBy("gram").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"))
    return prefixes.join(hubs.where("n > 1"), "gram").select("hub", "doc_id", "room").distinct()


def _links(percent: int) -> Callable:
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the two blocks of a group: each label that is joined to a smaller one."""
        hub, low, high = key
        rows = rows.sort_values("n", kind="stable")
        sets, n = list(rows["grams"]), rows["n"].to_numpy(np.int64)
        side, before = rows["block"].to_numpy(), rows["label"].to_numpy()
        label = before.copy()
        owner = np.repeat(np.arange(len(sets)), n)
        # Suffix filter: sets whose counts by bucket differ too much can't be similar.
        tally = np.zeros((len(sets), BUCKETS), np.int32)
        np.add.at(tally, (owner, np.concatenate(sets) & BUCKETS - 1), 1)
        first = [set(h[h < hub].tolist()) for h in rows["hubs"]]
        prefixes = [[(p["gram"], p["place"]) for p in prefix] for prefix in rows["prefix"]]
        top = np.searchsorted(n, n * 100 // percent, "right")  # length filter
        for i in range(len(sets)):
            j = np.arange(i + 1, top[i])
            if low != high:
                j = j[side[j] != side[i]]
            j = j[label[j] != label[i]]
            need = -(-percent * (n[i] + n[j]) // (100 + percent))  # overlap of a similar pair
            apart = np.abs(tally[j] - tally[i]).sum(axis=1)
            near = apart <= n[i] + n[j] - 2 * need
            own, members = dict(prefixes[i]), None
            for k, least in zip(j[near].tolist(), need[near].tolist(), strict=True):
                if label[k] == label[i] or first[i] and not first[i].isdisjoint(first[k]):
                    continue  # linked by now, or left to an earlier group
                # Positional filter: what the sets can share from their first common n-gram on.
                place = next(((own[g], p) for g, p in prefixes[k] if g in own), None)
                if place is None or 1 + min(n[i] - place[0], n[k] - place[1]) < least:
                    continue
                if members is None:
                    members = set(sets[i].tolist())
                both = len(members.intersection(sets[k].tolist()))
                if 100 * both >= percent * (n[i] + n[k] - both):
                    joined = sorted((label[i], label[k]))
                    label[label == joined[1]] = joined[0]
        moved = label != before
        return pd.DataFrame({"a": label[moved], "b": before[moved]}, dtype="int64").drop_duplicates()
    return run


def _compare(groups: DataFrame, sets: DataFrame, prefixes: DataFrame, labels: DataFrame | None,
             percent: int) -> DataFrame:
    """Links between labels of sets in the same group, as (a, b).

    Without labels, each set is its own, and the first block of each group meets
    all its blocks. With the components found so far: the remaining pairs of
    blocks, unless both lie within one component.
    """
    if labels is None:
        groups = groups.withColumn("label", F.col("doc_id"))
    else:
        groups = groups.join(labels, "doc_id", "left").withColumn(
            "label", F.coalesce("component", "doc_id")).drop("component")
    # Places in a group, from totals by slice, so that no task sorts a whole large group.
    cut = F.pmod(F.xxhash64("label"), F.lit(64))
    groups = groups.withColumn("slice", cut)
    upto = W.partitionBy("hub").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    slices_ = groups.groupBy("hub", "slice").agg(F.sum("room").alias("held")).select(
        "hub", "slice", F.coalesce(F.sum("held").over(upto), F.lit(0)).alias("before"),
        F.sum("held").over(W.partitionBy("hub")).alias("total"))
    inside = W.partitionBy("hub", "slice").orderBy("label", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    place = F.col("before") + F.coalesce(F.sum("room").over(inside), F.lit(0))
    placed = groups.join(slices_, ["hub", "slice"]).select(
        "hub", "doc_id", "label", "total", F.floor(place / BLOCK_SETS).cast("int").alias("block"))
    last = F.floor((F.col("total") - 1) / BLOCK_SETS).cast("int")
    if labels is None:
        pairs = F.when(F.col("block") == 0, F.sequence(F.lit(0), last)).otherwise(
            F.array("block"))
        paired = placed.where("total > 1").select("*", F.explode(pairs).alias("high")).withColumn(
            "low", F.lit(0))
    else:
        spans = placed.groupBy("hub", "block").agg(F.min("label").alias("from"),
                                                   F.max("label").alias("to"))
        others = spans.select("hub", F.col("block").alias("other"), F.col("from").alias("from2"),
                              F.col("to").alias("to2"))
        open_pairs = spans.join(others, "hub").where(
            (F.col("block") <= F.col("other")) & (F.least("from", "from2") < F.greatest("to", "to2")))
        low, high = F.col("block").alias("low"), F.col("other").alias("high")
        ends = open_pairs.select("hub", low, high, F.explode(
            F.array_distinct(F.array("block", "other"))).alias("block"))
        paired = placed.where(F.col("total") > BLOCK_SETS).join(ends, ["hub", "block"])
    hubs = groups.groupBy("doc_id").agg(F.collect_set("hub").alias("hubs"))
    starts = prefixes.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("place", "gram"))).alias("prefix"))
    return (paired.join(hubs, "doc_id").join(starts, "doc_id").join(sets, "doc_id")
            .select("hub", "low", "high", "block", "doc_id", "label", "hubs", "prefix",
                    F.size("grams").alias("n"), "grams")
            .groupBy("hub", "low", "high").applyInPandas(_links(percent), "a long, b long"))


def similar_texts(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id of each text of `docs`.

    Texts link when their sets of `words`-word shingles have a Jaccard
    similarity of `percent` hundredths or more; component_id is the smallest
    doc_id that links lead to. Null texts and texts without words link with
    nothing. Ids should be unique; repeated rows give repeated results.
    """
    prepare(docs.sparkSession)
    texts = key_and_text(docs, id_col, text_col)
    known = stored(texts.mapInArrow(_summaries(words, percent), "doc_id long, n_shingles long, "
                                    "key_a long, key_b long, sample array<long>"), "shingle-samples")
    key = ["n_shingles", "key_a", "key_b"]
    classes = stored(known.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("class_id")), "shingle-classes")
    single = known.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    possible = stored(with_possible_partners(single, percent), "possible-partners")
    sets = stored(texts.join(possible, "doc_id", "left_semi").mapInArrow(
        _whole_sets(words), "doc_id long, grams array<long>"), "shingle-sets")
    prefixes = stored(rare_first_prefixes(sets, percent), "prefixes")
    groups = stored(prefix_groups(prefixes), "prefix-groups")
    near = components(_compare(groups, sets, prefixes, None, percent)).toDF("class_id", "component")
    if groups.groupBy("hub").agg(F.sum("room").alias("room")).where(F.col("room") > BLOCK_SETS).take(1):
        more = stored(_compare(groups, sets, prefixes, near.withColumnRenamed("class_id", "doc_id"), percent),
                      "set-links")
        if more.take(1):  # links between the components found before
            outer = components(more).toDF("component", "outer")
            alone = outer.select(F.col("component").alias("class_id"), "component").join(near, "class_id", "left_anti")
            near = near.union(alone).join(outer, "component", "left").select(
                "class_id", F.coalesce("outer", "component").alias("component"))
    found = classes.join(near, "class_id", "left").select(
        *key, F.coalesce("component", "class_id").alias("component_id"))
    return known.select("doc_id", *key).join(found, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 90 percent or more."""
    return similar_texts(read_table(spark, data_dir, "documents"), words=3, percent=90)
