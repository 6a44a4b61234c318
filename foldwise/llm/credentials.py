"""Scan texts for credentials and tell live-looking ones from copied examples.

Only DataFrame functions: a text is cut at the matches of a pattern, so the
lengths of the pieces and of the matches give every position.

A value that many owners publish in texts of their own is an example from a
manual; one that a single owner or a single text holds looks live, also when
that text was copied to other owners. So the hashes of candidate values are
counted over the whole corpus by distinct owners and distinct texts. The fixed
patterns (kinds assign, access and hex) always stay; looser candidates (kind
opaque: long mixed tokens without a telling name) are added where the value
looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from foldwise.llm.support import stored
from foldwise.sources.tables import read_table

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
# Pattern of each kind, in reporting order.
BASE = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
# A long token holding lower case, upper case and digits.
OPAQUE = (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])"
          r"[A-Za-z0-9_-]{20,}")
KINDS = (*BASE, "opaque")
MIN_VALUE = 6
# A value found with more owners and in more distinct texts than this is a copied example.
MAX_OWNERS = 1
MAX_TEXTS = 1
MASK = "[removed secret]"


def _hits(text: Column, kind: str, pattern: str) -> Column:
    """Array of a pattern's matches, each with the size of the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    value = lambda hit: F.regexp_extract(hit, ASSIGN, 2) if kind == "assign" else hit
    pairs = F.transform(F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("gap"), found.alias("hit")),
                        lambda p: F.struct(
                            F.lit(kind).alias("kind"), F.lit(KINDS.index(kind)).alias("rank"),
                            F.length(p["gap"]).alias("gap"), F.length(p["hit"]).alias("size"),
                            F.octet_length(p["gap"]).alias("gap_bytes"), F.octet_length(p["hit"]).alias("bytes"),
                            value(p["hit"]).alias("value")))
    return F.when(text.rlike(pattern), pairs).otherwise(F.array().cast(HITS))


HITS = "array<struct<kind:string,rank:int,gap:int,size:int,gap_bytes:int,bytes:int,value:string>>"


def found_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  owner_col: str = "source", max_owners: int = MAX_OWNERS,
                  max_texts: int = MAX_TEXTS) -> DataFrame:
    """One row per credential: doc_id, start, rank, end, kind, value, owners, texts, live, from_byte, to_byte.

    A text with very many credentials takes no longer for each: their places are
    running sums over the sizes between them.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    base = docs.select(F.col(f"`{id_col}`").alias("doc_id"),
                       F.coalesce(F.col(f"`{owner_col}`").cast("string"),
                                  F.concat(F.lit("\0"), F.col(f"`{id_col}`").cast("string"))
                                  ).alias("owner"), text.alias("text"))
    found = base.select("doc_id", "owner", F.xxhash64("text").alias("text_hash"), F.concat(
        *(_hits(F.col("text"), k, p) for k, p in (BASE | {"opaque": OPAQUE}).items())).alias("hits"))
    # Stored, the texts are searched once, and each row that had hits keeps its number.
    hits = stored(found.where(F.size("hits") > 0).withColumn("row", F.monotonically_increasing_id()).select(
        "doc_id", "owner", "text_hash", "row", F.posexplode("hits").alias("place", "hit"))
        .select("doc_id", "owner", "text_hash", "row", "place", "hit.*"), "secret-candidates")
    upto = W.partitionBy("row", "kind").orderBy("place")
    last, last_byte = F.sum(F.col("gap") + F.col("size")).over(upto), F.sum(
        F.col("gap_bytes") + F.col("bytes")).over(upto)
    placed = hits.select("*", last.cast("int").alias("end"), last_byte.cast("int").alias("to_byte")).where(
        F.length("value") >= MIN_VALUE).withColumn("value_hash", F.xxhash64("value"))
    # Spark drops repeats before it counts, so a value held by very many rows meets no single task.
    spread = (hits.where(F.length("value") >= MIN_VALUE).groupBy(F.xxhash64("value").alias("value_hash"))
              .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("text_hash").alias("texts")))
    live = (F.col("owners") <= max_owners) | (F.col("texts") <= max_texts)
    return placed.join(spread, "value_hash").select(
        "doc_id", (F.col("end") - F.col("size")).alias("start"), "rank", "end", "kind", "value", "owners",
        "texts", live.alias("live"), (F.col("to_byte") - F.col("bytes")).alias("from_byte"), "to_byte"
    ).where((F.col("kind") != "opaque") | F.col("live"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source", max_owners: int = MAX_OWNERS,
                 max_texts: int = MAX_TEXTS) -> DataFrame:
    """Each document's spans: (start, rank, end, kind, value, owners, texts, live), by start and kind.

    `owners` and `texts` count the distinct owners and the distinct texts of
    the same value over all documents, `live` marks values of at most
    `max_owners` or at most `max_texts`. Null texts count as empty;
    rows without an owner count as one owner each. Documents without spans
    have an empty array, and an empty table gives no rows. Repeated ids keep one
    row each with the spans of all their texts, so ids should be unique.
    """
    found = found_secrets(docs, id_col, text_col, owner_col, max_owners, max_texts)
    spans = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(
        "start", "rank", "end", "kind", "value", "owners", "texts", "live"))).alias("spans"))
    return docs.select(F.col(f"`{id_col}`").alias("doc_id")).join(spans, "doc_id", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(JUDGED)).alias("spans"))


JUDGED = ("array<struct<start:int,rank:int,end:int,kind:string,value:string,"
          "owners:bigint,texts:bigint,live:boolean>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the credentials in every document."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"] != "opaque")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in BASE),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with each found span replaced by a fixed mask; all other text stays.

    Overlapping spans are masked as one. Null and empty texts stay as they are,
    and so do all other columns, whatever their names. Rows that share an id
    should share their text too. An empty table stays empty.
    """
    order = W.partitionBy("doc_id").orderBy("from_byte", "to_byte").rowsBetween(W.unboundedPreceding, -1)
    spans = found_secrets(docs).select("doc_id", "from_byte", "to_byte").distinct()
    joined = spans.withColumn("before", F.coalesce(F.max("to_byte").over(order), F.lit(0)))
    cuts = joined.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("from_byte") >= F.col("before"),
                                           F.struct("before", "from_byte")))).alias("cuts"),
        F.max("to_byte").alias("last"))
    # The document travels as one column, so none of its names can clash.
    rows = docs.select(F.struct("*").alias("row")).join(
        cuts, F.col("row")["doc_id"] == F.col("doc_id"), "left")
    data = F.col("row")["text"].cast("binary")
    piece = lambda start, size: F.substring(data, start + 1, size).cast("string")
    kept = F.transform("cuts", lambda c: piece(c["before"], c["from_byte"] - c["before"]))
    masked = F.array_join(F.array_append(kept, piece(F.col("last"), F.octet_length(data))), MASK)
    text = F.when(F.col("cuts").isNull(), F.col("row")["text"]).otherwise(masked)
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
