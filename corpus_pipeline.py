"""From raw documents to packed training sequences, as stages over stored tables.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again for the next. All but the last return the
columns of `documents`, and pass on further columns, whatever their names. Null
and empty texts stay until they are packed, as pieces that hold the end id alone.
Texts may have any length. Ids should be unique: rows that share one share its
fate. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import credentials, jaccard, packing, quality, suffixes
from foldwise.llm.support import stored
from foldwise.llm.vocab import tokenizer_path
from foldwise.sources.tables import read_table

# Repeated stretches below this many bytes (about 30 words) are ordinary phrases and stay.
PASSAGE_BYTES = 200


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without labels none."""
    scores = quality.scored_documents(docs, read_table(spark, data_dir, "labels"))
    rejected = scores.where(F.col("score") < quality.CUTOFF).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-equal texts; texts without words all stay."""
    groups = jaccard.similar_texts(docs)
    copies = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take long passages out of all documents but the first that has them.

    Documents of which nothing is left are dropped; n_chars follows the text.
    Texts without such a passage stay as they are; a null one becomes empty.
    """
    others = [c for c in docs.columns if c != "text"]
    # The other columns travel with the texts, so these are shuffled only once.
    found = suffixes.remove_repeats(docs, least=PASSAGE_BYTES, characters=True, carry=tuple(others))
    rows = found.select("rest", (F.size("starts") > 0).alias("cut"), F.col("kept").cast("string").alias("kept"))
    rows = rows.where("not cut or trim(kept) != ''")
    was = {c: F.col("rest")[f"c{i}"] for i, c in enumerate(others)}
    count = F.when(F.col("cut"), F.length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(was["n_chars"])
    return rows.select(*[{"text": F.col("kept"), "n_chars": count}.get(c, was.get(c)).alias(c) for c in docs.columns])


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts; all else stays."""
    return credentials.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [("quality classifier", keep_good), ("n-gram Jaccard join", keep_one_of_each),
          ("suffix-array dedup", cut_repeats), ("secret scans", hide_secrets),
          ("best-fit packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
