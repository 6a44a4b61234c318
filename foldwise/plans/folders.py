"""Split sets as trees of real image files: written for other tools, and loaded for training.

A tree holds test/<class>/<file>, fold<i>/{train,val}/<class>/<file> and
classes.txt, whose line numbers are the labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from foldwise.functions import pixels as px
from foldwise.functions.pieces import in_pieces
from foldwise.functions.text import has_image_extension, nfc, nonblank_lines, sha256_hex
from foldwise.operators import ranking
from foldwise.plans import outputs
from foldwise.plans.datasets import DEFAULT_SET_ROOT
from foldwise.session import scratch_path, ship_package
from foldwise.sources.image_folder import (below, complete_image, decoded_files, list_image_folder, to_rgb,
                                           write_image_folder)
from foldwise.sources.tables import read_table

PLACE = r"^(test|fold[0-9]+/(?:train|val))/([^/]+)/([^/]+)$"


def write_set_folder(spark: SparkSession, data_dir: str, out_dir: str, root: str = DEFAULT_SET_ROOT) -> str:
    """Write a stored split set as real files under a new version folder of `out_dir`; return it.

    Every image file of the set becomes a file with the same bytes and name,
    decodable or not, and classes.txt stands beside the folders.
    """
    root = root.rstrip("/")
    inside = lambda table: (read_table(spark, data_dir, table).where(F.col("path").startswith(root + "/"))
                            .withColumn("file", F.substring("path", len(root) + 2, 1 << 30)))
    images = inside("image_files").where(F.col("file").rlike(PLACE) & has_image_extension("path"))
    lists = inside("class_lists").where(F.col("file") == "classes.txt")
    folder = f"{outputs.new_version(f'{out_dir.rstrip('/')}/{root.rsplit('/', 1)[-1]}')}"
    write_image_folder(images.select("file", "content").unionByName(
        lists.select("file", F.encode("content", "utf-8").alias("content"))), folder)
    return folder


def export_image_folders(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         root: str = DEFAULT_SET_ROOT) -> DataFrame:
    """Write a split set as real image files and read them back: file, length, sha256.

    Without `out_dir` the tree is written under the checkpoint root.
    """
    folder = write_set_folder(spark, data_dir, out_dir or scratch_path(spark, "image-folders"), root)
    return list_image_folder(spark, folder).where(F.col("file").rlike(PLACE) & has_image_extension("file")).select(
        "file", "length", sha256_hex("content").alias("sha256"))


def _tensors(size: int):
    def one(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
        image = px.resize(to_rgb(data, height, width, channels), size, "bilinear") / 255.0
        return image.transpose(2, 0, 1).reshape(-1).astype(np.float32)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        """Images resized to size x size, scaled to 0..1 and laid out channels first."""
        for columns in batches:
            for piece in in_pieces(map(one, *columns)):
                yield pd.Series(piece, dtype=object)
    return run


def _set_files(files: DataFrame) -> DataFrame:
    """The image files of a tree with their fold, split, class directory and name."""
    file = F.col("file")
    part = F.regexp_extract(file, PLACE, 1)
    return (files.where(file.rlike(PLACE) & has_image_extension("file"))
            .select("*", F.regexp_extract(part, "^fold([0-9]+)", 1).try_cast("int").alias("fold"),
                    F.regexp_extract(part, "([a-z]+)$", 1).alias("split"),
                    F.regexp_extract(file, PLACE, 2).alias("folder"),
                    F.regexp_extract(file, PLACE, 3).alias("name")))


def with_batches(files: DataFrame, batch_size: int, seed: int) -> DataFrame:
    """`files` of all folds and splits, each cut into batches of consecutive rows.

    Training files are shuffled by `seed`, others ordered by class directory and
    file name. One sort serves all folds, and no task orders a whole fold.
    """
    mixed = F.when(F.col("split") == "train", F.xxhash64(F.lit(seed), F.lit("batch"), F.col("file")))
    keyed = files.withColumns({"area": F.concat_ws("/", F.col("fold").cast("string"), "split"),
                               "turn": F.coalesce(mixed, F.lit(0))})
    order = ["area", "turn", "folder", "name"]
    placed = ranking.positions(ranking.range_bucket(keyed, order), ["area"], [F.col(c) for c in order[1:]],
                               "_bucket")
    return placed.withColumn("batch_id", F.floor(F.col("position") / batch_size).cast("long"))


def load_training_set(spark: SparkSession, folder: str, size: int = 64, batch_size: int = 32, seed: int = 42,
                      out_dir: str | None = None) -> DataFrame:
    """A split set's folder tree as labelled, batched image tensors, all folds and the test set at once.

    Returns file (below `folder`), fold (null for test), split, class_name,
    label (null for a class that classes.txt lacks), batch_id and tensor (3 x
    size x size values from 0 to 1). PNG and JPEG files are decoded by the JVM.
    Files that are damaged or no images get no row and no place in a batch;
    their names go to a reject output under `out_dir` (by default the
    checkpoint root).
    """
    ship_package(spark)
    out = (out_dir or scratch_path(spark, "training-set")).rstrip("/")
    images = decoded_files(spark, folder).withColumn("file", below(F.col("path"), folder)).drop("path")
    listed = _set_files(list_image_folder(spark, folder).select(
        "file", complete_image(F.col("content")).alias("whole")))
    decodes = images.select("file", F.lit(True).alias("decodes"))
    good = F.col("whole") & F.col("decodes").isNotNull()
    # Batches are cut from good files alone, so it is stored which ones these are.
    files = spark.read.parquet(outputs.write_parquet(
        listed.join(decodes, "file", "left").withColumn("good", good).drop("whole", "decodes"),
        f"{out}/files"))
    outputs.write_parquet(files.where("not good").select("file"), f"{out}/rejects")
    names = spark.read.text(f"{folder}/classes.txt", wholetext=True).select(
        F.posexplode(nonblank_lines("value")).alias("label", "class_name"))
    labels = names.groupBy("class_name").agg(F.min("label").cast("int").alias("label"))
    batched = with_batches(files.where("good"), batch_size, seed).withColumn("class_name", nfc("folder"))
    labelled = batched.join(labels, "class_name", "left").select(
        "file", "fold", "split", "class_name", "label", "batch_id")
    tensor = _tensors(size)("data", "height", "width", "nChannels").alias("tensor")
    return images.join(labelled, "file").select(*labelled.columns, tensor)
