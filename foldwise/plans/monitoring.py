"""Jobs that watch what a served model is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foldwise.functions.text import has_image_extension
from foldwise.operators import drift, training
from foldwise.operators.images import ACCEPTED_MEDIA
from foldwise.plans import training as training_jobs
from foldwise.plans.datasets import DEFAULT_SET_ROOT
from foldwise.sources.layout import _quote
from foldwise.sources.tables import read_table


def _fold_files(spark: SparkSession, data_dir: str, root: str, folds: str, splits: str) -> DataFrame:
    """fold and content of the image files in folds of a stored split set."""
    root = root.rstrip("/")
    place = f"^{_quote(root)}/fold({folds})/(?:{splits})/[^/]+/[^/]+$"
    return (read_table(spark, data_dir, "image_files").where(F.col("path").startswith(f"{root}/fold"))
            .where(F.col("path").rlike(place) & has_image_extension("path"))
            .select(F.regexp_extract("path", place, 1).cast("int").alias("fold"), "content"))


def _accepted_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """month and content of each accepted upload, once, with its earliest row."""
    first = read_table(spark, data_dir, "requests").groupBy("request_id").agg(
        F.min_by(F.struct("received_at", "content_type", "content"), "received_at").alias("r")).select("r.*")
    return first.where(F.col("content_type").isin(*ACCEPTED_MEDIA)).select(
        F.trunc("received_at", "month").alias("month"), "content")


def upload_drift_report(spark: SparkSession, data_dir: str, root: str = DEFAULT_SET_ROOT) -> DataFrame:
    """Per month, how the brightness of accepted uploads differs from that of the training images.

    month, uploads, mean_brightness, train_mean_brightness and drift, from 0
    (same distribution) to 1. Each upload counts once, with its earliest row.
    Training images are fold 0's training and validation files; without any,
    the last two columns are null.
    """
    uploads = drift.brightness(_accepted_uploads(spark, data_dir), "month").persist()
    train = drift.brightness(_fold_files(spark, data_dir, root, "0", "train|val"), "fold").persist()
    months = uploads.groupBy("month").agg(F.count("*").alias("uploads"), F.avg("brightness").alias("mean_brightness"))
    gaps = drift.largest_gap(uploads, train, "month", "brightness")
    report = months.join(gaps, "month").withColumn(
        "train_mean_brightness", train.select(F.avg("brightness")).scalar())
    # One row per month; taken now, so that the decoded values can be released.
    rows = report.select("month", "uploads", "mean_brightness", "train_mean_brightness", "drift")
    out = spark.createDataFrame(rows.collect(), rows.schema)
    uploads.unpersist()
    train.unpersist()
    return out


def unknown_upload_report(spark: SparkSession, data_dir: str, root: str = DEFAULT_SET_ROOT,
                          share: float = 0.05) -> DataFrame:
    """Per month, how many accepted uploads look like none of the known classes to the model.

    An upload is unknown if the model's highest class probability is below the
    limit that at most `share` of the validation images stay under. month, uploads,
    unknown, val_images and val_unknown (those validation images).
    """
    model, val = training_jobs.fit_fold(spark, data_dir, root)
    known = training.confidence(model, val).persist()
    limit, images = drift.low_limit(known, "confidence", share).first()
    below = F.count_if(F.col("confidence") < F.lit(limit))
    val_unknown = known.agg(below).first()[0]
    known.unpersist()
    val.unpersist()
    uploads = training.image_features(_accepted_uploads(spark, data_dir), keep=("month",))
    return training.confidence(model, uploads, "month").groupBy("month").agg(
        F.count("*").alias("uploads"), below.alias("unknown")).select(
        "*", F.lit(images).cast("long").alias("val_images"), F.lit(val_unknown).cast("long").alias("val_unknown"))


def training_pixel_stats(spark: SparkSession, data_dir: str, root: str = DEFAULT_SET_ROOT) -> DataFrame:
    """Per fold, the colour mean and standard deviation of its training images, to normalise pixels with.

    Every image weighs the same, whatever its size. fold, images, mean and std
    (red, green, blue).
    """
    values = drift.channel_means(_fold_files(spark, data_dir, root, "[0-9]+", "train"), "fold")
    mean = lambda c, i: F.avg(F.get(c, F.lit(i)))
    spread = lambda i: F.sqrt(F.greatest(mean("square", i) - F.pow(mean("mean", i), F.lit(2)), F.lit(0.0)))
    return values.groupBy("fold").agg(
        F.count("*").alias("images"), F.array(*[F.round(mean("mean", i), 6) for i in range(3)]).alias("mean"),
        F.array(*[F.round(spread(i), 6) for i in range(3)]).alias("std"))
