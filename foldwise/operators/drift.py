"""Pixel statistics of images, and how far two sets of values lie apart."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from foldwise.functions.codecs import read_image
from foldwise.operators import ranking
from foldwise.session import ship_package
from foldwise.sources.image_folder import readable_images

VALUE_RANGES = 1024


@F.pandas_udf(T.StructType([T.StructField(n, T.ArrayType(T.DoubleType())) for n in ("mean", "square")]))
def _channels(content: pd.Series) -> pd.DataFrame:
    """Mean and mean square of each colour channel from 0 to 1; null if the bytes don't decode."""
    rows = []
    for data in content:
        image = read_image(data)
        if image is None or not image[3].size:
            rows.append((None, None))
            continue
        values = image[3].reshape(-1, 3) / 255.0
        rows.append((values.mean(axis=0), np.square(values).mean(axis=0)))
    return pd.DataFrame(rows, columns=["mean", "square"])


def channel_means(files: DataFrame, *keep: str) -> DataFrame:
    """`keep`, mean and square (one value per channel) of each image of `files` that decodes."""
    ship_package(files.sparkSession)
    rows = readable_images(files).select(*keep, _channels.asNondeterministic()("readable").alias("c"))
    return rows.select(*keep, "c.*").where(F.col("mean").isNotNull())


def brightness(files: DataFrame, *keep: str) -> DataFrame:
    """`keep` and the mean of all colour values of each decodable image, to 9 decimals."""
    mean = F.aggregate("mean", F.lit(0.0), lambda a, b: a + b) / 3
    return channel_means(files, *keep).select(*keep, F.round(mean, 9).alias("brightness"))


def largest_gap(values: DataFrame, reference: DataFrame, by: str, value: str) -> DataFrame:
    """`by` and drift: the largest difference between a group's distribution and the reference's.

    That is the difference of the shares of values up to some point. It is
    largest at a value of the group or just below one, so the reference's running
    share is needed there only. Both running shares come from totals of value
    ranges, and no task sorts a whole group. Values lie between 0 and 1; without
    reference values drift is null.
    """
    spread = F.floor(F.col(value) * VALUE_RANGES)
    total = reference.count()
    counts = values.groupBy(by, value).agg(F.count("*").alias("n"))
    known = reference.groupBy(value).agg(F.count("*").alias("held"))
    points = counts.select(value, F.lit(0).cast("long").alias("held")).distinct().unionByName(known)
    points = points.groupBy(value).agg(F.sum("held").alias("held"))
    behind = ranking.running_totals(points.withColumn("own", F.col("held")), [], [F.col(value)],
                                    {"held": F.col("held")}, spread)
    shares = ranking.running_totals(counts.withColumn("own_n", F.col("n")), [by], [F.col(value)],
                                    {"n": F.col("n")}, spread, group_totals=True)
    at = F.abs(F.col("n") / F.col("n_total") - F.col("held") / F.lit(total))
    below = F.abs((F.col("n") - F.col("own_n")) / F.col("n_total") - (F.col("held") - F.col("own")) / F.lit(total))
    gap = F.greatest(at, below) if total else F.lit(None).cast("double")
    return shares.join(behind, value).groupBy(by).agg(F.max(gap).alias("drift"))


def low_limit(values: DataFrame, value: str, share: float) -> DataFrame:
    """One row: the largest value with at most `share` of all rows strictly below it (limit), and rows.

    Values lie between 0 and 1. No task sorts them all.
    """
    counts = values.groupBy(value).agg(F.count("*").alias("own"))
    upto = ranking.running_totals(counts, [], [F.col(value)], {"n": F.col("own")},
                                  F.floor(F.col(value) * VALUE_RANGES), group_totals=True)
    few = F.col("n") - F.col("own") <= F.lit(share) * F.col("n_total")
    return upto.agg(F.max(F.when(few, F.col(value))).alias("limit"), F.sum("own").alias("rows"))
