"""Job outputs as versioned folders: every run adds a new version and
deletes nothing; readers take the newest complete version."""

from __future__ import annotations

import os
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from foldwise.session import local_path


def new_version(table: str) -> str:
    """A fresh version folder under `table` (names sort by creation time)."""
    return f"{table.rstrip('/')}/version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    w = df.write.mode("errorifexists")
    return w.partitionBy(*partition_by) if partition_by else w


def write_parquet(df: DataFrame, table: str, *partition_by: str) -> str:
    """Write `df` as a new version of `table`; return the version folder."""
    path = new_version(table)
    writer(df, *partition_by).parquet(path)
    return path


def latest_parquet(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a table written by `write_parquet`."""
    local = local_path(table)
    if local is not None:
        names = sorted(n for n in os.listdir(local)
                       if n.startswith("version=") and os.path.exists(os.path.join(local, n, "_SUCCESS")))
    else:
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(table)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(s.getPath().getName() for s in fs.listStatus(root)
                       if s.getPath().getName().startswith("version=")
                       and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    if not names:
        raise FileNotFoundError(f"no complete version under {table}")
    return spark.read.parquet(f"{table.rstrip('/')}/{names[-1]}")


def unfold_partitions(spark: SparkSession, written: str, folder: str) -> None:
    """Give the `column=value` folders just written under `written` the place
    `folder`/value, where a slash in the value makes a folder below another."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(written)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if "=" in name:
            target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{unquote(name.split('=', 1)[1])}")
            fs.mkdirs(target.getParent())
            if not fs.rename(status.getPath(), target):
                raise OSError(f"cannot move {status.getPath()} to {target}")
