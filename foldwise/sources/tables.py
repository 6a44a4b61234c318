"""The input tables, read from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.session import path_exists

# The workflow's own tables and what each holds.
TABLES = {
    "image_files": "file listing of the photo collection and split sets (path, bytes)",
    "class_lists": "class dictionary files: classes.txt and labels.json",
    "runs": "experiment tracker runs with tags and params",
    "metric_log": "logged metric values per run, key and step",
    "test_logits": "finalist model outputs on held-out test images",
    "model_versions": "registered model versions",
    "alias_events": "append-only alias changes of registered models",
    "requests": "serving uploads",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of `data_dir`, stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def continued_table(spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """A table with the rows that earlier jobs appended under `out_dir`,
    so that a job goes on from where the last one stopped."""
    table = read_table(spark, data_dir, name)
    added = f"{out_dir.rstrip('/')}/{name}" if out_dir is not None else None
    if added is None or not path_exists(spark, added):
        return table
    return table.unionByName(spark.read.schema(table.schema).parquet(added))
