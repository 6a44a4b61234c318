"""Jobs over the experiment tracker: run tables, curves, reports, selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import repeats, selection, tracking
from foldwise.plans import outputs
from foldwise.sources.tables import read_table


def _runs_and_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "metric_log")


def finished_runs(spark: SparkSession, data_dir: str,
                  experiment_name: str | None = None) -> DataFrame:
    """One wide row per finished run with tags and last metric values."""
    return tracking.finished_runs(*_runs_and_log(spark, data_dir), experiment_name)


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and epoch the train/val loss and accuracy."""
    return tracking.learning_curves(*_runs_and_log(spark, data_dir))


def compare_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ConvNetA and ConvNetB curves aligned by experiment, config, fold and epoch."""
    return tracking.compare_curves(*_runs_and_log(spark, data_dir))


def run_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment run counts by status and flags of incomplete grid runs."""
    return tracking.run_status_report(*_runs_and_log(spark, data_dir))


def training_cost_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and training time per experiment, architecture and config."""
    return tracking.training_cost_by_config(*_runs_and_log(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate val_acc quartiles per architecture and config."""
    return tracking.approx_metric_quantiles(*_runs_and_log(spark, data_dir))


def ingest_run_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean metric log; with `out_dir`, also stores it (partitioned by
    experiment) and the quarantined rows of unknown runs as new versions of
    two tables, so a rerun over the same input adds an identical version and
    the newest version never changes in content."""
    clean, quarantine = tracking.ingest_run_log(*_runs_and_log(spark, data_dir))
    if out_dir is not None:
        out = out_dir.rstrip("/")
        path = outputs.write_parquet(clean, f"{out}/metric_log_clean", "experiment_name")
        outputs.write_parquet(quarantine, f"{out}/metric_log_quarantine")
        return clean.sparkSession.read.parquet(path).select(clean.columns)
    return clean


def drop_overfit_runs(spark: SparkSession, data_dir: str, threshold: float = 0.25) -> DataFrame:
    """Finished runs whose train/val loss gap is within the threshold."""
    return selection.drop_overfit_runs(finished_runs(spark, data_dir), threshold)


def average_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold-averaged validation loss and accuracy per experiment and config."""
    return selection.average_folds(drop_overfit_runs(spark, data_dir))


def score_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations scored by min-max scaled accuracy (0.7) and loss (0.3)."""
    return selection.score_configs(average_folds(spark, data_dir))


def best_config_per_architecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-scoring configuration per experiment and architecture."""
    return selection.best_config_per_architecture(score_configs(spark, data_dir))


def best_run_per_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each winning configuration's best run with parsed hyperparameters."""
    runs, log = _runs_and_log(spark, data_dir)
    best = selection.best_config_per_architecture(selection.score_configs(
        selection.average_folds(selection.drop_overfit_runs(tracking.finished_runs(runs, log)))))
    return selection.best_run_per_config(best, tracking.run_metrics(runs, log))


def select_finalists(spark: SparkSession, data_dir: str,
                     experiment_name: str | None = None) -> DataFrame:
    """The flagship selection job: best config and run per experiment and architecture."""
    return selection.select_finalists(*_runs_and_log(spark, data_dir),
                                      experiment_name=experiment_name)


def config_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Architecture/config pairs ranked across experiments of each data set."""
    return selection.config_leaderboard(average_folds(spark, data_dir))


def reproducibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether runs with the same data set, settings and seed log the same curves."""
    return repeats.reproducibility_report(*_runs_and_log(spark, data_dir))
