"""Jobs comparing finalist models on the held-out test set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import evaluation
from foldwise.plans import outputs
from foldwise.sources.class_lists import text_class_list, text_class_rows
from foldwise.sources.tables import read_table

DEFAULT_SET_ROOT = "/data/sets/platepics_4%_k5"


def _logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_logits")


def _class_names(spark: SparkSession, data_dir: str, set_root: str) -> DataFrame:
    return text_class_rows(read_table(spark, data_dir, "class_lists"), f"{set_root}/classes.txt")


def softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities per scored test image."""
    return evaluation.softmax(_logits(spark, data_dir))


def one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score and positive flag per scored image and class."""
    return evaluation.one_vs_rest(_logits(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest ROC points per model run and class."""
    return evaluation.roc_curve(_logits(spark, data_dir))


def class_auc(spark: SparkSession, data_dir: str, set_root: str = DEFAULT_SET_ROOT) -> DataFrame:
    """Exact one-vs-rest AUC per model run and class, with class names."""
    return evaluation.class_auc(_logits(spark, data_dir), _class_names(spark, data_dir, set_root))


def approx_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per model run and class within 0.005, for test sets too large to rank."""
    return evaluation.approx_class_auc(_logits(spark, data_dir))


def macro_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean defined class AUC per model run."""
    return evaluation.macro_auc(evaluation.class_auc(_logits(spark, data_dir)))


def best_model_by_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment the model run with the highest macro AUC."""
    macro = evaluation.macro_auc(evaluation.class_auc(_logits(spark, data_dir)))
    return evaluation.best_model_by_auc(macro, read_table(spark, data_dir, "runs")).drop("n_classes")


def evaluate_finalists(spark: SparkSession, data_dir: str, set_root: str = DEFAULT_SET_ROOT,
                       out_dir: str | None = None) -> DataFrame:
    """Per experiment the winning finalist by macro AUC. With `out_dir`, the
    AUC_<class>_<model> metric rows and the analysis tags for each
    experiment's ROC-analysis run are appended there as tracker tables."""
    runs = read_table(spark, data_dir, "runs")
    winners, aucs = evaluation.evaluate_finalists(_logits(spark, data_dir), runs,
                                                  _class_names(spark, data_dir, set_root))
    if out_dir is not None:
        metrics, tags = evaluation.roc_analysis_log(aucs, winners, runs)
        metrics.write.mode("append").parquet(f"{out_dir.rstrip('/')}/metric_log")
        tags.write.mode("append").parquet(f"{out_dir.rstrip('/')}/run_tags")
    return winners


def roc_auc_by_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro AUC of all finalists side by side, one row per experiment."""
    return evaluation.roc_auc_by_experiment(_logits(spark, data_dir), read_table(spark, data_dir, "runs"))


def winner_lead_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class by class, whether each experiment's winner really beats the other finalists."""
    return evaluation.winner_lead_by_class(_logits(spark, data_dir), read_table(spark, data_dir, "runs"))


def test_accuracy_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1 accuracy per model run and true class."""
    return evaluation.test_accuracy_by_class(_logits(spark, data_dir))


def row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy and top-1 hit per scored test image."""
    return evaluation.row_losses(_logits(spark, data_dir))


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-mean and row-mean loss and accuracy per model run."""
    return evaluation.epoch_metrics(evaluation.row_losses(_logits(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True label x top-1 prediction counts per model run."""
    return evaluation.confusion_matrix(_logits(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Top-1 confidence bins with accuracy per model run (reliability data)."""
    return evaluation.calibration_bins(_logits(spark, data_dir), bins)


def top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Indices of the k most probable classes per scored image."""
    return evaluation.top_k(_logits(spark, data_dir), k)


def predict_top1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely class and its probability per scored image."""
    return evaluation.predict_top1(_logits(spark, data_dir))


def label_predictions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top-k predictions named from the class list of the run's registered version."""
    return evaluation.label_predictions(_logits(spark, data_dir),
                                        read_table(spark, data_dir, "model_versions"), k)


def labelled_topk_from_logits(spark: SparkSession, data_dir: str, k: int = 5,
                              set_root: str = DEFAULT_SET_ROOT,
                              out_dir: str | None = None) -> DataFrame:
    """Serving-style labelled top-k for every scored test image; with
    `out_dir`, stored as a predictions table partitioned by run_id."""
    lists = text_class_list(read_table(spark, data_dir, "class_lists"), f"{set_root}/classes.txt")
    result = evaluation.labelled_topk(_logits(spark, data_dir), lists, k)
    if out_dir is not None:
        path = outputs.write_parquet(result, f"{out_dir.rstrip('/')}/predictions", "run_id")
        return spark.read.parquet(path).select(result.columns)
    return result
