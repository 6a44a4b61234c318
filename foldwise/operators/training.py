"""Distributed classifier training over image features.

Images become small fixed-size colour features (decode, bilinear resize,
scale to [0, 1]) and a multilayer perceptron with 2 or 3 sigmoid hidden
layers is fitted by MLlib, which computes every L-BFGS gradient as one
distributed pass (tree aggregation) over the cached features. An epoch is a
fixed number of L-BFGS iterations; each epoch warm-starts from the previous
weights, so train and validation metrics can be measured after every epoch.
The learning rate says how much of each epoch's move is taken. Convolutional
networks and the Adam optimiser have no MLlib counterpart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.ml.functions import array_to_vector, vector_to_array
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from foldwise.functions import arrays
from foldwise.functions import pixels as px
from foldwise.functions.codecs import read_image
from foldwise.session import ship_package
from foldwise.sources.image_folder import readable_images

INPUT_SIZE = 64
POOL = 8
FEATURE_SIZE = INPUT_SIZE // POOL
ITERATIONS_PER_EPOCH = 5
FULL_STEP_RATE = 0.001  # learning rate at which an epoch's whole move is taken
PROB_FLOOR = 1e-12
ROWS_PER_TASK = 8192  # of features, in each pass of an iteration


def pooled_features(size: int = INPUT_SIZE, pool: int = POOL):
    """A pandas UDF: image bytes -> the image resized to size x size
    (bilinear), scaled to [0, 1] and averaged over pool x pool blocks,
    channels last; NULL when the bytes do not decode. One Python pass."""
    cells = size // pool

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(content: pd.Series) -> pd.Series:
        out = []
        for data in content:
            got = read_image(data)
            if got is None:
                out.append(None)
                continue
            res = px.resize(got[3], size, "bilinear") / 255.0
            out.append(res.reshape(cells, pool, cells, pool, 3).mean(axis=(1, 3)).reshape(-1))
        return pd.Series(out)

    return run.asNondeterministic()


def image_features(files: DataFrame, size: int = INPUT_SIZE, pool: int = POOL,
                   keep: tuple[str, ...] = ("path", "label")) -> DataFrame:
    """`keep` and features for decodable files: the size x size image
    pooled to (size / pool)^2 x 3 values in [0, 1]."""
    ship_package(files.sparkSession)
    feats = readable_images(files).select(*keep, pooled_features(size, pool)("readable").alias("f"))
    return feats.filter(F.col("f").isNotNull()).select(*keep, array_to_vector("f").alias("features"))


def expand_grid(spark, architectures: dict[str, int], hidden_units, learning_rates,
                folds: list[int]) -> DataFrame:
    """One row per grid cell and fold: architecture, depth, hu, lr (as written),
    fold, config 'hu=<h>,lr=<lr>', model_name '<arch>_hu<h>_lr<lr>' and
    run_name '<model_name>_fold<i>'. Built by successive explodes, so the
    product needs no join."""
    arch = F.array(*[F.struct(F.lit(a).alias("architecture"), F.lit(d).alias("depth"))
                     for a, d in architectures.items()])
    grid = (spark.range(1)
            .select(F.explode(arch).alias("a"))
            .select("a.*", F.explode(F.array(*[F.lit(int(h)) for h in hidden_units])).alias("hu"))
            .select("*", F.explode(F.array(*[F.lit(str(r)) for r in learning_rates])).alias("lr"))
            .select("*", F.explode(F.array(*[F.lit(int(f)) for f in folds])).alias("fold")))
    model = F.concat(F.col("architecture"), F.lit("_hu"), F.col("hu").cast("string"), F.lit("_lr"), F.col("lr"))
    return grid.select("architecture", "depth", "hu", "lr", "fold",
                       F.concat(F.lit("hu="), F.col("hu").cast("string"), F.lit(",lr="), F.col("lr")).alias("config"),
                       model.alias("model_name"),
                       F.concat(model, F.lit("_fold"), F.col("fold").cast("string")).alias("run_name"))


RUN_NAME = r"^(.+)_hu([^_]+)_lr([^_]+)_fold([0-9]+)$"
DEFAULT_EPOCHS = 10


def open_cells(runs: DataFrame) -> DataFrame:
    """The grid cells and folds of each experiment that no finished run covers.

    The grid of an experiment is every combination of the architectures, widths,
    rates and folds in its run names. Columns as in `expand_grid`, with the
    experiment's id and name and its epochs: the highest number in its runs'
    params, or 10.
    """
    parts = {"architecture": 1, "hu": 2, "lr": 3, "fold": 4}
    grid = runs.where(F.col("run_name").rlike(RUN_NAME)).select(
        "experiment_id", "experiment_name", "run_name", "status",
        F.col("params")["epochs"].try_cast("int").alias("epochs"),
        *[F.regexp_extract("run_name", RUN_NAME, i).alias(p) for p, i in parts.items()])
    cells = grid.groupBy("experiment_name").agg(
        F.min("experiment_id").alias("experiment_id"),
        F.coalesce(F.max("epochs"), F.lit(DEFAULT_EPOCHS)).alias("epochs"),
        *[F.collect_set(p).alias(p) for p in parts])
    for part in parts:
        cells = cells.withColumn(part, F.explode(part))
    model = F.concat("architecture", F.lit("_hu"), "hu", F.lit("_lr"), "lr")
    named = cells.select("*", model.alias("model_name"), F.concat(model, F.lit("_fold"), "fold").alias("run_name"),
                         F.concat(F.lit("hu="), "hu", F.lit(",lr="), "lr").alias("config"))
    finished = grid.where(F.col("status") == "FINISHED").select("experiment_name", "run_name")
    return named.join(finished, ["experiment_name", "run_name"], "left_anti").withColumns(
        {"hu": F.col("hu").cast("int"), "fold": F.col("fold").cast("int")})


def mlp_layers(n_features: int, hidden_layers: int, width: int, n_classes: int) -> list[int]:
    return [n_features] + [width] * hidden_layers + [n_classes]


def score(model: MultilayerPerceptronClassificationModel, features: DataFrame) -> DataFrame:
    """(path, label, probs, predicted); predicted is the lowest index of the largest probability."""
    out = model.transform(features).select("path", "label", vector_to_array("probability").alias("probs"))
    return out.select("path", "label", "probs", arrays.argmax("probs").alias("predicted"))


def confidence(model: MultilayerPerceptronClassificationModel, features: DataFrame, *keep: str) -> DataFrame:
    """`keep` and the highest class probability of each row."""
    return model.transform(features).select(
        *keep, F.array_max(vector_to_array("probability")).alias("confidence"))


@dataclass
class EpochLog:
    """Per-epoch train/val loss and accuracy of one fit."""
    train_loss: list[float] = field(default_factory=list)
    train_acc: list[float] = field(default_factory=list)
    val_loss: list[float] = field(default_factory=list)
    val_acc: list[float] = field(default_factory=list)

    def upto(self, epochs: int) -> EpochLog:
        """The log of a fit that stops after so many epochs."""
        return EpochLog(*(values[:epochs] for values in (self.train_loss, self.train_acc, self.val_loss, self.val_acc)))


def blank_row(spark: SparkSession, n_features: int) -> DataFrame:
    """One labelled row of zeros."""
    return spark.range(0, 1, 1, 1).select(
        F.lit(0.0).alias("label"), array_to_vector(F.array_repeat(F.lit(0.0), n_features)).alias("features"))


def model_with_weights(blank: DataFrame, layers: list[int], weights) -> MultilayerPerceptronClassificationModel:
    """A model with given weights. It takes no iterations, so any row will do to make it."""
    return MultilayerPerceptronClassifier(layers=layers, maxIter=0, initialWeights=Vectors.dense(weights)).fit(blank)


def epoch_models(train: DataFrame, layers: list[int], epochs: int = 10, seed: int = 42,
                 iterations_per_epoch: int = ITERATIONS_PER_EPOCH, learning_rate: float = FULL_STEP_RATE
                 ) -> list[MultilayerPerceptronClassificationModel]:
    """The model after each epoch of one fit.

    The first epoch sets the weights. Each later one moves them by a share of
    the way to its L-BFGS result: learning_rate / FULL_STEP_RATE, 1 at most.

    `train` rows need a non-NULL label below layers[-1]; features are cached
    by the caller.
    """
    models = []
    share = min(1.0, learning_rate / FULL_STEP_RATE)
    labelled, blank = _labelled(train), blank_row(train.sparkSession, layers[0])
    for _ in range(epochs):
        est = MultilayerPerceptronClassifier(layers=layers, maxIter=iterations_per_epoch, seed=seed,
                                             blockSize=128)
        if models:
            est = est.setInitialWeights(models[-1].weights)
        model = est.fit(labelled)
        if models and share < 1:
            old, new = models[-1].weights.toArray(), model.weights.toArray()
            model = model_with_weights(blank, layers, old + share * (new - old))
        models.append(model)
    return models


def _labelled(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))


def epoch_log(models: list[MultilayerPerceptronClassificationModel], train: DataFrame,
              val: DataFrame | None) -> EpochLog:
    """Loss and accuracy of each epoch's model on both sets, from one pass over them."""
    log = EpochLog()
    both = _labelled(train).select("label", "features", F.lit("train").alias("_set"))
    if val is not None:
        both = both.unionByName(_labelled(val).select("label", "features", F.lit("val").alias("_set")))
    for i, model in enumerate(models):
        both = model.transform(both, {model.rawPredictionCol: "", model.predictionCol: "",
                                      model.probabilityCol: f"_p{i}"})
    probs = both.select("_set", "label", *[vector_to_array(f"_p{i}").alias(f"_p{i}") for i in range(len(models))])
    measures = []
    for i in range(len(models)):
        p = F.get(F.col(f"_p{i}"), F.col("label").cast("int"))
        measures += [F.avg(-F.log(F.greatest(p, F.lit(PROB_FLOOR)))).alias(f"loss{i}"),
                     F.avg((arrays.argmax(f"_p{i}") == F.col("label")).cast("double")).alias(f"acc{i}")]
    got = {r["_set"]: r for r in probs.groupBy("_set").agg(*measures).collect()} if models else {}
    for name in ("train", "val"):
        r = got.get(name)
        getattr(log, f"{name}_loss").extend(None if r is None else r[f"loss{i}"] for i in range(len(models)))
        getattr(log, f"{name}_acc").extend(None if r is None else r[f"acc{i}"] for i in range(len(models)))
    return log


def fit_epochs(train: DataFrame, val: DataFrame | None, layers: list[int], epochs: int = 10,
               seed: int = 42, iterations_per_epoch: int = ITERATIONS_PER_EPOCH,
               learning_rate: float = FULL_STEP_RATE
               ) -> tuple[MultilayerPerceptronClassificationModel, EpochLog]:
    """Fit an MLP epoch by epoch (see `epoch_models`), and measure both sets after each epoch."""
    models = epoch_models(train, layers, epochs, seed, iterations_per_epoch, learning_rate)
    return models[-1] if models else None, epoch_log(models, train, val)


def cache_features(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Keep features in executor memory (spilling to disk) for the iterations;
    lost blocks are recomputed from the image bytes.

    Every iteration runs a task per partition. With `rows`, about how many there
    are, features are packed into so few partitions that the tasks are worth it.
    """
    if rows is not None:
        df = df.repartition(max(1, -(-rows // ROWS_PER_TASK)))
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def mlp_parameters(model: MultilayerPerceptronClassificationModel) -> list[tuple]:
    """(W as in x out nested lists, b) per layer, from MLlib's flat weights
    (each layer stores its out x in matrix column by column, then its bias)."""
    import numpy as np

    w = np.asarray(model.weights.toArray())
    layers = model.getLayers()
    out, pos = [], 0
    for n_in, n_out in zip(layers[:-1], layers[1:]):
        mat = w[pos:pos + n_in * n_out].reshape(n_in, n_out)
        pos += n_in * n_out
        bias = w[pos:pos + n_out]
        pos += n_out
        out.append((mat, bias))
    return out
