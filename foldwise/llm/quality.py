"""Quality scores of texts from random Fourier features and ridge regression.

Statistics of each whole text (shares of character classes, word and line
shapes, repetition) are standardised and mapped to random cosines, whose inner
products approximate a Gaussian kernel. Partitions sum their parts of the
normal equations, one small ridge system is solved, and isotonic regression on
rows set apart turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.support import key_and_text, prepare, slices, stored
from foldwise.sources.tables import read_table

COSINES = 384
WIDTH = 5.0  # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1e-3
# At most about so many labelled rows, picked by a hash of their id, are fitted.
FIT_ROWS = 200_000
CUTOFF = 0.3
HELD_OUT_PARTS = 5

_CLASSES = {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58),
            "space": (32, 9), "line": (10, 13), "stop": b".,;:?'\"-()", "bar": b"|",
            "bang": b"!", "mark": b"#$%&*@^~=+<>{}[]\\/_`", "other": range(128, 256)}
_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _i, _codes in enumerate(_CLASSES.values()):
    _CLASS[list(_codes)] = _i
N_STATS = len(_CLASSES) + 9


def statistics(text: bytes) -> np.ndarray:
    """Statistics of one UTF-8 text; all zero when it is empty."""
    out = np.zeros(N_STATS)
    if not text:
        return out
    codes = np.frombuffer(text, np.uint8)
    counts = np.bincount(_CLASS[codes], minlength=len(_CLASSES) + 1)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    symbols = _CLASS[codes]
    marked = np.isin(symbols, (6, 7, 8))
    runs = np.count_nonzero(marked[1:] & marked[:-1])
    k = len(_CLASSES)
    out[:k] = np.sqrt(counts[:k] / len(codes))
    out[k:] = (np.log1p(len(codes)), len(text) / n, len(set(words)) / n,
               np.log1p(n / len(lines)), len(set(lines)) / len(lines), np.sqrt(runs / n),
               np.sqrt(sum(w.isupper() for w in words) / n),
               np.sqrt(sum(len(w) <= 3 for w in words) / n), max(map(len, words), default=0) ** 0.5)
    return out


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and stats (array of double) of every text; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                stats = np.concatenate([statistics(t) for t in texts])
                ends = np.arange(0, len(stats) + 1, N_STATS, dtype=np.int32)
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(stats))], names=["doc_id", "stats"])

    prepare(docs.sparkSession)
    return key_and_text(docs, id_col, text_col, missing="").mapInArrow(
        run, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    """A fitted scorer; small enough to travel with each task."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def cosines(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, x, np.ones((len(x), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.cosines(stats) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1; a hundredth of the raw score keeps their order strict."""
        raw = self.raw(stats)
        return 0.99 * np.interp(raw, self.knots, self.levels) + 0.01 * np.clip(raw / 2 + 0.25, 0, 1)


def fit_quality(labelled: DataFrame, seed: int = 5, fit_rows: int = FIT_ROWS) -> QualityModel | None:
    """Fit on rows of (doc_id, stats, label); rows with a null in them are left out. None without rows.

    One row in four, by a hash of the id, only calibrates. More than
    `fit_rows` rows are thinned by that hash to about as many.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import IsotonicRegression

    rows = labelled.dropna(subset=["doc_id", "stats", "label"])
    total = rows.count()
    if not total:
        return None
    pick = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20))
    rows = stored(rows.where(pick < (1 << 20) * min(1.0, fit_rows / total)).select(
        "stats", F.col("label").cast("double").alias("label"), (pick % 4 == 0).alias("calibrates")),
        "quality-rows")
    spread = rows.select(F.posexplode("stats")).groupBy("pos").agg(
        F.avg("col").alias("mean"), F.stddev_pop("col").alias("scale")).orderBy("pos").collect()
    rng = np.random.default_rng(seed)
    mean = np.array([r["mean"] for r in spread])
    model = QualityModel(mean, np.array([r["scale"] or 1.0 for r in spread]),
                         rng.normal(size=(len(mean), COSINES)) / WIDTH,
                         rng.uniform(0, 2 * np.pi, COSINES), np.zeros(0), np.zeros(0), np.zeros(0))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((COSINES + len(mean) + 1, COSINES + len(mean) + 2))
        for batch in batches:
            if len(batch):
                z = model.cosines(np.stack(batch["stats"].to_numpy()))
                total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        yield pd.DataFrame({"part": [total.tobytes()]})

    # The fitted rows are bounded, so a few partial sums reach the driver.
    parts = (rows.where(~F.col("calibrates") | F.lit(total < 20)).select("stats", "label")
             .coalesce(8).mapInPandas(sums, "part binary").collect())
    size = COSINES + len(mean) + 1
    whole = sum(np.frombuffer(p["part"]).reshape(size, size + 1) for p in parts)
    gram, target = whole[:, :size], whole[:, size]
    model.weights = np.linalg.solve(gram + RIDGE * gram[-1, -1] * np.eye(size) / size, target)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"raw": model.raw(np.stack(batch["stats"].to_numpy())),
                                    "label": batch["label"]})

    held = rows.where(F.col("calibrates") | F.lit(total < 20)).select("stats", "label")
    scored = VectorAssembler(inputCols=["raw"], outputCol="features").transform(
        held.mapInPandas(score, "raw double, label double"))
    fitted = IsotonicRegression(labelCol="label").fit(scored)
    model.knots, model.levels = fitted.boundaries.toArray(), fitted.predictions.toArray()
    return model


def score_quality(stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and score of every row of `text_statistics`; without a model all score 0.5."""
    if model is None:
        return stats.select("doc_id", F.lit(0.5).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table = batch.column("stats").flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.record_batch([batch.column("doc_id"), pa.array(model.scores(table))],
                                      names=["doc_id", "score"])

    return stats.mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from fitting: a fifth, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_PARTS == 0


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score of every document; labels (doc_id, quality) teach the scorer.

    Only labels outside the held-out fifth are used. Rows of `labels` with
    nulls, or for unknown documents, teach nothing; without any other, all
    documents score 0.5. Null and empty texts get a score as well, texts of any
    length are read whole, and repeated rows are scored each. An empty table gives no rows.
    """
    stats = stored(text_statistics(docs), "quality-stats")
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return score_quality(stats, fit_quality(stats.join(known, "doc_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    scored = scored_documents(read_table(spark, data_dir, "documents"),
                              read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
