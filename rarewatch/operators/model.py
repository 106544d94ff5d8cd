"""Class-weighted boosted trees and the fitted scoring pipeline.

Training fits MLlib's boosted trees with a per-row weight column carrying the
positive-class weight. The fitted state (robust scaler, trees, optional isotonic
calibrator, threshold, version) is saved as one folder and loaded once for batch
or stream scoring; every scoring step is a column expression or an MLlib
transformer, so it needs no shuffle and runs on streams as well.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions.columns import finite_value
from rarewatch.operators import boosting
from rarewatch.operators.prepare import ScalerColumn, apply_robust_scaler, scaler_frame
from rarewatch.operators.validate import MissingColumns, missing_columns
from rarewatch.session import checkpointed

log = logging.getLogger("rarewatch")

WEIGHT = "__weight"
VECTOR = "__features"
PLACE = "__place"
#: Feature values that one task fits trees on: 800,000 rows of 30 features, 24 MB as bin numbers.
ONE_TASK = 24_000_000
#: Feature values per task where such a table's first tree and thresholds are found.
FIRST_TASK = 500_000


@dataclass(frozen=True)
class TreeSettings:
    """Boosting settings: trees, depth, learning rate, positive weight, row and feature sampling."""

    n_trees: int = 400
    depth: int = 4
    learning_rate: float = 0.05
    pos_weight: float = 24.0
    subsample: float = 0.8
    colsample: float = 0.8
    seed: int = 42
    max_bins: int = 256

    def with_(self, **kw) -> "TreeSettings":
        return TreeSettings(**{**asdict(self), **kw})


def with_weights(df: DataFrame, label: str, pos_weight: float) -> DataFrame:
    return df.withColumn(WEIGHT, F.when(F.col(label) == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0)))


def fit_partitions(values: int) -> int:
    """Partitions for fitting trees on so many feature values.

    Half of the growth of the data goes into more tasks and half into larger ones: starting a task
    takes longer than reading a few thousand rows, and each level of each tree starts all of them.
    """
    return max(1, math.ceil(math.sqrt(values / 250_000)))


def fit_trees(df: DataFrame, features: Sequence[str], label: str, settings: TreeSettings) -> GBTClassificationModel:
    """Fit class-weighted gradient-boosted trees.

    Row sampling depends on where a row lies, so rows are placed by a seeded hash of their values:
    the same rows give the same trees, however the input is partitioned or ordered and whatever
    the session's cores and shuffle partitions are. The placed rows are written first, so no job
    computes the plan that made them again.

    Up to ``ONE_TASK`` feature values, MLlib fits the first tree and one task the others (see ``boosting``).
    Larger tables take MLlib's distributed jobs for every tree, with lineage checkpointed every 10 trees.
    Node ids are not cached there: at depth 4 walking a tree per row is cheaper than the
    extra cached node-id data each round writes and checkpoints.
    """
    rows = with_weights(df.select(*features, label), label, settings.pos_weight)
    place = F.xxhash64(F.lit(settings.seed), *features, label)
    size = rows.agg(F.count("*").alias("rows"), F.sum(WEIGHT).alias("weight")).first()
    values = size["rows"] * len(features)
    small = values <= ONE_TASK
    parts = max(1, math.ceil(values / FIRST_TASK)) if small else fit_partitions(values)
    placed = rows.withColumn(PLACE, place).repartition(parts, PLACE)
    data = checkpointed(VectorAssembler(inputCols=list(features), outputCol=VECTOR).transform(
        placed.sortWithinPartitions(PLACE)).select(VECTOR, F.col(label).cast("double").alias(label), WEIGHT, PLACE))
    gbt = GBTClassifier(featuresCol=VECTOR, labelCol=label, weightCol=WEIGHT, maxIter=1 if small else settings.n_trees,
                        maxDepth=settings.depth, stepSize=settings.learning_rate,
                        subsamplingRate=settings.subsample, featureSubsetStrategy=str(settings.colsample),
                        seed=settings.seed, maxBins=settings.max_bins, cacheNodeIds=False, checkpointInterval=10)
    fitted = gbt.fit(data)
    if not small or settings.n_trees == 1:
        return fitted
    plain = data.select(vector_to_array(VECTOR).alias("values"), F.col(label).alias("label"), F.col(WEIGHT).alias("weight"),
                        F.col(PLACE).alias("place"))
    return boosting.add_trees(fitted, plain, n_rows=size["rows"], total_weight=size["weight"], **{
        k: v for k, v in asdict(settings).items() if k != "pos_weight"})


def filled(scaled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scaled features with 0, their median, in place of null and non-finite values."""
    return scaled.withColumns({f: F.coalesce(finite_value(F.col(f"`{f}`")), F.lit(0.0)) for f in features})


def side_by_side(df: DataFrame, pipelines: dict[str, "ScoringPipeline"], keep: Sequence[str]) -> DataFrame:
    """``keep`` and one probability column per pipeline, from one scan of unscaled rows.

    Every pipeline applies its own scaler to the values as they came.
    """
    features = list(dict.fromkeys(f for p in pipelines.values() for f in p.features))
    out = df.select(*keep, F.struct(*[F.col(f"`{f}`") for f in features]).alias("__values"))
    done = [*keep, "__values"]
    for name, pipeline in pipelines.items():
        own = out.select(*done, *[F.col(f"__values.`{f}`").alias(f) for f in pipeline.features])
        out, done = pipeline.probability(own, out=name), [*done, name]
    return out.select(*keep, *pipelines)


def positive_probability(model: GBTClassificationModel, df: DataFrame, features: Sequence[str],
                         out: str = "probability") -> DataFrame:
    """Adds the positive-class probability (logistic of twice the boosted margin)."""
    m = model.copy()
    m.setFeaturesCol(VECTOR)
    m.setProbabilityCol("__prob")
    m.setRawPredictionCol("__rawp")
    m.setPredictionCol("__pred")
    scored = m.transform(VectorAssembler(inputCols=list(features), outputCol=VECTOR).transform(df))
    return scored.withColumn(out, vector_to_array("__prob")[1]).drop(VECTOR, "__prob", "__rawp", "__pred")


def apply_knots(df: DataFrame, column: str, knots: Sequence[tuple[float, float]], out: str) -> DataFrame:
    """Piecewise-linear map through sorted knots (score, fitted), ends held, clipped to [0, 1].

    The knots are literals, so this works on streams and needs no join.
    """
    knots = sorted(knots)
    if not knots:
        return df.withColumn(out, F.col(column))
    xs = [float(k[0]) for k in knots]
    ys = [float(k[1]) for k in knots]
    splits = [-float("inf"), *xs, float("inf")]
    b = Bucketizer(splits=splits, inputCol=column, outputCol="__kb", handleInvalid="keep").transform(df)
    idx = F.col("__kb").cast("int")
    xa, ya = F.array(*[F.lit(x) for x in xs]), F.array(*[F.lit(y) for y in ys])
    lo_x, hi_x = F.element_at(xa, F.greatest(idx, F.lit(1))), F.element_at(xa, F.least(idx + 1, F.lit(len(xs))))
    lo_y, hi_y = F.element_at(ya, F.greatest(idx, F.lit(1))), F.element_at(ya, F.least(idx + 1, F.lit(len(xs))))
    x = F.col(column)
    val = (F.when(idx == 0, F.lit(ys[0])).when(idx >= len(xs), F.lit(ys[-1]))
           .when(hi_x == lo_x, lo_y).otherwise(lo_y + (hi_y - lo_y) * (x - lo_x) / (hi_x - lo_x)))
    return b.withColumn(out, F.least(F.greatest(val, F.lit(0.0)), F.lit(1.0))).drop("__kb")


@dataclass
class ScoringPipeline:
    """Fitted state for scoring: scaler, trees, optional calibrator knots, threshold and version."""

    features: tuple[str, ...]
    scaler: list[ScalerColumn]
    trees: GBTClassificationModel
    threshold: float
    version: str
    knots: list[tuple[float, float]] = field(default_factory=list)
    non_negative: tuple[str, ...] = ()
    fill_missing: bool = False  # read null and non-finite features as the column's middle, which scaling moves to 0

    def probability(self, df: DataFrame, out: str = "fraud_probability") -> DataFrame:
        """Order, scale and score rows; calibrated when knots exist. Fails naming missing feature columns."""
        missing = missing_columns(df, self.features)
        if missing:
            raise MissingColumns(missing)
        scaled = apply_robust_scaler(df, self.scaler)
        if self.fill_missing:
            scaled = filled(scaled, self.features)
        raw = positive_probability(self.trees, scaled, self.features, "__raw")
        if self.knots:
            return apply_knots(raw, "__raw", self.knots, out).drop("__raw")
        return raw.withColumnRenamed("__raw", out)

    def score(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """keep..., fraud_probability, threshold_used, is_fraud, model_version."""
        missing = missing_columns(df, self.features)
        if missing:
            raise MissingColumns(missing)
        p = self.probability(df.select(*keep, *self.features))
        return p.select(*keep, "fraud_probability", F.lit(self.threshold).alias("threshold_used"),
                        (F.col("fraud_probability") >= F.lit(self.threshold)).alias("is_fraud"),
                        F.lit(self.version).alias("model_version"))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.trees.write().overwrite().save(f"{path}/trees")
        scaler_frame(spark, self.scaler).coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
        spark.createDataFrame([(float(a), float(b)) for a, b in self.knots], "score double, fitted double") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/calibrator")
        meta = {"features": list(self.features), "threshold": self.threshold, "version": self.version,
                "non_negative": list(self.non_negative), "fill_missing": self.fill_missing}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScoringPipeline":
        meta = json.loads(spark.read.text(f"{path}/meta").collect()[0][0])
        scaler = [ScalerColumn(r["column"], r["median"], r["q1"], r["q3"])
                  for r in spark.read.parquet(f"{path}/scaler").collect()]
        knots = [(r["score"], r["fitted"]) for r in spark.read.parquet(f"{path}/calibrator").collect()]
        trees = boosting.load_model(spark, f"{path}/trees")
        return cls(tuple(meta["features"]), scaler, trees, float(meta["threshold"]), meta["version"], sorted(knots),
                   tuple(meta.get("non_negative", ())), meta.get("fill_missing", False))


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/meta").limit(1).collect()
        return True
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
