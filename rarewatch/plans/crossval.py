"""Cross-validation: every row scored once by a model that never saw it, and the decisions that rest on it.

Each fold's scaler, trees and threshold come from the other folds only. Fitted folds are saved as they
finish, so a job that is started again fits only what is missing.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions.columns import at_or_above, ratio
from rarewatch.operators import metrics, model, prepare
from rarewatch.plans import training
from rarewatch.plans.preparation import distinct_rows
from rarewatch.profiles import CARD, CREDIT, Profile
from rarewatch.sources.tables import load

log = logging.getLogger("rarewatch")

FOLDS = 5
#: Share of each class outside a fold that chooses the threshold instead of fitting trees.
THRESHOLD_SHARE = 0.15


def fit_fold(rows: DataFrame, fold: int, profile: Profile, settings: model.TreeSettings, *, own_weight: bool,
             seed: int = 42) -> model.ScoringPipeline:
    """A pipeline from the rows outside ``fold``; with ``own_weight`` positives weigh as much as negatives in them."""
    outside = prepare.per_class_sample(rows.where(F.col("fold") != fold), profile.label, profile.key, THRESHOLD_SHARE,
                                       seed=seed, salt=5, out="held")
    outside = outside.withColumn("split", F.when(F.col("held"), "val").otherwise("train"))
    train = outside.where("split = 'train'")
    if own_weight:
        settings = settings.with_(pos_weight=training.class_weight(train, profile.label))
    scaler = prepare.fit_robust_scaler(train, profile.scaled)
    return training.fit_pipeline(prepare.apply_robust_scaler(outside, scaler), profile, scaler, settings)[0]


def scored_out_of_fold(df: DataFrame, profile: Profile, settings: model.TreeSettings, folder: str, *,
                       own_weight: bool = False, extra: dict[str, Column] | None = None) -> DataFrame:
    """The valid, distinct rows of ``df``: fold, key, label, score, and the threshold of their fold.

    Rows, fitted folds and scores are written below ``folder``. ``extra`` adds columns computed from the
    unscaled row.
    """
    spark = df.sparkSession
    missing = [f for f in range(FOLDS) if not model.exists(spark, f"{folder}/fold={f}")]
    if missing:
        rows, _ = distinct_rows(df, profile)
        prepare.assign_folds(rows, profile.label, profile.key, FOLDS).write.mode("overwrite").parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    def fit(fold: int) -> None:
        fit_fold(rows, fold, profile, settings, own_weight=own_weight).save(f"{folder}/fold={fold}")

    with ThreadPoolExecutor(FOLDS) as pool:
        list(pool.map(fit, missing))
    extra = extra or {}
    parts = []
    for fold in range(FOLDS):
        pipeline = model.ScoringPipeline.load(spark, f"{folder}/fold={fold}")
        own = rows.where(F.col("fold") == fold).withColumns({"label": F.col(profile.label), **extra})
        parts.append(training.score_frame(pipeline, own, ["fold", profile.key, "label", *extra]).select(
            "fold", profile.key, "label", "score", F.lit(pipeline.threshold).alias("threshold"), *extra))
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")


def fold_metrics(scored: DataFrame) -> DataFrame:
    """The standard metric row of every fold at its own threshold."""
    limits = scored.select("fold", "threshold").distinct()
    return metrics.metric_suite(scored.drop("threshold"), limits, ["fold"], threshold_keys=["fold"]).select(
        "fold", *metrics.METRIC_NAMES)


def gate_on_means(by_fold: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target metric: folds with a value, their mean and sample deviation, and whether the mean reaches the target."""
    values = by_fold.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                                for m in metrics.METRIC_NAMES])).alias("m")).select("m.*")
    means = values.groupBy("metric").agg(F.count("value").cast("int").alias("folds"), F.avg("value").alias("mean_value"),
                                         F.stddev_samp("value").alias("stddev_value"))
    return targets.dropDuplicates(["metric"]).join(means, "metric", "left").select(
        "metric", F.coalesce("folds", F.lit(0)).alias("folds"), "mean_value", "stddev_value", "target",
        F.coalesce(F.col("mean_value") >= F.col("target"), F.lit(False)).alias("passed"))


def cross_validated_gate(spark: SparkSession, tables: str, settings: model.TreeSettings | None = None) -> DataFrame:
    """Gate the card model on its mean metrics over five folds: one holdout has too few positives to trust."""
    settings = settings or model.TreeSettings()
    folder = training.cache_folder(spark, tables, "card-folds", ["card_txn"], settings=asdict(settings))
    scored = scored_out_of_fold(load(spark, tables, "card_txn"), CARD, settings, folder)
    fold_metrics(scored).write.mode("overwrite").parquet(f"{folder}/metrics")
    by_fold = spark.read.parquet(f"{folder}/metrics")
    for r in by_fold.orderBy("fold").collect():
        log.info("card fold %d: %s", r["fold"], r.asDict())
    targets = load(spark, tables, "metric_targets").where(F.col("dataset") == CARD.name).select("metric", "target")
    return gate_on_means(by_fold, targets).select("metric", F.lit(scored.count()).cast("bigint").alias("n_rows"), "folds",
                                                  "mean_value", "stddev_value", "target", "passed")


#: Protected attributes of a credit account and the columns that hold their codes; x5 is the age in years.
ATTRIBUTES = {"sex": "x2", "education": "x3", "marital_status": "x4", "age": "x5"}


def attribute_groups() -> Column:
    """The (attribute, group_value) pairs of a credit account; ages are grouped by decade."""
    values = {name: F.col(column) for name, column in ATTRIBUTES.items()}
    values["age"] = F.floor(values["age"] / 10) * 10
    return F.array(*[F.struct(F.lit(name).alias("attribute"), value.cast("double").alias("group_value"))
                     for name, value in values.items()])


def group_rates(scored: DataFrame, groups: str = "groups") -> DataFrame:
    """Per attribute and group: rows, defaults, and how often people are flagged, caught and wrongly flagged.

    ``groups`` is an array of (attribute, group_value); rates over no rows are null.
    """
    flag, bad = at_or_above("score", "threshold"), F.col("label") == 1
    long = scored.select(flag.alias("flag"), bad.alias("bad"), F.explode(groups).alias("g")).select("flag", "bad", "g.*")
    c = long.groupBy("attribute", "group_value").agg(
        F.count("*").alias("n_rows"), F.count_if("bad").alias("n_defaults"), F.count_if("flag").alias("flagged"),
        F.count_if(F.col("flag") & F.col("bad")).alias("caught"))
    return c.select("attribute", "group_value", "n_rows", "n_defaults", ratio(F.col("flagged"), F.col("n_rows")).alias("flagged_rate"),
                    ratio(F.col("caught"), F.col("n_defaults")).alias("recall"),
                    ratio(F.col("flagged") - F.col("caught"), F.col("n_rows") - F.col("n_defaults")).alias("false_alarm_rate"))


def default_model_fairness(spark: SparkSession, tables: str, settings: model.TreeSettings | None = None) -> DataFrame:
    """Does the credit-default model treat people alike? Rates by sex, education, marital status and age."""
    settings = settings or model.TreeSettings()
    folder = training.cache_folder(spark, tables, "credit-folds", ["credit_default"], settings=asdict(settings))
    scored = scored_out_of_fold(training.credit_input(spark, tables), CREDIT, settings, folder, own_weight=True,
                                extra={"groups": attribute_groups()})
    return group_rates(scored)
