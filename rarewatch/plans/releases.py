"""Jobs that take a model from raw tables to a decision: train forward in time, retrain, release, triage.

Fitted pipelines are saved and found again by later sessions, as in ``training``; every job here
scores with the saved model and never refits it.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.operators import metrics, model, ordered, prepare, validate
from rarewatch.plans import ingest, training
from rarewatch.plans.evaluation import GateFailed
from rarewatch.plans.preparation import split_rows
from rarewatch.profiles import CARD, CHAIN, CREDIT
from rarewatch.session import checkpointed, new_folder
from rarewatch.sources.tables import load

log = logging.getLogger("rarewatch")

#: What a missed positive and a false alarm cost when card thresholds are chosen by cost.
MISS_COST, ALARM_COST = 10.0, 1.0


def train_forward_card_model(spark: SparkSession, tables: str,
                             settings: model.TreeSettings | None = None) -> DataFrame:
    """Train on the oldest card rows, take the cheapest threshold on later ones, and judge both on the newest."""
    settings = settings or model.TreeSettings()
    folder = training.cache_folder(spark, tables, "card-forward", ["card_txn"], settings=asdict(settings))
    if not model.exists(spark, f"{folder}/pipeline"):
        training.train_stage(spark, load(spark, tables, "card_txn"), CARD, settings, folder, method="temporal",
                             strategy="cost")
    pipeline = model.ScoringPipeline.load(spark, f"{folder}/pipeline")
    scored = training.scored_splits(spark, folder, pipeline, CARD, ("val", "test")).select("split", "label", "score")
    limits = spark.createDataFrame([("val", pipeline.threshold), ("test", pipeline.threshold)],
                                   "split string, threshold double")
    m = metrics.metric_suite(scored, limits, ["split"], threshold_keys=["split"])
    return m.select("split", (F.col("n_negative") + F.col("support_fraud")).cast("bigint").alias("n_rows"), "support_fraud",
                    "threshold", (F.col("fn") * MISS_COST + F.col("fp") * ALARM_COST).alias("cost"), "roc_auc",
                    "avg_precision", "f1_fraud", "precision_fraud", "recall_fraud")


def compare_on_holdout(holdout: DataFrame, champion: model.ScoringPipeline, challenger: model.ScoringPipeline, *,
                       key: str, label: str = "Class", min_gain: float = 0.02) -> DataFrame:
    """One row: F1 of two saved pipelines on unscaled holdout rows, the challenger's gains, and the verdict.

    Both score every row in one scan, each with its own scaler and threshold.
    """
    spark = holdout.sparkSession
    pair = {"champion": champion, "challenger": challenger}
    both = model.side_by_side(holdout, pair, [key, label])
    runs = F.explode(F.array(*[F.struct(F.lit(n).alias("run"), F.col(n).alias("score")) for n in pair]))
    scored = checkpointed(both.select(F.col(label).alias("label"), runs.alias("r")).select("r.run", "label", "r.score"))
    limits = spark.createDataFrame([(n, float(p.threshold)) for n, p in pair.items()], "run string, threshold double")
    m = metrics.metric_suite(scored, limits, ["run"], threshold_keys=["run"])
    row = m.groupBy().agg(*[F.max_by(F.struct(*m.columns), F.col("run") == n).alias(n) for n in pair])

    def gain(name: str):
        return F.round(F.col(f"challenger.{name}") - F.col(f"champion.{name}"), 6)

    out = row.where("champion is not null").select(
        (F.col("champion.n_negative") + F.col("champion.support_fraud")).cast("bigint").alias("n_test"),
        F.col("champion.support_fraud").alias("support_fraud"),
        F.col("champion.f1_fraud").alias("champion_f1"), F.col("challenger.f1_fraud").alias("challenger_f1"),
        gain("f1_fraud").alias("delta_f1"), gain("roc_auc").alias("delta_auc"),
        gain("precision_fraud").alias("delta_precision"), gain("recall_fraud").alias("delta_recall"))
    return out.withColumns({"passed": F.col("delta_f1") >= 0, "promoted": F.col("delta_f1") >= min_gain})


def set_stages(spark: SparkSession, registry: str, stages: dict[str, str]) -> None:
    """Log new stages of runs; the latest one of each run counts."""
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(run, stage, now) for run, stage in stages.items()],
                          "run_id string, stage string, changed_at timestamp") \
        .write.mode("append").parquet(f"{registry}/stages")


def fit_card_pair(spark: SparkSession, tables: str, settings: model.TreeSettings) -> str:
    """Fit and save a champion on the older half of the training rows and a challenger on all; returns their folder.

    The folder also holds the unscaled splits, with each row's half.
    """
    folder = training.cache_folder(spark, tables, "card-pair", ["card_txn"], settings=asdict(settings))
    if model.exists(spark, f"{folder}/challenger") and model.exists(spark, f"{folder}/champion"):
        return folder
    rows, _ = split_rows(load(spark, tables, "card_txn"), CARD, method="temporal")
    train = rows.where("split = 'train'")
    half = train.count() // 2
    cut = ordered.kth_keys(train, None, [CARD.time, CARD.key], {0: [half]})
    older = ordered.key_before([CARD.time, CARD.key], next(iter(cut.values()))) if cut else F.lit(False)
    rows.withColumn("older", older).write.mode("overwrite").parquet(f"{folder}/splits")
    rows = spark.read.parquet(f"{folder}/splits")

    def fit(name: str) -> None:
        own = rows.where("split <> 'train' or older") if name == "champion" else rows
        scaler = prepare.fit_robust_scaler(own.where("split = 'train'"), CARD.scaled)
        pipeline, _ = training.fit_pipeline(prepare.apply_robust_scaler(own, scaler), CARD, scaler, settings)
        pipeline.save(f"{folder}/{name}")

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(fit, ("champion", "challenger")))
    return folder


def retrain_against_champion(spark: SparkSession, tables: str, settings: model.TreeSettings | None = None, *,
                             min_gain: float = 0.02) -> DataFrame:
    """Judge a challenger trained on newer card rows too against the saved champion, and promote it if it clearly wins."""
    folder = fit_card_pair(spark, tables, settings or model.TreeSettings())
    champion, challenger = (model.ScoringPipeline.load(spark, f"{folder}/{n}") for n in ("champion", "challenger"))
    holdout = spark.read.parquet(f"{folder}/splits").where("split = 'test'")
    compare_on_holdout(holdout, champion, challenger, key=CARD.key, min_gain=min_gain).write.mode("overwrite").parquet(
        f"{folder}/comparison")
    result = spark.read.parquet(f"{folder}/comparison")
    if result.where("promoted").count():
        set_stages(spark, os.path.join(os.path.dirname(folder), "registry"),
                   {challenger.version: "Production", champion.version: "Archived"})
    return result


def release_default_model(spark: SparkSession, tables: str, settings: model.TreeSettings | None = None, *,
                          out_dir: str | None = None, fail: bool = False) -> DataFrame:
    """Ingest, validate, prepare, train, score the holdout and gate: the credit-default release in one job.

    The canonical table, the validation report, invalid rows with their reasons and the verdicts are
    written to ``out_dir``. With ``fail`` the job raises, after writing, when a target is missed.
    """
    out = out_dir or new_folder(spark, "credit-release")
    table = ingest.ingest_credit_default(spark, tables, out_dir=f"{out}/canonical")
    ingest.run_validation(table, CREDIT, f"{out}/validation", fail=False)
    reasons = F.array_compact(F.array(*[F.when(bad, F.lit(f"{column}:{check}"))
                                        for column, check, bad in validate.check_specs(CREDIT, table.columns)]))
    table.withColumn("reasons", reasons).where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out}/invalid")
    n_invalid = spark.read.parquet(f"{out}/invalid").count()
    folder, pipeline = training.default_model(spark, tables, settings)
    sizes = dict(spark.read.parquet(f"{folder}/prepared/splits").groupBy("split").count().collect())
    verdicts = training.gate_holdout(spark, tables, folder, pipeline, CREDIT)
    counts = {"n_invalid": n_invalid, **{f"n_{s}": sizes.get(s, 0) for s in ("train", "val", "test")}}
    verdicts.withColumns({name: F.lit(n).cast("bigint") for name, n in counts.items()}).write.mode("overwrite").parquet(
        f"{out}/verdicts")
    result = spark.read.parquet(f"{out}/verdicts")
    if fail and result.where("not passed").count():
        raise GateFailed(f"holdout metrics missed their targets; verdicts at {out}/verdicts")
    return result


def chain_triage_model(spark: SparkSession, tables: str,
                       settings: model.TreeSettings | None = None) -> model.ScoringPipeline:
    """The saved pipeline that tells illicit from licit chain transactions, fitted once on all labelled ones.

    Missing features are read as the feature's median, in training as in scoring.
    """
    settings = settings or model.TreeSettings()
    names = ["chain_txn_features", "chain_txn_classes"]
    folder = training.cache_folder(spark, tables, "chain-triage", names, settings=asdict(settings))
    if not model.exists(spark, f"{folder}/pipeline"):
        labelled = checkpointed(ingest.labelled_chain(*[load(spark, tables, n) for n in names]))
        rows = prepare.stratified_split(labelled, CHAIN.label, CHAIN.key)
        train = rows.where("split = 'train'")
        scaler = prepare.fit_robust_scaler(train, CHAIN.scaled)
        ready = checkpointed(model.filled(prepare.apply_robust_scaler(rows, scaler), CHAIN.features))
        pipeline, row = training.fit_pipeline(ready, CHAIN, scaler, settings.with_(pos_weight=training.class_weight(train)))
        pipeline.fill_missing = True
        row.write.mode("overwrite").parquet(f"{folder}/val_metrics")
        log.info("chain triage model %s: validation %s", pipeline.version, row.first().asDict())
        pipeline.save(f"{folder}/pipeline")
    return model.ScoringPipeline.load(spark, f"{folder}/pipeline")


def triage_unlabelled_transactions(spark: SparkSession, tables: str, settings: model.TreeSettings | None = None, *,
                                   out_dir: str | None = None) -> DataFrame:
    """Rank every chain transaction without a known class by how likely it is illicit; the list is written."""
    pipeline = chain_triage_model(spark, tables, settings)
    known = ingest.encode_chain_labels(load(spark, tables, "chain_txn_classes")).select("txId")
    rows = ingest.chain_features(load(spark, tables, "chain_txn_features")).join(known, "txId", "left_anti")
    scored = checkpointed(pipeline.score(rows, keep=["txId", "time_step"])
                          .withColumnsRenamed({"fraud_probability": "illicit_probability", "is_fraud": "is_illicit"}))
    # Ranks come from the counts per distinct probability, so that no task has to hold or sort all rows.
    steps = scored.groupBy("illicit_probability").agg(F.count("*").alias("n")).withColumn("all", F.lit(0))
    ranks = ordered.running_totals(steps, ["all"], "illicit_probability", {"reached": "n"}, descending=True)
    ranks = ranks.select("illicit_probability", (F.col("reached") - F.col("n") + 1).cast("bigint").alias("rank"))
    out = out_dir or new_folder(spark, "chain-triage")
    scored.join(ranks, "illicit_probability").select(
        F.col("txId").cast("bigint").alias("txId"), F.col("time_step").cast("int").alias("time_step"), "illicit_probability",
        "threshold_used", "is_illicit", "rank", "model_version").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
