"""Train, evaluate, score and explain stages, and the studies built on them.

Fitting 400 trees is the slow step, so a fitted pipeline is cached per input
table and settings under the shared work folder (like a stage cache): later
stages load it instead of refitting. Studies fit their variants concurrently
from threads of one application, each fit distributed by MLlib.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.operators import calibration, explain, metrics, model, thresholds
from rarewatch.operators.validate import canonical_projection, valid_rows
from rarewatch.plans.evaluation import GateFailed
from rarewatch.plans.ingest import label_from_text, labelled_chain
from rarewatch.plans.preparation import prepare_splits
from rarewatch.profiles import CARD, CHAIN, CREDIT, Profile
from rarewatch.session import checkpointed, model_root, new_folder
from rarewatch.sources.tables import load

log = logging.getLogger("rarewatch")

RUN = "__run"


def _identity(spark: SparkSession, tables: str, names) -> list:
    """Number of files of each table, and a sum over their paths, sizes and times that changes with any of them."""
    out = []
    for n in names:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{tables.rstrip('/')}/{n}.parquet")
        digest = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
        out.append([n, *map(str, files.agg(F.count("*"), F.sum(digest)).first())])
    return out


def cache_folder(spark: SparkSession, tables: str, kind: str, inputs, **params) -> str:
    """A stable folder for a fitted artefact, keyed by the input files and the settings."""
    key = json.dumps({"kind": kind, "inputs": _identity(spark, tables, inputs), "params": params}, sort_keys=True,
                     default=str)
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{model_root(spark)}/{kind}-{digest}"


def score_frame(pipeline: model.ScoringPipeline, df: DataFrame, keep) -> DataFrame:
    return pipeline.probability(df.select(*keep, *pipeline.features), out="score")


def metric_row(scored: DataFrame, threshold: float, label: str = "label") -> DataFrame:
    """metric_suite columns for one scored table at one threshold."""
    s = scored.withColumn(RUN, F.lit(0)).select(RUN, F.col(label).alias("label"), "score")
    th = scored.sparkSession.createDataFrame([(0, float(threshold))], f"{RUN} int, threshold double")
    m = metrics.metric_suite(s, th, [RUN], threshold_keys=[RUN])
    return m.select(*metrics.METRIC_NAMES)


def choose_threshold(scored: DataFrame, strategy: str = "recall", *, min_recall: float = 0.85, miss_cost: float = 10.0,
                     alarm_cost: float = 1.0, label: str = "label") -> float:
    """The decision threshold for one scored table.

    "recall" takes the largest score that catches ``min_recall`` of the positives, or the score with
    the best F1 if none does; "cost" the score with the least cost of misses and false alarms. Without
    positives both give 0.5.
    """
    s = scored.withColumn(RUN, F.lit(0)).select(RUN, F.col(label).alias("label"), "score")
    if strategy == "cost":
        return float(thresholds.min_cost(s, [RUN], miss_cost, alarm_cost).first()["threshold"])
    if strategy != "recall":
        raise ValueError(f"unknown threshold strategy {strategy!r}")
    found = thresholds.recall_floor(s, [RUN], min_recall).first()["threshold"]
    if found is None:
        log.warning("no score reaches a recall of %.3f; taking the best F1 instead", min_recall)
        found = thresholds.max_f1(s, [RUN]).first()["threshold"]
    return float(found)


def fit_pipeline(prepared: DataFrame, profile: Profile, scaler, settings: model.TreeSettings, *,
                 calibrate: str | None = None, min_recall: float | None = None, strategy: str = "recall",
                 version: str | None = None) -> tuple[model.ScoringPipeline, DataFrame]:
    """Fit trees on the train split, optionally calibrate on validation, choose the threshold there by ``strategy``.

    Returns the pipeline and the validation metric row at that threshold,
    computed on calibrated scores when calibration is on.
    """
    if calibrate not in (None, "none", "isotonic"):
        raise ValueError(f"unknown calibration method {calibrate!r}")
    features, label = profile.features, profile.label
    train = prepared.filter(F.col("split") == "train")
    trees = model.fit_trees(train, features, label, settings)
    raw = model.ScoringPipeline(tuple(features), [], trees, 0.5, version or uuid.uuid4().hex)
    val = prepared.filter(F.col("split") == "val")
    val_scores = checkpointed(score_frame(raw, val, [profile.key, label]).withColumnRenamed(label, "label"))
    knots: list = []
    if calibrate == "isotonic":
        k = calibration.isotonic_fit(val_scores.withColumn(RUN, F.lit(0)), [RUN])
        knots = [(r["score"], r["fitted"]) for r in calibration.flat_ends(k, [RUN]).collect()]
        val_scores = checkpointed(model.apply_knots(val_scores, "score", knots, "__cal").drop("score")
                                  .withColumnRenamed("__cal", "score"))
    t = choose_threshold(val_scores, strategy, min_recall=profile.min_recall if min_recall is None else min_recall)
    pipeline = model.ScoringPipeline(tuple(features), list(scaler), trees, t, raw.version, knots,
                                     tuple(profile.non_negative))
    return pipeline, metric_row(val_scores, t)


def register_run(spark: SparkSession, registry: str, *, run_id: str, model_name: str, dataset: str, version_dir: str,
                 metrics_row: dict, stage: str, threshold: float) -> None:
    """Append the run and its logged metrics to the registry tables under ``registry``."""
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(run_id, model_name, dataset, stage, now, float(threshold), version_dir)],
                          "run_id string, model_name string, dataset string, stage string, created_at timestamp, "
                          "threshold double, artifact string").write.mode("append").parquet(f"{registry}/runs")
    rows = [(run_id, "val", k, float(v) if v is not None else None, now) for k, v in metrics_row.items()]
    spark.createDataFrame(rows, "run_id string, split string, metric string, value double, logged_at timestamp") \
        .write.mode("append").parquet(f"{registry}/run_metrics")


def train_stage(spark: SparkSession, df: DataFrame, profile: Profile, settings: model.TreeSettings, folder: str, *,
                calibrate: str | None = None, min_recall: float | None = None, seed: int = 42,
                staging_f1: float | None = None, method: str = "stratified",
                strategy: str = "recall") -> tuple[model.ScoringPipeline, DataFrame]:
    """Prepare, fit, threshold and save one pipeline into ``folder``; register the run with its metrics.

    ``method`` is how rows are split (see ``preparation.split_rows``), ``strategy`` how the threshold is chosen.
    """
    prep = prepare_splits(df, profile, f"{folder}/prepared", seed=seed, baseline_fraction=0.2,
                          scaled=profile.scaled, method=method)
    pipeline, row = fit_pipeline(prep.table, profile, prep.scaler, settings, calibrate=calibrate,
                                 min_recall=min_recall, strategy=strategy)
    pipeline.save(f"{folder}/pipeline")
    explain.split_gain(spark, f"{folder}/pipeline/trees", profile.features).write.mode("overwrite").parquet(
        f"{folder}/importance")
    row.write.mode("overwrite").parquet(f"{folder}/val_metrics")
    r = row.collect()[0].asDict()
    floor = staging_f1 if staging_f1 is not None else profile.staging_f1
    stage = "Staging" if (r["f1_fraud"] or 0.0) >= floor else "None"
    register_run(spark, os.path.join(os.path.dirname(folder), "registry"), run_id=pipeline.version,
                 model_name=f"{profile.name}-gbt", dataset=profile.name, version_dir=folder, metrics_row=r,
                 stage=stage, threshold=pipeline.threshold)
    log.info("trained %s run %s: threshold=%.6f f1=%.6f stage=%s", profile.name, pipeline.version,
             pipeline.threshold, r["f1_fraud"] or 0.0, stage)
    return pipeline, spark.read.parquet(f"{folder}/val_metrics")


def _card_folder(spark, tables, settings, calibrate):
    return cache_folder(spark, tables, "card", ["card_txn"], settings=asdict(settings), calibrate=calibrate)


def card_model(spark: SparkSession, tables: str, settings: model.TreeSettings | None = None,
               calibrate: str | None = None) -> tuple[str, model.ScoringPipeline]:
    """The fitted card pipeline for these tables and settings, trained once and then loaded."""
    settings = settings or model.TreeSettings()
    folder = _card_folder(spark, tables, settings, calibrate)
    if not model.exists(spark, f"{folder}/pipeline"):
        train_stage(spark, load(spark, tables, "card_txn"), CARD, settings, folder, calibrate=calibrate)
    return folder, model.ScoringPipeline.load(spark, f"{folder}/pipeline")


def train_card_model(spark: SparkSession, tables: str, *, calibrate: str | None = None) -> DataFrame:
    """Train stage for card data: the validation metric row at the recall-floor threshold."""
    folder, _ = card_model(spark, tables, calibrate=calibrate)
    return spark.read.parquet(f"{folder}/val_metrics").select(*metrics.METRIC_NAMES)


def credit_input(spark: SparkSession, tables: str) -> DataFrame:
    raw = load(spark, tables, "credit_default")
    return raw.select(CREDIT.key, *CREDIT.features, label_from_text("default_flag").alias("Class"))


def class_weight(train: DataFrame, label: str = "Class") -> float:
    """Negatives over positives, rounded to two decimals."""
    c = train.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")).first()
    return round(c["neg"] / max(c["pos"], 1), 2)


def default_model(spark: SparkSession, tables: str,
                  settings: model.TreeSettings | None = None) -> tuple[str, model.ScoringPipeline]:
    """The fitted credit-default pipeline, trained once and then loaded; its class weight comes from the training labels."""
    settings = settings or model.TreeSettings()
    folder = cache_folder(spark, tables, "credit", ["credit_default"], settings=asdict(settings))
    if not model.exists(spark, f"{folder}/pipeline"):
        prep = prepare_splits(credit_input(spark, tables), CREDIT, f"{folder}/prepared", baseline_fraction=None)
        weight = class_weight(prep.table.filter(F.col("split") == "train"))
        pipeline, row = fit_pipeline(prep.table, CREDIT, prep.scaler, settings.with_(pos_weight=weight),
                                     min_recall=CREDIT.min_recall)
        row.withColumn("weight", F.lit(float(weight))).write.mode("overwrite").parquet(f"{folder}/val_metrics")
        r = row.collect()[0].asDict()
        stage = "Staging" if (r["f1_fraud"] or 0.0) >= CREDIT.staging_f1 else "None"
        pipeline.save(f"{folder}/pipeline")
        register_run(spark, os.path.join(os.path.dirname(folder), "registry"), run_id=pipeline.version,
                     model_name="credit-gbt", dataset="credit", version_dir=folder, metrics_row=r, stage=stage,
                     threshold=pipeline.threshold)
    return folder, model.ScoringPipeline.load(spark, f"{folder}/pipeline")


def train_default_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train the credit model with a class weight from its training labels and its own recall floor."""
    folder, _ = default_model(spark, tables)
    return spark.read.parquet(f"{folder}/val_metrics").select("weight", *metrics.METRIC_NAMES)


def train_gbt(spark: SparkSession, tables: str, settings: model.TreeSettings | None = None) -> DataFrame:
    """Fit class-weighted boosted trees on the valid card rows; one row per fitted tree."""
    settings = settings or model.TreeSettings()
    folder = cache_folder(spark, tables, "gbt", ["card_txn"], settings=asdict(settings))
    if not model.exists(spark, folder):
        card = load(spark, tables, "card_txn").filter(valid_rows(CARD)).withColumn("Class", F.col("Class").cast("int"))
        trees = model.fit_trees(card, CARD.features, "Class", settings)
        trees.write().overwrite().save(f"{folder}/trees")
        spark.createDataFrame([("{}",)], "meta string").write.mode("overwrite").text(f"{folder}/meta")
    nodes = explain.node_table(spark, f"{folder}/trees")
    return nodes.groupBy(F.col("treeID").alias("tree")).agg(
        F.first("tree_weight").alias("weight"), F.count("*").alias("nodes"),
        F.count_if(F.col("leftChild") < 0).alias("leaves"))


def _valid_card(spark: SparkSession, tables: str) -> DataFrame:
    """Key and features of card rows whose 30 features are non-null and finite with Time and Amount >= 0.

    Raises MissingColumns naming every absent column.
    """
    cond = F.lit(True)
    for f in CARD.features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(f) & (F.abs(F.col(f)) != F.lit(float("inf")))
    for f in CARD.non_negative:
        cond = cond & (F.col(f) >= 0)
    return canonical_projection(load(spark, tables, "card_txn"), [CARD.key, *CARD.features]).filter(cond)


def score_card_batch(spark: SparkSession, tables: str, *, out_dir: str | None = None) -> DataFrame:
    """Batch scoring: load the fitted pipeline once and score every accepted card row; the scores are written."""
    _, pipeline = card_model(spark, tables)
    scored = pipeline.score(_valid_card(spark, tables), keep=[CARD.key])
    out = out_dir or new_folder(spark, "card-scores")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def predict_proba(spark: SparkSession, tables: str) -> DataFrame:
    """Positive-class probability per valid card row from the fitted card pipeline."""
    _, pipeline = card_model(spark, tables)
    p = pipeline.probability(_valid_card(spark, tables).select(CARD.key, *CARD.features), out="probability")
    return p.select(CARD.key, "probability")


def feature_importance(spark: SparkSession, tables: str, settings: model.TreeSettings | None = None) -> DataFrame:
    """Mean split gain per used feature of the fitted card trees, ranked."""
    folder, _ = card_model(spark, tables, settings)
    return explain.split_gain(spark, f"{folder}/pipeline/trees", CARD.features)


def _scaled_valid(spark, tables, pipeline):
    from rarewatch.operators.prepare import apply_robust_scaler

    return apply_robust_scaler(_valid_card(spark, tables).select(CARD.key, *CARD.features), pipeline.scaler)


def shap_values(spark: SparkSession, tables: str) -> DataFrame:
    """Exact tree Shapley contributions (log-odds) of every feature for every valid card row."""
    folder, pipeline = card_model(spark, tables)
    trees = explain.collect_trees(spark, f"{folder}/pipeline/trees")
    return explain.shapley_values(_scaled_valid(spark, tables, pipeline), CARD.key, CARD.features, trees)


def shap_summary(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Global feature ranking by mean absolute contribution, and the top contributors of each flagged row."""
    from pyspark.sql import Window

    folder, pipeline = card_model(spark, tables)
    trees = explain.collect_trees(spark, f"{folder}/pipeline/trees")
    # Scoring keeps the scaled features beside the probability, so explanation needs no join.
    scored = checkpointed(pipeline.probability(_valid_card(spark, tables).select(CARD.key, *CARD.features)))
    contrib = explain.shapley_values(scored, CARD.key, CARD.features, trees)
    glob = contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("value"))
    wg = Window.orderBy(F.col("value").desc(), F.col("feature"))
    # One row per feature, so this ordering window is small.
    glob = glob.select(F.lit("global").alias("kind"), F.lit(None).cast("bigint").alias(CARD.key), "feature", "value",
                       F.row_number().over(wg).cast("int").alias("rank"))
    flagged = scored.filter(F.col("fraud_probability") >= F.lit(pipeline.threshold))
    rows = explain.top_contributions(flagged, CARD.key, CARD.features, trees, k)
    rows = rows.select(F.lit("row").alias("kind"), CARD.key, "feature", "value", "rank")
    return glob.unionByName(rows)


def scored_splits(spark: SparkSession, folder: str, pipeline: model.ScoringPipeline, profile: Profile,
                  splits=("test",)) -> DataFrame:
    """``(key, split, label, score)`` of the prepared rows that the pipeline in ``folder`` was trained beside."""
    rows = spark.read.parquet(f"{folder}/prepared/splits").filter(F.col("split").isin(*splits))
    # The prepared splits hold scaled features; score them without scaling again.
    raw = model.ScoringPipeline(pipeline.features, [], pipeline.trees, pipeline.threshold, pipeline.version,
                                pipeline.knots)
    return score_frame(raw, rows, [profile.key, "split", profile.label]).withColumnRenamed(profile.label, "label")


def gate_holdout(spark: SparkSession, tables: str, folder: str, pipeline: model.ScoringPipeline,
                 profile: Profile) -> DataFrame:
    """Test metrics of a saved pipeline at its threshold against its dataset's targets; the metrics are logged to the run."""
    row = metric_row(scored_splits(spark, folder, pipeline, profile), pipeline.threshold).collect()[0].asDict()
    targets = load(spark, tables, "metric_targets").filter(F.col("dataset") == profile.name).select("metric", "target")
    values = spark.createDataFrame([(k, None if v is None else float(v)) for k, v in row.items()],
                                   "metric string, value double")
    out = targets.distinct().join(values, "metric", "left")
    v = F.col("value")
    out = out.select("metric", "value", "target",
                     F.coalesce(v.isNotNull() & ~F.isnan(v) & (v >= F.col("target")), F.lit(False)).alias("passed"))
    registry = os.path.join(os.path.dirname(folder), "registry")
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(pipeline.version, "holdout", k, None if x is None else float(x), now) for k, x in row.items()],
                          "run_id string, split string, metric string, value double, logged_at timestamp") \
        .write.mode("append").parquet(f"{registry}/run_metrics")
    return out


def evaluate_holdout(spark: SparkSession, tables: str, *, settings: model.TreeSettings | None = None,
                     fail: bool = False) -> DataFrame:
    """Evaluate stage: test metrics of the saved card pipeline at its threshold against the card targets.

    With ``fail`` the job raises when any target is missed.
    """
    folder, pipeline = card_model(spark, tables, settings)
    out = gate_holdout(spark, tables, folder, pipeline, CARD)
    if fail and out.filter(~F.col("passed")).limit(1).count():
        raise GateFailed("holdout metrics missed their targets")
    return out


def chain_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The labelled chain transactions, joined once; a missing feature is read as 0."""
    rows = labelled_chain(load(spark, tables, "chain_txn_features"), load(spark, tables, "chain_txn_classes"))
    return checkpointed(model.filled(rows, CHAIN.features))


def chain_model(spark: SparkSession, tables: str, labelled: DataFrame, cutoff: int,
                settings: model.TreeSettings) -> model.ScoringPipeline:
    """The saved pipeline fitted on the unscaled rows of steps up to ``cutoff``, its threshold 0.5.

    Positives weigh as much as negatives there.
    """
    train = labelled.filter(F.col("time_step") <= cutoff)
    c = train.agg(F.count_if(F.col("Class") == 0).alias("neg"), F.count_if(F.col("Class") == 1).alias("pos")).collect()[0]
    settings = settings.with_(pos_weight=c["neg"] / max(c["pos"], 1))
    folder = cache_folder(spark, tables, "chain-steps", ["chain_txn_features", "chain_txn_classes"],
                          settings=asdict(settings), cutoff=cutoff)
    if not model.exists(spark, f"{folder}/pipeline"):
        trees = model.fit_trees(train, CHAIN.features, "Class", settings)
        model.ScoringPipeline(CHAIN.features, [], trees, 0.5, uuid.uuid4().hex).save(f"{folder}/pipeline")
    return model.ScoringPipeline.load(spark, f"{folder}/pipeline")


def _backtest(spark: SparkSession, tables: str, settings: model.TreeSettings | None = None, cutoff: int = 34) -> DataFrame:
    """Chain test rows (step > cutoff) scored by trees fitted on the earlier steps, unscaled."""
    lab = chain_rows(spark, tables)
    sides = lab.groupBy(F.when(F.col("time_step") <= cutoff, "train").otherwise("test").alias("side")).agg(
        F.count("*").alias("rows"), F.avg("Class").alias("rate"), F.min("time_step").alias("lo"),
        F.max("time_step").alias("hi")).collect()
    for r in sides:
        log.info("backtest %s: rows=%d rate=%.6f steps %d-%d", r["side"], r["rows"], r["rate"], r["lo"], r["hi"])
    pipeline = chain_model(spark, tables, lab, cutoff, settings or model.TreeSettings())
    return score_frame(pipeline, lab.filter(F.col("time_step") > cutoff), ["txId", "time_step", "Class"]).select(
        "txId", "time_step", "Class", "score")


def _per_step(scored: DataFrame) -> DataFrame:
    flag = F.col("score") >= 0.5
    agg = scored.groupBy("time_step").agg(F.count("*").alias("n_rows"), F.count_if(F.col("Class") == 1).alias("n_pos"),
                                          F.count_if(flag & (F.col("Class") == 1)).alias("tp"),
                                          F.count_if(flag).alias("flagged"))
    return agg.filter(F.col("n_pos") > 0).select(
        F.col("time_step").cast("int").alias("time_step"), F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_pos").cast("bigint").alias("n_positives"), F.col("tp").cast("bigint").alias("tp"),
        (F.col("tp") / F.col("n_pos")).alias("recall"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("flagged").cast("double")), F.lit(0.0))
        .alias("precision"))


def temporal_backtest(spark: SparkSession, tables: str, settings: model.TreeSettings | None = None) -> DataFrame:
    """Train on chain steps 1-34 and report recall and precision at 0.5 per later step with positives."""
    scored = _backtest(spark, tables, settings)
    overall = metric_row(scored.withColumnRenamed("Class", "label"), 0.5).collect()[0].asDict()
    log.info("backtest test metrics at 0.5: %s", overall)
    return _per_step(scored).select("time_step", "n_rows", "n_positives", "recall", "precision")


def metrics_by_period(spark: SparkSession, tables: str, settings: model.TreeSettings | None = None) -> DataFrame:
    """Rows, positives, true positives, recall and precision per chain test step for the backtest model."""
    return _per_step(_backtest(spark, tables, settings))


SWEEP_WEIGHTS = (1, 5, 12, 24, 50, 100, 300, 577)
SEEDS = (1, 7, 21, 42, 123)


def weight_sweep(spark: SparkSession, tables: str, weights=SWEEP_WEIGHTS, parallel: int = 8,
                 settings: model.TreeSettings | None = None) -> DataFrame:
    """Refit the card model for each positive-class weight and report test average precision."""
    base = settings or model.TreeSettings()
    folder = new_folder(spark, "weight-sweep")
    prep = prepare_splits(load(spark, tables, "card_txn"), CARD, f"{folder}/prepared")
    table = prep.table
    test = table.filter(F.col("split") == "test")
    n_test = test.count()

    def one(w):
        trees = model.fit_trees(table.filter(F.col("split") == "train"), CARD.features, "Class",
                                base.with_(pos_weight=float(w)))
        p = model.ScoringPipeline(CARD.features, [], trees, 0.5, "sweep")
        s = score_frame(p, test, [CARD.key, "Class"]).select(
            F.lit(float(w)).alias("weight"), F.col("Class").alias("label"), "score")
        return metrics.ranking_metrics(s, ["weight"], null_ap_without_negatives=False).select(
            "weight", "avg_precision").collect()[0]

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(one, weights))
    return spark.createDataFrame([(float(r["weight"]), r["avg_precision"], int(n_test)) for r in rows],
                                 "weight double, avg_precision double, n_test bigint")


def seed_variance(spark: SparkSession, tables: str, seeds=SEEDS, parallel: int = 5,
                  settings: model.TreeSettings | None = None) -> DataFrame:
    """Repeat split, scaling, fit and threshold choice per seed; test precision and recall for each."""
    card = load(spark, tables, "card_txn")
    base = settings or model.TreeSettings()
    root = new_folder(spark, "seed-variance")

    def one(seed):
        prep = prepare_splits(card, CARD, f"{root}/seed={seed}", seed=seed)
        pipeline, _ = fit_pipeline(prep.table, CARD, prep.scaler, base.with_(seed=seed))
        test = prep.table.filter(F.col("split") == "test")
        raw = model.ScoringPipeline(CARD.features, [], pipeline.trees, pipeline.threshold, pipeline.version)
        s = score_frame(raw, test, [CARD.key, "Class"]).withColumnRenamed("Class", "label")
        r = metric_row(s, pipeline.threshold).collect()[0]
        return (seed, pipeline.threshold, r["precision_fraud"], r["recall_fraud"], test.count())

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(one, seeds))
    return spark.createDataFrame(rows, "seed int, threshold double, precision_fraud double, recall_fraud double, "
                                       "n_test bigint")
