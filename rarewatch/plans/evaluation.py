"""Jobs over stored model scores: curves, metrics, thresholds, calibration and gates.

Each job takes a session and the folder holding the input tables
(``scored_rows``, ``model_runs``, ``run_metrics``, ``metric_targets``) and
returns a DataFrame. Scores are grouped by run and split; stored duplicates
count as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions.columns import join_on, ratio, threshold_or_default
from rarewatch.operators import calibration, metrics, thresholds
from rarewatch.operators.ladder import ladder
from rarewatch.sources.tables import load

GROUP = ["run_id", "split"]


def _scored(spark: SparkSession, tables: str, split: str | None = None) -> DataFrame:
    df = load(spark, tables, "scored_rows")
    return df.filter(F.col("split") == split) if split else df


def run_thresholds(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """One threshold per scored run: the registry's, or 0.5 when it is null or the run is unknown."""
    ids = scored.select("run_id").distinct()
    reg = runs.select("run_id", F.col("threshold").alias("__t"))
    return join_on(ids, reg, ["run_id"], "left").select("run_id", threshold_or_default("__t").alias("threshold"))


def pr_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Precision and recall at every distinct score per run and split, plus the (recall 0, precision 1) end."""
    lad = ladder(_scored(spark, tables), GROUP)
    points = lad.select(*GROUP, F.col("score").alias("threshold"), F.col("tp").cast("bigint").alias("tp"),
                        F.col("fp").cast("bigint").alias("fp"),
                        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                        ratio(F.col("tp"), F.col("P")).alias("recall"))
    ends = lad.select(*GROUP).distinct().select(
        *GROUP, F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("fp"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(ends)


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """ROC points per run and split from (0, 0), without points inside straight runs."""
    lad = ladder(_scored(spark, tables), GROUP, with_next=True)
    last = F.col("next_pos").isNull()
    bend = (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg"))
    kept = lad.filter(last | bend).select(
        *GROUP, F.col("score").alias("threshold"), ratio(F.col("fp"), F.col("N")).alias("fpr"),
        ratio(F.col("tp"), F.col("P")).alias("tpr"))
    origin = lad.groupBy(*GROUP).agg(F.first("P").alias("P"), F.first("N").alias("N")).select(
        *GROUP, F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(kept)


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """ROC-AUC per run and split, ties counting half; null with one class."""
    m = metrics.ranking_metrics(_scored(spark, tables), GROUP)
    return m.select(*GROUP, "roc_auc", F.col("n_positive").cast("bigint").alias("n_positive"),
                    F.col("n_negative").cast("bigint").alias("n_negative"))


def average_precision(spark: SparkSession, tables: str) -> DataFrame:
    """Step-wise average precision per run and split; null without positives."""
    m = metrics.ranking_metrics(_scored(spark, tables), GROUP, null_ap_without_negatives=False)
    return m.select(*GROUP, "avg_precision")


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """2x2 counts per run and split at the run's threshold, raw and normalised per true class."""
    scored = _scored(spark, tables)
    th = run_thresholds(scored, load(spark, tables, "model_runs"))
    return metrics.confusion_matrix(scored, th, GROUP, threshold_keys=["run_id"])


def metric_suite(spark: SparkSession, tables: str) -> DataFrame:
    """The standard metric row per run and split at the run's threshold."""
    scored = _scored(spark, tables)
    th = run_thresholds(scored, load(spark, tables, "model_runs"))
    m = metrics.metric_suite(scored, th, GROUP, threshold_keys=["run_id"])
    return m.select(*GROUP, *metrics.METRIC_NAMES)


def threshold_recall_floor(spark: SparkSession, tables: str, min_recall: float = 0.85) -> DataFrame:
    """Per run, the largest validation score whose recall reaches the floor."""
    return thresholds.recall_floor(_scored(spark, tables, "val"), ["run_id"], min_recall)


def threshold_max_f1(spark: SparkSession, tables: str) -> DataFrame:
    """Per run, the validation score with the best F1 (lowest on ties)."""
    return thresholds.max_f1(_scored(spark, tables, "val"), ["run_id"])


def threshold_min_cost(spark: SparkSession, tables: str, cost_fn: float = 10.0, cost_fp: float = 1.0) -> DataFrame:
    """Per run, the validation score with the least miss and false-alarm cost."""
    return thresholds.min_cost(_scored(spark, tables, "val"), ["run_id"], cost_fn, cost_fp)


def threshold_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Precision, recall and F1 at 0.01 .. 0.99 per run and split, marking the first best F1."""
    return thresholds.threshold_grid(_scored(spark, tables), GROUP)


def operating_point(spark: SparkSession, tables: str) -> DataFrame:
    """The test precision-recall point nearest each run's threshold."""
    scored = _scored(spark, tables, "test")
    th = run_thresholds(scored, load(spark, tables, "model_runs"))
    return thresholds.nearest_point(scored, th, ["run_id"], threshold_keys=["run_id"])


def classify(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored score with its run's threshold and the 0/1 decision."""
    scored = _scored(spark, tables)
    th = run_thresholds(scored, load(spark, tables, "model_runs"))
    out = metrics.classify(join_on(scored, th, ["run_id"]))
    return out.select("run_id", "split", "row_id", "score", "threshold", "predicted")


def _holdout_counts(test: DataFrame, th: DataFrame) -> DataFrame:
    steps = join_on(test.groupBy("run_id", "score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                                         F.count_if(F.col("label") == 0).alias("neg")),
                    th, ["run_id"])
    c = metrics.confusion_counts(steps, ["run_id"])
    return c.join(th, "run_id")


def threshold_then_holdout(spark: SparkSession, tables: str, min_recall: float = 0.85) -> DataFrame:
    """Choose each run's recall-floor threshold on validation and count its decisions on test."""
    return _holdout_at_floor(_scored(spark, tables), min_recall)


def _holdout_at_floor(scored: DataFrame, min_recall: float) -> DataFrame:
    test = scored.filter(F.col("split") == "test")
    floor = thresholds.recall_floor(scored.filter(F.col("split") == "val"), ["run_id"], min_recall)
    ids = test.select("run_id").distinct()
    th = join_on(ids, floor.select("run_id", F.col("threshold").alias("__t")), ["run_id"], "left").select(
        "run_id", F.coalesce("__t", F.lit(thresholds.DEFAULT_THRESHOLD)).alias("threshold"))
    c = _holdout_counts(test, th)
    d = metrics.decision_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return c.select("run_id", "threshold", *[F.col(x).cast("bigint").alias(x) for x in ("tp", "fp", "fn", "tn")],
                    d["precision_fraud"].alias("precision"), d["recall_fraud"].alias("recall"),
                    d["f1_fraud"].alias("f1"))


def compare_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Five test metrics and the positive rate per dataset and run, each at its own threshold."""
    test = _scored(spark, tables, "test")
    th = run_thresholds(test, load(spark, tables, "model_runs"))
    m = metrics.metric_suite(test, th, ["run_id"], threshold_keys=["run_id"])
    ds = test.groupBy("run_id").agg(F.first("dataset").alias("dataset"))
    return join_on(m, ds, ["run_id"]).select(
        "dataset", "run_id", "threshold", "roc_auc", "avg_precision", "precision_fraud", "recall_fraud", "f1_fraud",
        ratio(F.col("support_fraud"), F.col("support_fraud") + F.col("n_negative")).alias("positive_rate"))


class GateFailed(RuntimeError):
    """Raised by a gate when a metric misses its target."""


def holdout_benchmark_gate(spark: SparkSession, tables: str, runs: list[str] | None = None) -> DataFrame:
    """Each run's test metrics at its threshold against its dataset's targets.

    When ``runs`` names runs, the job raises ``GateFailed`` if any of them fails.
    """
    test = _scored(spark, tables, "test")
    reg = load(spark, tables, "model_runs")
    th = run_thresholds(test, reg)
    m = metrics.metric_suite(test, th, ["run_id"], threshold_keys=["run_id"])
    ds = test.groupBy("run_id").agg(F.first("dataset").alias("dataset"))
    m = join_on(m, ds, ["run_id"])
    names = ["roc_auc", "avg_precision", "recall_fraud", "precision_fraud"]
    long = m.select("run_id", "dataset", F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])).alias("m"))
    long = long.select("run_id", "dataset", "m.metric", "m.value")
    targets = load(spark, tables, "metric_targets").select("dataset", "metric", "target")
    out = join_on(long, targets, ["dataset", "metric"])
    out = _with_verdicts(out)
    if runs:
        failed = out.filter(F.col("run_id").isin(runs) & ~F.col("passed")).limit(1).count()
        if failed:
            raise GateFailed(f"holdout gate failed for runs {runs}")
    return out


def _with_verdicts(df: DataFrame) -> DataFrame:
    v = F.col("value")
    passed = F.coalesce(v.isNotNull() & ~F.isnan(v) & (v >= F.col("target")), F.lit(False))
    df = df.withColumn("passed", passed)
    run_ok = df.groupBy("run_id").agg(F.bool_and("passed").alias("run_passed"))
    return join_on(df, run_ok, ["run_id"]).select("run_id", "dataset", "metric", "value", "target", "passed",
                                                  "run_passed")


def latest_metrics(run_metrics: DataFrame) -> DataFrame:
    """The value of the latest log per (run_id, split, metric)."""
    return run_metrics.groupBy("run_id", "split", "metric").agg(
        F.max_by(F.struct("value", "logged_at"), "logged_at").alias("v")).select(
        "run_id", "split", "metric", F.col("v.value").alias("value"), F.col("v.logged_at").alias("logged_at"))


def registry_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Every registered run's latest holdout metrics against its dataset's targets; missing or NaN fails."""
    reg = load(spark, tables, "model_runs").select("run_id", "dataset")
    targets = load(spark, tables, "metric_targets").select("dataset", "metric", "target")
    hold = latest_metrics(load(spark, tables, "run_metrics").filter(F.col("split") == "holdout"))
    rows = join_on(reg, targets, ["dataset"])
    rows = join_on(rows, hold.select("run_id", "metric", "value"), ["run_id", "metric"], "left")
    return _with_verdicts(rows)


def champion_challenger(spark: SparkSession, tables: str) -> DataFrame:
    """Test metric deltas of each newer challenger against its dataset's Production run."""
    test = _scored(spark, tables, "test")
    reg = load(spark, tables, "model_runs")
    th = run_thresholds(test, reg)
    m = metrics.metric_suite(test, th, ["run_id"], threshold_keys=["run_id"])
    info = reg.select("run_id", "dataset", "version", "stage")
    m = join_on(m, info, ["run_id"])
    champ = m.filter(F.col("stage") == "Production").select(
        "dataset", F.col("run_id").alias("champion_run_id"), F.col("version").alias("c_version"),
        *[F.col(c).alias(f"c_{c}") for c in ("f1_fraud", "roc_auc", "precision_fraud", "recall_fraud")])
    chall = m.filter(~F.col("stage").eqNullSafe("Production"))
    j = join_on(chall, champ, ["dataset"]).filter(F.col("version") > F.col("c_version"))
    d = {f"delta_{n}": F.round(F.col(c) - F.col(f"c_{c}"), 6) for n, c in
         (("f1", "f1_fraud"), ("auc", "roc_auc"), ("precision", "precision_fraud"), ("recall", "recall_fraud"))}
    return j.select("dataset", F.col("run_id").alias("challenger_run_id"), "champion_run_id",
                    *[v.alias(k) for k, v in d.items()],
                    F.coalesce(d["delta_f1"] >= 0, F.lit(False)).alias("passed"))


def promotion_decision(spark: SparkSession, tables: str, f1_floor: float = 0.74, floors: dict | None = None,
                       min_delta: float = 0.02) -> DataFrame:
    """Per model: promote the newest eligible run over the champion when its holdout F1 gain is large enough."""
    floors = {"credit": 0.45} if floors is None else floors
    reg = load(spark, tables, "model_runs")
    hold = latest_metrics(load(spark, tables, "run_metrics")).filter(
        (F.col("split") == "holdout") & (F.col("metric") == "f1_fraud")).select("run_id", F.col("value").alias("f1"))
    r = join_on(reg.select("run_id", "model_name", "dataset", "version", "stage"), hold, ["run_id"], "left")
    floor = F.lit(f1_floor)
    for ds, fl in floors.items():
        floor = F.when(F.col("dataset") == ds, F.lit(fl)).otherwise(floor)
    eligible = (F.col("stage").isin("None", "Staging") & F.col("f1").isNotNull() & ~F.isnan("f1")
                & (F.col("f1") >= floor))
    cand = r.filter(eligible).groupBy("model_name").agg(
        F.max_by(F.struct("run_id", "f1"), "version").alias("c"))
    champ = r.filter(F.col("stage") == "Production").groupBy("model_name").agg(
        F.max_by(F.struct("run_id", "f1"), "version").alias("p"))
    models = reg.select("model_name").distinct()
    j = join_on(join_on(models, cand, ["model_name"], "left"), champ, ["model_name"], "left")
    gain = F.round(F.col("c.f1") - F.col("p.f1"), 6)
    champ_f1_missing = F.col("p").isNull() | F.col("p.f1").isNull() | F.isnan(F.col("p.f1"))
    decision = (F.when(F.col("c").isNull(), F.lit("no_action"))
                .when(champ_f1_missing, F.lit("promote"))
                .when(gain >= F.lit(min_delta), F.lit("promote"))
                .otherwise(F.lit("keep")))
    return j.select("model_name", F.col("c.run_id").alias("candidate_run_id"),
                    F.col("p.run_id").alias("champion_run_id"), gain.alias("gain"), decision.alias("decision"))


def isotonic_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Per run, the isotonic map from validation score to positive frequency."""
    return calibration.isotonic_fit(_scored(spark, tables, "val"), ["run_id"])


def isotonic_apply(spark: SparkSession, tables: str) -> DataFrame:
    """Each run's test scores calibrated with its validation isotonic map."""
    scored = _scored(spark, tables)
    knots = calibration.isotonic_fit(scored.filter(F.col("split") == "val"), ["run_id"])
    test = scored.filter(F.col("split") == "test").select("run_id", "row_id", "score")
    return calibration.isotonic_apply(test, knots, ["run_id"]).select("run_id", "row_id", "score", "calibrated")


def calibrated_metrics(spark: SparkSession, tables: str, min_recall: float = 0.85) -> DataFrame:
    """Metric row on test of each run after isotonic calibration, at the calibrated recall-floor threshold."""
    scored = _scored(spark, tables)
    knots = calibration.isotonic_fit(scored.filter(F.col("split") == "val"), ["run_id"])
    cal = calibration.isotonic_apply(scored.select("run_id", "split", "label", "score"), knots, ["run_id"])
    cal = cal.filter(F.col("calibrated").isNotNull()).select("run_id", "split", "label",
                                                             F.col("calibrated").alias("score"))
    floor = thresholds.recall_floor(cal.filter(F.col("split") == "val"), ["run_id"], min_recall)
    test = cal.filter(F.col("split") == "test")
    m = metrics.metric_suite(test, floor.select("run_id", "threshold"), ["run_id"], threshold_keys=["run_id"])
    return m.select("run_id", "threshold", "roc_auc", "avg_precision", "f1_fraud", "precision_fraud", "recall_fraud")


def calibration_curve(spark: SparkSession, tables: str, bins: int = 10) -> DataFrame:
    """Reliability table per run and split: rows, mean score and observed positive rate per equal score bin.

    Bin i holds scores in [i/bins, (i+1)/bins); scores of 1 or more fall in the last bin. Well calibrated
    scores have a mean score close to the observed rate in every bin.
    """
    scored = _scored(spark, tables)
    s = F.col("score")
    b = F.least(F.greatest(F.floor(s * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    agg = scored.filter(~F.isnan("score")).groupBy(*GROUP, b.alias("bin")).agg(
        F.count("*").alias("rows"), F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"))
    return agg.select(*GROUP, "bin", F.col("rows").cast("bigint").alias("rows"), "mean_score", "positive_rate")


def _calibrated_scores(spark: SparkSession, tables: str) -> DataFrame:
    """``(run_id, split, label, score)`` with calibrated scores of 9 decimals, for runs with validation rows."""
    scored = _scored(spark, tables)
    knots = calibration.isotonic_fit(scored.filter(F.col("split") == "val"), ["run_id"])
    cal = calibration.isotonic_apply(scored.select("run_id", "split", "label", "score"), knots, ["run_id"])
    return cal.filter(F.col("calibrated").isNotNull()).select("run_id", "split", "label",
                                                              F.round("calibrated", 9).alias("score"))


def threshold_then_holdout_calibrated(spark: SparkSession, tables: str, min_recall: float = 0.85) -> DataFrame:
    """The recall-floor question on calibrated scores, for runs with validation and test rows."""
    return _holdout_at_floor(_calibrated_scores(spark, tables), min_recall)


def calibrated_reliability(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, mean calibrated score and observed positive rate per run and tenth of the score range, on test."""
    tenth = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int")
    return _calibrated_scores(spark, tables).filter(F.col("split") == "test").groupBy("run_id", tenth.alias("tenth")).agg(
        F.count("*").alias("rows"), F.avg("score").alias("mean_score"),
        F.avg((F.col("label") == 1).cast("double")).alias("positive_rate"))


def champion_challenger_shared_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Test metric deltas of each newer challenger against the Production run, both at the challenger's threshold."""
    test = _scored(spark, tables, "test")
    reg = load(spark, tables, "model_runs")
    m = metrics.metric_suite(test, run_thresholds(test, reg), ["run_id"], threshold_keys=["run_id"])
    champ = reg.filter(F.col("stage") == "Production").groupBy("dataset").agg(
        F.max_by("run_id", "version").alias("champion_run_id"), F.max("version").alias("c_version"))
    chall = join_on(m, reg.select("run_id", "dataset", "version"), ["run_id"])
    pairs = join_on(chall, champ, ["dataset"]).filter(F.col("version") > F.col("c_version"))
    # The champion's rows are counted per score before each challenger's threshold is applied to them.
    steps = test.groupBy(F.col("run_id").alias("champion_run_id"), "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    steps = join_on(steps, pairs.select("champion_run_id", "run_id", "threshold"), ["champion_run_id"])
    d = metrics.decision_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    shared = metrics.confusion_counts(steps, ["run_id"]).select(
        "run_id", *[d[c].alias(f"c_{c}") for c in ("f1_fraud", "precision_fraud", "recall_fraud")])
    auc = m.select(F.col("run_id").alias("champion_run_id"), F.col("roc_auc").alias("c_roc_auc"))
    j = join_on(join_on(pairs, shared, ["run_id"]), auc, ["champion_run_id"])
    delta = {n: F.round(F.col(c) - F.col(f"c_{c}"), 6) for n, c in
             (("f1", "f1_fraud"), ("auc", "roc_auc"), ("precision", "precision_fraud"), ("recall", "recall_fraud"))}
    return j.select("dataset", F.col("run_id").alias("challenger_run_id"), "champion_run_id", "threshold",
                    *[v.alias(f"delta_{n}") for n, v in delta.items()], (delta["f1"] >= 0).alias("passed"))
