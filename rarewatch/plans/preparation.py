"""Prepare stages: deduplicate, split, scale and sample labelled tables without leakage."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.operators import prepare, validate
from rarewatch.profiles import CARD, Profile
from rarewatch.session import checkpointed, new_folder
from rarewatch.sources.tables import load

log = logging.getLogger("rarewatch")

SPLITS = ("train", "val", "test")


def _labelled(df: DataFrame, label: str = "Class") -> DataFrame:
    return df.filter(F.col(label).isNotNull() & F.col(label).cast("double").isin(0.0, 1.0)).withColumn(
        label, F.col(label).cast("int"))


def dedup_report(groups: DataFrame) -> dict:
    """Rows in, rows kept, rows removed and the removed share, from dedup groups."""
    r = groups.agg(F.sum("copies").alias("rows"), F.count("*").alias("kept")).collect()[0]
    rows, kept = int(r["rows"] or 0), int(r["kept"])
    removed = rows - kept
    return {"rows": rows, "kept": kept, "removed": removed, "share": removed / rows if rows else 0.0}


def dedup_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of card rows equal on every feature and the label: smallest txn_id and copies."""
    groups = checkpointed(prepare.dedup_groups(load(spark, tables, "card_txn"), CARD.columns, CARD.key))
    report = dedup_report(groups)
    log.info("dedup card: rows=%d kept=%d removed=%d share=%.6f", report["rows"], report["kept"], report["removed"],
             report["share"])
    return groups.select(F.col(CARD.key).cast("bigint").alias(CARD.key), F.col("copies").cast("bigint").alias("copies"))


def stratified_split(spark: SparkSession, tables: str, *, seed: int = 42) -> DataFrame:
    """Seeded 70/15/15 split of labelled card rows with exact per-class sizes."""
    df = _labelled(load(spark, tables, "card_txn")).select(CARD.key, "Class")
    return prepare.stratified_split(df, "Class", CARD.key, seed=seed).select(CARD.key, "Class", "split")


def _temporal_input(spark: SparkSession, tables: str) -> DataFrame:
    df = _labelled(load(spark, tables, "card_txn"))
    return df.filter(F.col("Time").isNotNull() & ~F.isnan("Time"))


def temporal_split(spark: SparkSession, tables: str) -> DataFrame:
    """Chronological split by (Time, txn_id): latest 15% test, the 15% before validation."""
    df = _temporal_input(spark, tables).select(CARD.key, "Time")
    return prepare.positional_split(df, ["Time", CARD.key]).select(CARD.key, "Time", "split")


def split_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, positives and rate per split of the chronological card split; every split present."""
    df = _temporal_input(spark, tables).select(CARD.key, "Time", "Class")
    s = prepare.positional_split(df, ["Time", CARD.key])
    names = spark.createDataFrame([(n,) for n in SPLITS], "split string")
    agg = s.groupBy("split").agg(F.count("*").alias("rows"), F.count_if(F.col("Class") == 1).alias("positives"))
    out = names.join(agg, "split", "left").fillna(0, ["rows", "positives"])
    return out.select("split", F.col("rows").cast("bigint").alias("rows"),
                      F.col("positives").cast("bigint").alias("positives"),
                      F.coalesce(F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double")),
                                 F.lit(0.0)).alias("rate"))


def baseline_sample(spark: SparkSession, tables: str, *, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """The drift baseline: exactly round(0.2 * c) rows of each class c, fixed by the seed."""
    df = _labelled(load(spark, tables, "card_txn")).select(CARD.key, "Class")
    s = prepare.per_class_sample(df, "Class", CARD.key, fraction, seed=seed)
    return s.filter("in_sample").select(CARD.key, "Class")


def fixed_sample(spark: SparkSession, tables: str, *, n: int = 500, seed: int = 42) -> DataFrame:
    """A seeded sample of min(n, rows) card rows."""
    df = load(spark, tables, "card_txn").select(CARD.key, "Time", "Amount", "Class")
    return prepare.fixed_sample(df, CARD.key, n, seed=seed)


def robust_scaler_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Median and interquartile range of the card table's scaled columns (exact quartiles)."""
    params = prepare.fit_robust_scaler(load(spark, tables, "card_txn"), CARD.scaled)
    return prepare.scaler_frame(spark, params).select("column", "median", "q1", "q3", "iqr")


def robust_scaler_fit_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Robust scaler statistics from approximate quartiles, for very large training tables."""
    params = prepare.fit_robust_scaler(load(spark, tables, "card_txn"), CARD.scaled, exact=False)
    return prepare.scaler_frame(spark, params).select("column", "median", "q1", "q3", "iqr")


def robust_scale(spark: SparkSession, tables: str) -> DataFrame:
    """The card table with Time and Amount robust-scaled by statistics of the same table."""
    df = load(spark, tables, "card_txn")
    params = prepare.fit_robust_scaler(df, CARD.scaled)
    return prepare.apply_robust_scaler(df, params).select(CARD.key, "Time", "Amount", "V1")


@dataclass
class Prepared:
    """A prepared table (key, scaled features, label, split, in_baseline) and its scaler."""

    table: DataFrame
    scaler: list
    dedup: dict
    out_dir: str | None


def distinct_rows(df: DataFrame, profile: Profile) -> tuple[DataFrame, dict]:
    """Valid rows, each distinct one once under its smallest key; and the report on what deduplication removed."""
    cols = [profile.key, *profile.features, profile.label]
    valid = df.select(*cols).filter(validate.valid_rows(profile)).withColumn(
        profile.label, F.col(profile.label).cast("int"))
    groups_in = valid.groupBy(*[F.col(f"`{c}`") for c in profile.columns])
    deduped = groups_in.agg(F.min(profile.key).alias(profile.key), F.count("*").alias("__copies"))
    deduped = checkpointed(deduped)
    report = dedup_report(deduped.select(F.col("__copies").alias("copies")))
    log.info("dedup %s: rows=%d kept=%d removed=%d share=%.6f", profile.name, report["rows"], report["kept"],
             report["removed"], report["share"])
    return deduped.select(*cols), report


def split_rows(df: DataFrame, profile: Profile, *, method: str = "stratified", seed: int = 42, test: float = 0.15,
               val: float = 0.15) -> tuple[DataFrame, dict]:
    """Valid rows, each distinct one once, with ``split``; and the report on what deduplication removed.

    ``method`` is "stratified" (seeded, exact per-class sizes) or "temporal" (ordered by the profile's
    time column, then the key). Without a time column the split is stratified.
    """
    if method not in ("stratified", "temporal"):
        raise ValueError(f"unknown split method {method!r}")
    if method == "temporal" and (profile.time is None or profile.time not in df.columns):
        log.warning("split %s: no time column, so rows are split by class instead of by time", profile.name)
        method = "stratified"
    deduped, report = distinct_rows(df, profile)
    if method == "temporal":
        return prepare.positional_split(deduped, [profile.time, profile.key], test=test, val=val), report
    return prepare.stratified_split(deduped, profile.label, profile.key, test=test, val=val, seed=seed), report


def prepare_splits(df: DataFrame, profile: Profile, out_dir: str | None, *, method: str = "stratified",
                   seed: int = 42, test: float = 0.15, val: float = 0.15, baseline_fraction: float | None = 0.2,
                   scaled: tuple | None = None) -> Prepared:
    """Validate, deduplicate, split, fit the scaler on train, scale every split and flag a baseline.

    ``method`` is that of ``split_rows``. With ``out_dir`` the splits,
    the baseline and the scaler are written to sub-folders.
    """
    split, report = split_rows(df, profile, method=method, seed=seed, test=test, val=val)
    # The split is a comparison with literal cut keys over the materialised rows, so it is not stored again.
    scale_cols = tuple(scaled if scaled is not None else profile.scaled)
    params = prepare.fit_robust_scaler(split.filter(F.col("split") == "train"), scale_cols)
    scaled_df = prepare.apply_robust_scaler(split, params)
    if baseline_fraction is not None:
        scaled_df = prepare.per_class_sample(scaled_df, profile.label, profile.key, baseline_fraction, seed=seed,
                                             out="in_baseline", where=F.col("split") == "train")
    else:
        scaled_df = scaled_df.withColumn("in_baseline", F.lit(False))
    if out_dir:
        # The written splits are the materialised table; later steps read them back.
        scaled_df.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/splits")
        table = df.sparkSession.read.parquet(f"{out_dir}/splits").select(*scaled_df.columns)
    else:
        table = checkpointed(scaled_df)
    counts = table.groupBy("split").agg(F.count("*").alias("rows"),
                                        F.count_if(F.col(profile.label) == 1).alias("positives")).collect()
    for r in sorted(counts, key=lambda r: r["split"]):
        log.info("split %s %s: rows=%d positives=%d rate=%.6f", profile.name, r["split"], r["rows"], r["positives"],
                 r["positives"] / r["rows"] if r["rows"] else 0.0)
    if out_dir:
        table.filter("in_baseline").drop("split", "in_baseline").write.mode("overwrite").parquet(f"{out_dir}/baseline")
        prepare.scaler_frame(df.sparkSession, params).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/scaler")
    return Prepared(table, params, report, out_dir)


def prepare_card_splits(spark: SparkSession, tables: str, *, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Prepare stage for card data with the stratified split; writes splits, baseline and scaler."""
    out = out_dir or new_folder(spark, "card-prepared")
    p = prepare_splits(load(spark, tables, "card_txn"), CARD, out, seed=seed)
    return p.table.select(CARD.key, "split", "Time", "Amount", "in_baseline")


def prepare_temporal_splits(spark: SparkSession, tables: str, *, out_dir: str | None = None) -> DataFrame:
    """Prepare stage for card data with the chronological split; writes splits and scaler."""
    out = out_dir or new_folder(spark, "card-temporal")
    p = prepare_splits(load(spark, tables, "card_txn"), CARD, out, method="temporal", baseline_fraction=None)
    return p.table.select(CARD.key, "split", "Time", "Amount")
