"""Acquire and validate stages: canonical tables from raw sources, ingest reports and validation reports."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rarewatch.functions.columns import text_to_double
from rarewatch.operators import validate
from rarewatch.profiles import CARD, CHAIN, CREDIT, Profile
from rarewatch.session import new_folder
from rarewatch.sources import csv
from rarewatch.sources.tables import load

log = logging.getLogger("rarewatch")


class RowFloorError(RuntimeError):
    """The ingested table has fewer rows than the profile's floor."""


class ValidationFailed(RuntimeError):
    """A validation report did not pass; the report was saved first."""


def whole_number(c: Column) -> Column:
    """A number (or numeric text) as int when it is a whole number; null otherwise."""
    d = c if not isinstance(c, str) else F.col(c)
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None)).when(d == F.floor(d), d.try_cast("int"))


def label_from_text(c: str) -> Column:
    """Raw label text, trimmed and read as a number, as an int label; null when null, unparsable or fractional."""
    return whole_number(text_to_double(F.col(c))).cast("int")


def canonical(df: DataFrame, profile: Profile, label: Column | None = None) -> DataFrame:
    """Key, features as double and the int label, in canonical order; fails naming missing features."""
    missing = validate.missing_columns(df, [profile.key, *profile.features])
    if missing:
        raise validate.MissingColumns(missing)
    if label is None:
        label = whole_number(F.col(f"`{profile.label}`").cast("double")).cast("int")
    return df.select(F.col(profile.key).cast("bigint").alias(profile.key),
                     *[F.col(f"`{c}`").cast("double").alias(c) for c in profile.features],
                     label.alias(profile.label))


def ingest_report(df: DataFrame, profile: Profile) -> DataFrame:
    """One row: n_rows, n_columns (features and label), positive_rate (share of label 1, 0 when empty), ok."""
    n_cols = len([c for c in df.columns if c != profile.key])
    agg = df.agg(F.count("*").alias("n_rows"), F.count_if(F.col(profile.label) == 1).alias("pos"))
    return agg.select(F.col("n_rows").cast("bigint").alias("n_rows"), F.lit(n_cols).cast("int").alias("n_columns"),
                      F.coalesce(F.try_divide(F.col("pos").cast("double"), F.col("n_rows").cast("double")),
                                 F.lit(0.0)).alias("positive_rate"),
                      (F.col("n_rows") >= F.lit(profile.min_rows)).alias("ok"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a canonical table; CSV gets a header row."""
    if fmt == "csv":
        csv.write_csv(df, path)
    else:
        df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, profile: Profile, fmt: str = "parquet") -> DataFrame:
    """Read a canonical table back; CSV text is coerced to the profile's types."""
    if fmt == "csv":
        return csv.coerce_text(csv.read_text_csv(spark, path), profile.features, [profile.label], [profile.key])
    return spark.read.parquet(path)


def run_ingest(df: DataFrame, profile: Profile, out_dir: str, *, fmt: str = "parquet", enforce: bool = True,
               label: Column | None = None) -> DataFrame:
    """Write the canonical table to ``out_dir``, log the ingest report and fail after writing below the row floor."""
    table = canonical(df, profile, label)
    write_table(table, out_dir, fmt)
    written = read_table(df.sparkSession, out_dir, profile, fmt)
    report = ingest_report(written, profile).collect()[0]
    log.info("ingest %s: rows=%d columns=%d positive_rate=%.6f", profile.name, report["n_rows"], report["n_columns"],
             report["positive_rate"])
    if enforce and not report["ok"]:
        raise RowFloorError(f"{profile.name}: {report['n_rows']} rows, below the floor of {profile.min_rows}")
    return written


def ingest_card_transactions(spark: SparkSession, tables: str, *, out_dir: str | None = None,
                             enforce: bool = False, fmt: str = "parquet") -> DataFrame:
    """Acquire stage for card data: the canonical table, written and read back.

    ``enforce`` makes the job fail, after writing, when the table is below the
    profile's row floor.
    """
    out = out_dir or new_folder(spark, "card-canonical")
    return run_ingest(load(spark, tables, "card_txn"), CARD, out, fmt=fmt, enforce=enforce)


def ingest_credit_default(spark: SparkSession, tables: str, *, out_dir: str | None = None,
                          enforce: bool = False) -> DataFrame:
    """Acquire stage for credit data: the raw target renamed to Class and read as a number."""
    out = out_dir or new_folder(spark, "credit-canonical")
    raw = load(spark, tables, "credit_default")
    return run_ingest(raw, CREDIT, out, enforce=enforce, label=label_from_text("default_flag"))


def chain_features(raw: DataFrame) -> DataFrame:
    """A headerless chain feature table named by position: txId, time_step, f1..fN."""
    n = len(raw.columns) - 2
    return raw.toDF("txId", "time_step", *[f"f{i}" for i in range(1, n + 1)])


def encode_chain_labels(classes: DataFrame) -> DataFrame:
    """Distinct class rows without "unknown"; Class 1 for exactly "1", else 0."""
    d = classes.select("txId", "class").distinct().filter(F.col("class") != "unknown")
    return d.select(F.col("txId").cast("bigint").alias("txId"),
                    F.when(F.col("class") == "1", 1).otherwise(0).cast("int").alias("Class"))


def labelled_chain(features: DataFrame, classes: DataFrame) -> DataFrame:
    """Features joined to their encoded class on txId; rows without a class, or with class unknown, drop out."""
    feats = chain_features(features)
    return feats.join(encode_chain_labels(classes), "txId", "inner").select(
        F.col("txId").cast("bigint").alias("txId"), F.col("time_step").cast("int").alias("time_step"),
        *[F.col(c).cast("double").alias(c) for c in feats.columns[2:]], "Class")


def ingest_chain_transactions(spark: SparkSession, tables: str, *, out_dir: str | None = None,
                              enforce: bool = False) -> DataFrame:
    """Acquire stage for chain data: the labelled table with id and step kept, written and read back."""
    out = out_dir or new_folder(spark, "chain-labelled")
    table = labelled_chain(load(spark, tables, "chain_txn_features"), load(spark, tables, "chain_txn_classes"))
    write_table(table, out)
    written = spark.read.parquet(out)
    rep = written.agg(F.count("*").alias("n"), F.avg(F.col("Class").cast("double")).alias("rate")).collect()[0]
    log.info("ingest chain: rows=%d positive_rate=%s", rep["n"], rep["rate"])
    if enforce and rep["n"] < CHAIN.min_rows:
        raise RowFloorError(f"chain: {rep['n']} rows, below the floor of {CHAIN.min_rows}")
    return written


class DeliveryMissing(RuntimeError):
    """A table that should have been delivered has no rows or no files."""


def _delivered(read, name: str, path: str) -> DataFrame:
    try:
        df = read(path)
        if df.columns and df.limit(1).count():
            return df
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    raise DeliveryMissing(f"{name}: nothing delivered at {path}")


def ingest_chain_csv(spark: SparkSession, features_path: str, classes_path: str, *, out_dir: str | None = None,
                     enforce: bool = False) -> DataFrame:
    """Acquire stage for chain data as delivered: one labelled CSV table with a header, written and read back.

    Features are CSV files without column names, in any folders below ``features_path``; their columns are
    txId, time_step and then f1 to fN. Classes are a CSV table with a header. The job fails when either has
    no rows, and with ``enforce`` when the written table is below the row floor.
    """
    raw = _delivered(lambda p: csv.read_positional_csv(spark, p), "features", features_path)
    classes = _delivered(lambda p: csv.read_text_csv(spark, p), "classes", classes_path)
    names = raw.columns[2:]
    features = csv.coerce_text(raw, names, ["time_step"], ["txId"]).select(*raw.columns)
    out = out_dir or new_folder(spark, "chain-csv")
    csv.write_csv(labelled_chain(features, classes), out)
    text = csv.read_text_csv(spark, out)
    table = csv.coerce_text(text, names, ["time_step", CHAIN.label], [CHAIN.key]).select(*text.columns)
    report = ingest_report(table, CHAIN).first()
    log.info("ingest chain CSV: rows=%d columns=%d positive_rate=%.6f", report["n_rows"], report["n_columns"],
             report["positive_rate"])
    if enforce and not report["ok"]:
        raise RowFloorError(f"chain: {report['n_rows']} rows, below the floor of {CHAIN.min_rows}")
    return table


def encode_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Encoded chain classes: one row per labelled txId."""
    return encode_chain_labels(load(spark, tables, "chain_txn_classes"))


def coerce_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw credit target text with the int label it reads as and its row count."""
    raw = load(spark, tables, "credit_default")
    return raw.groupBy(F.col("default_flag").alias("raw")).agg(F.count("*").alias("rows")).select(
        "raw", label_from_text("raw").alias("Class"), F.col("rows").cast("bigint").alias("rows"))


def canonical_projection(spark: SparkSession, tables: str) -> DataFrame:
    """The card feature columns in canonical order; fails naming any missing one."""
    return validate.canonical_projection(load(spark, tables, "card_txn"), CARD.features)


def schema_check(spark: SparkSession, tables: str) -> DataFrame:
    """Declared, missing and extra columns of the card table with uncoercible value counts."""
    return validate.schema_check(load(spark, tables, "card_txn"), CARD)


def value_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Failing-row counts of every value check on the card table."""
    return validate.value_checks(load(spark, tables, "card_txn"), CARD)


def ingest_check(spark: SparkSession, tables: str, min_rows: int = CARD.min_rows) -> DataFrame:
    """Rows, columns, positive rate and row-floor verdict of the card table."""
    df = load(spark, tables, "card_txn").drop(CARD.key)
    agg = df.agg(F.count("*").alias("n_rows"), F.count_if(F.col("Class") == 1).alias("pos"))
    return agg.select(F.col("n_rows").cast("bigint").alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"),
                      F.coalesce(F.try_divide(F.col("pos").cast("double"), F.col("n_rows").cast("double")),
                                 F.lit(0.0)).alias("positive_rate"),
                      (F.col("n_rows") >= F.lit(min_rows)).alias("ok"))


def run_validation(df: DataFrame, profile: Profile, report_dir: str, *, fail: bool = True) -> DataFrame:
    """Compute the validation report, save it as JSON, then raise ValidationFailed if it did not pass."""
    report = validate.validation_report(df, profile)
    report.coalesce(1).write.mode("overwrite").json(report_dir)
    saved = df.sparkSession.read.schema(report.schema).json(report_dir)
    if fail and not saved.collect()[0]["passed"]:
        raise ValidationFailed(f"validation of {profile.name} failed; report at {report_dir}")
    return saved


def validate_card_dataset(spark: SparkSession, tables: str, *, report_dir: str | None = None,
                          fail: bool = False) -> DataFrame:
    """Validation stage for the card table: the saved report row (``fail`` raises when it did not pass)."""
    out = report_dir or new_folder(spark, "card-validation")
    return run_validation(load(spark, tables, "card_txn"), CARD, out, fail=fail)
