"""Profiling jobs: class balance, column summaries, histograms, class weights and chain step counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions.columns import ratio
from rarewatch.operators import describe
from rarewatch.plans.ingest import chain_features, labelled_chain
from rarewatch.profiles import CARD
from rarewatch.sources.tables import load


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per Class value of the card table, share, and the negative-to-positive ratio."""
    return describe.class_balance(load(spark, tables, "card_txn"), "Class")


def describe_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, sample stddev, min, exact quartiles and max per card feature."""
    return describe.describe_columns(load(spark, tables, "card_txn"), CARD.features)


def describe_columns_approx(spark: SparkSession, tables: str) -> DataFrame:
    """The same profile with approximate quartiles (rank error below 0.01%)."""
    return describe.describe_columns(load(spark, tables, "card_txn"), CARD.features, exact=False)


def class_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class density of card amounts over 59 bins from 0 to the 99th percentile."""
    return describe.class_histogram(load(spark, tables, "card_txn"), "Class", "Amount")


def class_weights(labels: DataFrame) -> DataFrame:
    """labels: dataset, label (0/1). Negatives, positives and the rounded and exact positive weight per dataset."""
    agg = labels.groupBy("dataset").agg(F.count_if(F.col("label") == 0).alias("negatives"),
                                        F.count_if(F.col("label") == 1).alias("positives"))
    exact = F.col("negatives").cast("double") / F.greatest(F.col("positives"), F.lit(1)).cast("double")
    return agg.select("dataset", F.col("negatives").cast("bigint").alias("negatives"),
                      F.col("positives").cast("bigint").alias("positives"), F.bround(exact, 2).alias("weight"),
                      exact.alias("weight_exact"))


def auto_class_weight(spark: SparkSession, tables: str) -> DataFrame:
    """Positive-class weight per labelled source: negatives over positives, rounded to two decimals."""
    card = load(spark, tables, "card_txn").select(F.lit("card").alias("dataset"), F.col("Class").alias("label"))
    flag = F.trim(F.col("default_flag"))
    credit = load(spark, tables, "credit_default").select(
        F.lit("credit").alias("dataset"), F.when(flag == "1", 1).when(flag == "0", 0).alias("label"))
    chain = labelled_chain(load(spark, tables, "chain_txn_features"), load(spark, tables, "chain_txn_classes")).select(
        F.lit("chain").alias("dataset"), F.col("Class").alias("label"))
    labels = card.unionByName(credit).unionByName(chain).filter(F.col("label").isin(0, 1))
    return class_weights(labels)


def class_balance_by_step(spark: SparkSession, tables: str) -> DataFrame:
    """Illicit, licit, unknown and unlabelled chain transactions per time step."""
    feats = chain_features(load(spark, tables, "chain_txn_features")).select("txId", "time_step")
    classes = load(spark, tables, "chain_txn_classes").select("txId", "class").distinct()
    j = feats.join(classes, "txId", "left")
    agg = j.groupBy("time_step").agg(
        F.count("*").alias("rows"), F.count_if(F.col("class") == "1").alias("illicit"),
        F.count_if(F.col("class") == "2").alias("licit"), F.count_if(F.col("class") == "unknown").alias("unknown"),
        F.count_if(F.col("class").isNull()).alias("missing"))
    return agg.select(F.col("time_step").cast("int").alias("time_step"),
                      *[F.col(c).cast("bigint").alias(c) for c in ("rows", "illicit", "licit", "unknown", "missing")],
                      ratio(F.col("illicit"), F.col("illicit") + F.col("licit")).alias("illicit_rate"))


def cutoff_split(spark: SparkSession, tables: str, cutoff: int = 34) -> DataFrame:
    """Size, positive rate and step range of the chain rows at or before and after a time-step cutoff."""
    lab = labelled_chain(load(spark, tables, "chain_txn_features"), load(spark, tables, "chain_txn_classes")).select(
        "time_step", "Class")
    side = F.when(F.col("time_step") <= cutoff, F.lit("train")).otherwise(F.lit("test"))
    agg = lab.groupBy(side.alias("split")).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("Class") == 1).alias("n_positives"),
        F.min("time_step").alias("min_step"), F.max("time_step").alias("max_step"))
    return agg.select("split", F.col("n_rows").cast("bigint").alias("n_rows"),
                      F.col("n_positives").cast("bigint").alias("n_positives"),
                      (F.col("n_positives") / F.col("n_rows")).alias("positive_rate"),
                      F.col("min_step").cast("int").alias("min_step"), F.col("max_step").cast("int").alias("max_step"))
