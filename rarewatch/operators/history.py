"""What each event's key did shortly before it: counts and mean values over sliding windows.

A key's events are first added up per instant. A running total over those instants then answers every
window as the difference of two points in time, so the work grows with the number of events, not with
the number of events in a window. Time is cut into days and each day carries the one before it, so a
busy key is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
DAY = 24 * HOUR
#: Values are added up exactly, to the millionth; larger ones than this count as this.
LARGEST = 1e21


def instant_history(events: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """One row per key and instant with events: ``key``, ``time``, ``txns_1h`` and ``mean_24h``.

    Both look back from the instant and leave it out: the events of the last hour, and the mean value
    over the last 24 hours, null without events. Events without a key or a time are left out.
    """
    exact = F.least(F.col(value), F.lit(LARGEST)).cast("decimal(28,6)")
    instants = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(
        F.col(key).alias("key"), F.unix_micros(time).alias("instant")).agg(F.count("*").alias("n"), F.sum(exact).alias("total"))
    day = F.floor(F.col("instant") / F.lit(DAY))
    nothing = F.lit(0).cast("decimal(38,6)")

    def point(back: int, name: str):
        """Asks for the totals before the instant ``back`` microseconds ago."""
        return F.struct(day.alias("day"), (F.col("instant") - back).alias("at"), F.lit(0).alias("adds"),
                        F.lit(name).alias("point"), F.lit(0).cast("bigint").alias("n"), nothing.alias("total"))

    def addition(later: int):
        return F.struct((day + later).alias("day"), F.col("instant").alias("at"), F.lit(1).alias("adds"),
                        F.lit(None).cast("string").alias("point"), F.col("n"), F.col("total").cast("decimal(38,6)").alias("total"))

    points = F.array(point(0, "now"), point(HOUR, "hour"), point(DAY, "day"), addition(0), addition(1))
    line = instants.select("key", "instant", F.explode(points).alias("p")).select("key", "instant", "p.*")
    # At equal times questions come before additions, so an instant never counts for itself.
    so_far = Window.partitionBy("key", "day").orderBy("at", "adds").rowsBetween(Window.unboundedPreceding, 0)
    line = line.withColumns({"n": F.sum("n").over(so_far), "total": F.sum("total").over(so_far)}).where("adds = 0")

    def before(name: str, column: str):
        return F.max(F.when(F.col("point") == name, F.col(column)))

    seen = line.groupBy("key", "day", "instant").agg(
        (before("now", "n") - before("hour", "n")).alias("txns_1h"), (before("now", "n") - before("day", "n")).alias("n"),
        (before("now", "total") - before("day", "total")).cast("double").alias("total"))
    return seen.select(F.col("key").alias(key), F.timestamp_micros("instant").alias(time), "txns_1h",
                       F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean_24h"))


def with_history(events: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``events`` with ``txns_1h``, ``mean_24h`` and ``ratio``, the value over that mean (null when it is null or 0).

    Events without a key or a time keep their row with nulls. ``events`` is read more than once.
    """
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    history = instant_history(events, key, time, value).withColumnsRenamed({key: "__key", time: "__time"})
    placed = events.where(known).join(history, (F.col(key) == F.col("__key")) & (F.col(time) == F.col("__time")))
    rest = events.where(~known).withColumns({"txns_1h": F.lit(None).cast("bigint"), "mean_24h": F.lit(None).cast("double")})
    return placed.drop("__key", "__time").unionByName(rest).withColumn("ratio", F.try_divide(value, "mean_24h"))
