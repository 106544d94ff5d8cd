"""Labels that arrive late: what a report knows on its date, counted by hand on made-up predictions."""

import datetime as dt

from rarewatch.plans import feedback
from rarewatch.session import new_folder

UTC = dt.timezone.utc


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=UTC)


def test_later_labels_change_later_reports_only(spark):
    # Made-up scores. Monday 5 January begins a week; Sunday 11 January still belongs to it.
    predictions = spark.createDataFrame(
        [("m", 1, 0.9, at(5)), ("m", 1, 0.9, at(5)), ("m", 2, 0.2, at(11, 23)), ("m", 3, 0.7, at(12)), ("n", 1, float("nan"), at(6))],
        "run_id string, item long, score double, predicted_at timestamp")
    thresholds = spark.createDataFrame([("m", 0.7), ("other", 0.1)], "run_id string, threshold double")
    out = new_folder(spark, "feedback-test")
    schema = "item long, label int, arrived_at timestamp"

    def report(day):
        rows = feedback.report_quality(predictions, f"{out}/labels", thresholds, ["item"], at(day), f"{out}/reports").collect()
        return {(r.run_id, r.week_start.day): tuple(r)[2:] for r in rows}

    assert report(10) == {("m", 5): (2, 0, 0, 0, 0, 0, 0.0, 0.0, False), ("m", 12): (1, 0, 0, 0, 0, 0, 0.0, 0.0, False),
                          ("n", 5): (1, 0, 0, 0, 0, 0, 0.0, 0.0, False)}
    first = spark.createDataFrame([(1, 1, at(14)), (2, 0, at(15)), (3, 0, at(21))], schema)
    for _ in range(2):  # delivered twice, kept once
        feedback.store_labels(first, f"{out}/labels", "a")
    assert report(14) == {("m", 5): (2, 1, 1, 0, 0, 0, 1.0, 1.0, False), ("m", 12): (1, 0, 0, 0, 0, 0, 0.0, 0.0, False),
                          ("n", 5): (1, 1, 0, 0, 1, 0, 0.0, 0.0, True)}
    # A correction: item 2 was positive after all.
    feedback.store_labels(spark.createDataFrame([(2, 1, at(20))], schema), f"{out}/labels", "b")
    assert report(15)["m", 5] == (2, 2, 1, 0, 0, 1, 1.0, 1.0, True)
    assert report(21)["m", 5] == (2, 2, 1, 0, 1, 0, 1.0, 0.5, True)
    assert report(21)["m", 12] == (1, 1, 0, 1, 0, 0, 0.0, 0.0, True)
    assert spark.read.parquet(f"{out}/reports/as_of=20260114T000000").where("complete").count() == 1
