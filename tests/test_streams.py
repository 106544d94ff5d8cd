"""Stream jobs equal their batch form over the same log, also when files arrive in several runs."""

import os
import shutil

import pytest

from rarewatch.operators import model
from rarewatch.plans.preparation import prepare_splits
from rarewatch.profiles import CARD
from rarewatch.session import new_folder
from rarewatch.sources.tables import load
from rarewatch.streaming import ratelimit as limit_stream


def chunked_log(spark, tables, n):
    """The request log written as ``n`` files in arrival order, in a new folder."""
    log = load(spark, tables, "score_requests")
    pdf = log.toPandas().sort_values("received_at", kind="mergesort")
    src = new_folder(spark, "log-files")
    os.makedirs(src)
    files = []
    for k in range(n):
        stage = new_folder(spark, "log-chunk")
        part = pdf.iloc[k * len(pdf) // n:(k + 1) * len(pdf) // n]
        spark.createDataFrame(part, log.schema).coalesce(1).write.parquet(stage)
        name = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
        files.append((os.path.join(stage, name), f"{src}/log-{k}.parquet"))
    return log, src, files


@pytest.fixture(scope="module")
def small_pipeline(spark, data_root):
    prep = prepare_splits(load(spark, f"{data_root}/sf0.01", "card_txn"), CARD, None)
    trees = model.fit_trees(prep.table.filter("split = 'train'"), CARD.features, "Class",
                            model.TreeSettings(n_trees=6, depth=3))
    return model.ScoringPipeline(CARD.features, prep.scaler, trees, 0.2, "stream-test", [], CARD.non_negative)


def test_log_may_be_a_folder_of_part_files(spark, data_root):
    tables = new_folder(spark, "folder-tables")
    log = load(spark, f"{data_root}/sf0.001", "score_requests")
    log.repartition(3).write.parquet(f"{tables}/score_requests.parquet")
    out = new_folder(spark, "folder-limits")
    limit_stream.run_rate_limit_stream(spark, tables, out, pattern="score_requests*.parquet")
    assert limit_stream.read_decisions(spark, out).count() == log.select("request_id", "received_at").distinct().count()
