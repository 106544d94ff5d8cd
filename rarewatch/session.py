"""Session helpers: shared work folders and a session builder for local runs."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rarewatch",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    work_root(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local session without one gets a fresh temporary folder;
    on a cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running rarewatch jobs")
        path = tempfile.mkdtemp(prefix="rarewatch-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def model_root(spark: SparkSession) -> str:
    """Where fitted models are kept for later sessions.

    ``spark.rarewatch.models`` names the folder; without it, models go below ``spark.checkpoint.dir``
    itself, not below the part of it that belongs to one session.
    """
    path = (spark.conf.get("spark.rarewatch.models", None) or spark.conf.get("spark.checkpoint.dir", None)
            or work_root(spark))
    return f"{path.rstrip('/')}/rarewatch-models"


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work root for one job's outputs."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "rarewatch-out", f"{name}-{uuid.uuid4().hex[:12]}")


_shipped: set[int] = set()
_shipping = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would), once per context.

    Jobs may call this from several threads; the others wait for the first.
    """
    import shutil

    sc = spark.sparkContext
    with _shipping:
        if id(sc) in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        stage = tempfile.mkdtemp(prefix="rarewatch-pyfiles-")
        archive = shutil.make_archive(os.path.join(stage, "rarewatch"), "zip", os.path.dirname(pkg_dir), "rarewatch")
        sc.addPyFile(archive)
        _shipped.add(id(sc))


def checkpointed(df):
    """Materialise ``df`` in the session's shared checkpoint folder, cutting its lineage.

    Later plans start from the written data, which also survives the loss of
    the executors that computed it.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
