"""Session helpers: a sensible local session and shared scratch folders."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SCRATCH_FOLDER = "trellis-scratch"


def build_session(app_name: str = "trellis", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs assume.

    UTC session time keeps hour and window arithmetic epoch aligned when
    timestamps are shown; adaptive execution coalesces small shuffle
    partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that need scratch space (stream checkpoints, exported files)
    write below it, so every executor and the Spark driver see the same files.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by
        # everything that runs in it.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "(for example with SparkContext.setCheckpointDir) before running "
            "jobs that write scratch output")
    return root.rstrip("/")


def fresh_scratch(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{SCRATCH_FOLDER}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint root and read it back, for
    results that several later steps need.

    These steps then read files instead of repeating the work when an executor is
    lost, and Spark knows the table's true size when it picks a join."""
    path = fresh_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``trellis`` importable in the session's Python workers.

    Pandas UDFs and ``mapInPandas`` functions of this package are pickled by
    reference, so executors must be able to import it. This zips the
    installed package once per Spark context and adds it with
    ``addPyFile``, which distributes it to every executor."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="trellis-package-")
    archive = shutil.make_archive(os.path.join(out_dir, "trellis"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="trellis")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
