"""Session helpers: a tuned local session and access to the shared work folder.

Iterative jobs (graph traversals, component labelling, itemset levels) cut their
lineage with ``DataFrame.checkpoint()``, and streaming jobs keep their progress and
their stored tables under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on shared storage so that work survives the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "revmine", memory: str = "12g") -> SparkSession:
    """A local session configured the way the library expects a cluster session to be."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.driver.memory", memory))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh folder of its own (everything runs on
    one machine there); a cluster session without one is refused, because a folder local
    to one machine would not survive the loss of that machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: iterative and streaming jobs need a shared "
                "folder for checkpoints and stored tables")
        base = tempfile.mkdtemp(prefix="revmine-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_base(spark)}/revmine-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """The rows written to the shared work folder and read from there, which cuts the lineage.

    Computes the rows once, where an eager checkpoint does so twice, and forgets how they were
    partitioned; over many steps of a loop, what a checkpoint remembers of that slows planning.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark`` (once per context).

    Jobs that run Python on executors (``applyInPandas``) need the package there; it is
    zipped and handed to ``SparkContext.addPyFile``, which distributes it to every node.
    """
    sc = spark.sparkContext
    if getattr(sc, "_revmine_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="revmine-lib-"), "revmine.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._revmine_shipped = True
