"""Session helpers.

Jobs never pick a machine-local folder on a cluster: durable intermediate
tables and job outputs live under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh temporary folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
BROADCAST_KEY = "spark.sql.autoBroadcastJoinThreshold"


def build_session(master: str = "local[*]", app_name: str = "tallyhouse", **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at run time; session time is UTC so that calendar fields
    of instants do not depend on the machine.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be configured; in local mode an unset value
    is replaced by a new temporary folder, registered for ``checkpoint()``.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    registered = spark.sparkContext.getCheckpointDir()
    if root and not registered:
        spark.sparkContext.setCheckpointDir(root)
    root = root or registered
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tallyhouse-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def saved(df, purpose: str):
    """Writes ``df`` once to the shared folder and returns the written table.

    Later stages read files that survive a lost executor, and their plans
    start from plain scans, so adaptive execution can split skewed joins.
    """
    path = f"{scratch_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_broadcasts(spark: SparkSession, most: int = 1 << 20) -> Iterator[None]:
    """Joins that run inside broadcast tables of at most ``most`` bytes.

    Every broadcast passes through the driver; a job of many joins over a growing log would send it a part of the log
    for each of them.
    """
    before = spark.conf.get(BROADCAST_KEY)
    spark.conf.set(BROADCAST_KEY, str(min(most, spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())))
    try:
        yield
    finally:
        spark.conf.set(BROADCAST_KEY, before)


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Makes this package importable in executor Python workers.

    Operators that run Python in tasks (``mapInPandas``) refer to functions
    of this package; the package is zipped once per application and added
    with ``addPyFile``, the programmatic form of ``--py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tallyhouse-lib-")
    archive = os.path.join(folder, "tallyhouse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def durable(df):
    """A reliable checkpoint of ``df`` that computes it only once.

    A reliable checkpoint writes the data in a second job after the first
    action; keeping the rows cached meanwhile spares that job from running
    the plan again.  The cache is released once the files are written.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved
