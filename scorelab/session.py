"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "scorelab") -> SparkSession:
    """A single-JVM session configured like the cluster jobs expect.

    Adaptive execution is on so that Spark coalesces small shuffles, splits
    skewed partitions and turns small joins into broadcasts at run time.
    """
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("SCORELAB_DRIVER_MEMORY", "8g"))
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``.  A session on one machine
    that has none gets a new private folder; on a cluster, whose executors
    could not see such a folder, a missing setting is an error.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="scorelab-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, for Python code that runs in tasks.

    Executors of a cluster don't see the folder that the package was imported
    from; Spark distributes a zip file of its modules, once per application.
    """
    context = spark.sparkContext
    if getattr(context, "_scorelab_shipped", False):
        return
    root = Path(__file__).resolve().parent
    folder = tempfile.TemporaryDirectory(prefix="scorelab-")
    archive = os.path.join(folder.name, "scorelab_package.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(root.rglob("*.py")):
            out.write(module, module.relative_to(root.parent))
    context.addPyFile(archive)
    context._scorelab_shipped = folder  # kept until the application ends


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/scorelab/{job}/{uuid.uuid4().hex}"


_settings_lock = threading.Lock()
#: Of each setting that running queries have changed: their number, and the value from before the first.
_changed: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session while a query runs; threads may overlap."""
    key = spark, name
    with _settings_lock:
        running, before = _changed.get(key) or (0, spark.conf.get(name, None))
        _changed[key] = running + 1, before
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            running, before = _changed.pop(key)
            if running > 1:
                _changed[key] = running - 1, before
            elif before is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, before)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have the shuffle files of a query removed when it ends."""
    return setting(spark, SHUFFLE_CLEANUP, "true")


@contextmanager
def filtered_joins(spark: SparkSession, keys: int) -> Iterator[None]:
    """Have joins with a filtered side of about ``keys`` keys drop rows of the other side before they are shuffled.

    Spark does so by a Bloom filter of the keys, on its own only for very large tables.
    """
    bloom = "spark.sql.optimizer.runtime.bloomFilter"
    with ExitStack() as stack:
        for name, value in (("enabled", "true"), ("applicationSideScanSizeThreshold", "0"),
                            ("creationSideThreshold", str(1 << 50)), ("expectedNumItems", str(max(keys, 1))),
                            ("numBits", str(max(10 * keys, 1 << 16)))):
            stack.enter_context(setting(spark, f"{bloom}.{name}", value))
        yield


def materialize(df, job: str, spread: bool = True):
    """Write ``df`` under the shared folder and read it back.

    Used before iterative work (model fitting, repeated scoring): the written
    table cuts the lineage, so a lost executor re-reads files instead of
    recomputing the whole upstream plan.  With ``spread`` the rows are first
    spread evenly over the cluster's cores, so every later pass over them
    runs on all cores.  The shuffle files of the write go once it has ended;
    nothing reads them again, and without this they would fill the disks until
    the application ends.
    """
    spark = df.sparkSession
    path = job_dir(spark, job)
    if spread:
        df = df.repartition(spark.sparkContext.defaultParallelism)
    with shuffle_cleanup(spark):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
