"""Session helpers: a local session for tests and the command line, independent jobs side by
side, and the shared folder where jobs cut lineage and keep their warehouse tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

#: Independent jobs that run side by side.
JOBS_AT_ONCE = 4


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ordermart") -> SparkSession:
    """A local session with settings suited to small inputs (tests, the CLI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("ORDERMART_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def at_once[T](jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Results, in order, of jobs that don't need each other. Several run side by side, so that
    executors done with one table's tasks go on with the next table.

    The first job in order that fails raises its error, and those not yet begun are left out."""
    pool = ThreadPoolExecutor(JOBS_AT_ONCE)
    try:
        # Each job keeps the caller's job group, scheduler pool and tags.
        begun = [pool.submit(inheritable_thread_target(SparkSession.active())(job)) for job in jobs]
        return [job.result() for job in begun]
    finally:
        pool.shutdown(cancel_futures=True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    On a cluster `spark.checkpoint.dir` must name a shared file system; it is read,
    never replaced. Only a local-mode session without the setting gets a fresh
    private folder, so that tests and laptop runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="ordermart-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def warehouse_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Where jobs keep their dated warehouse tables.

    `spark.ordermart.warehouse` wins when set; otherwise a folder beside the shared
    checkpoint folder. With `source_dir`, each source gets its own namespace so that
    two inputs never overwrite each other's snapshots.
    """
    root = spark.conf.get("spark.ordermart.warehouse", None)
    if not root:
        ckpt = ensure_checkpoint_dir(spark).rstrip("/")
        root = ckpt.rsplit("/", 1)[0] + "/ordermart-warehouse"
    if source_dir:
        tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:10]
        root = f"{root.rstrip('/')}/{os.path.basename(os.path.normpath(source_dir))}-{tag}"
    return root
