"""Session helpers: a local session for tests and tools, and shared storage paths.

On a cluster the session already names a shared `spark.checkpoint.dir` and a
`spark.sql.warehouse.dir`; the jobs only read those settings. A folder is set
here only when the session has none, as in local tests.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "claimscope") -> SparkSession:
    """A local session with the settings the jobs are written for."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession, layer_root: str | None = None) -> str:
    """Folder under which published tables are written.

    `claimscope.warehouse` wins when set; otherwise the session's SQL warehouse folder.
    """
    root = layer_root or spark.conf.get("claimscope.warehouse", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        root = root.rstrip("/") + "/claimscope"
    return root.rstrip("/")


def store_root(spark: SparkSession, feeds_root: str) -> str:
    """The feature store folder of one feed folder, under the session's warehouse."""
    tag = hashlib.sha1((feeds_root if ":" in feeds_root else os.path.abspath(feeds_root)).encode()).hexdigest()[:12]
    name = os.path.basename(feeds_root.rstrip("/")) or "feeds"
    return f"{warehouse_root(spark)}/feature_store/{name}-{tag}"


def at_once(*steps: Callable[[], object]) -> list:
    """The results of steps that need nothing from each other. Their Spark jobs run side by side, so that short stages of one
    leave no cores idle that another can use. When a step fails, the others end first; then its error is raised."""
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        return [found.result() for found in [pool.submit(inherit(step)) for step in steps]]


def run_folder(root: str) -> str:
    """A fresh sub-folder name for one run under `root`."""
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"
