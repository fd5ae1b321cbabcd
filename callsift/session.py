"""Session settings and the shared work folder.

Jobs that write (the call store, streaming checkpoints, round-trip files) put
their folders under the cluster's shared checkpoint folder, named by
`spark.checkpoint.dir`.  Only a local-mode session without that setting gets
a fresh temporary folder, since there the driver's disk is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local mode when absent."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get(_CHECKPOINT_CONF, None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_CONF} to a folder shared by all executors; jobs keep their tables there"
            )
        root = tempfile.mkdtemp(prefix="callsift-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, steps: Sequence[Callable[[], object]]) -> list:
    """Runs steps that do not need each other at the same time; returns their results in order.

    Small Spark jobs leave most cores idle and spend their time on planning.  All steps end before an error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [r.result() for r in running]


@contextmanager
def small_python_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Rows written meanwhile go to Python functions in batches of about `size`, for tables of long texts.

    By default a batch may hold ten thousand texts, which an executor keeps several times for each of its cores.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def local_session(cores: int = 8, app: str = "callsift") -> SparkSession:
    """A local session with settings suited to these jobs (tests and single-machine runs)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
