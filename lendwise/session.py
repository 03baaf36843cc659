"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC dates, adaptive execution (partition
# coalescing and skew-join splitting), and proleptic dates in Parquet so that
# the source's 0001-01-01 sentinel round-trips unchanged.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
}

# Long texts go to Python workers in batches of about this size. Both the executor and
# the worker hold a whole batch, so Spark's 64 MB count several times in each running task.
TEXT_BATCH_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "lendwise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def use_small_text_batches(spark: SparkSession) -> None:
    """From now on, this session hands rows to Python in batches of about ``TEXT_BATCH_BYTES``."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BATCH_BYTES))


@contextmanager
def shuffles_freed_early(spark: SparkSession) -> Iterator[None]:
    """Within this block, the shuffle files of each query are deleted as soon as it ends.

    Otherwise they stay on disk until the driver collects garbage, so a job of many steps
    holds the shuffles of several at once. For steps whose results are written or collected
    once: a frame that is run again would have to shuffle again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    It is the folder named by ``spark.checkpoint.dir``. Only a local session
    that names none (a test or a laptop run) gets a private temporary folder,
    registered as its checkpoint folder; a cluster session must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="lendwise-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/lendwise/{job}/{uuid.uuid4().hex}"



def materialize(spark: SparkSession, frame, job: str):
    """Write ``frame`` once under the shared folder and return a frame reading that copy.

    Used where several jobs read the same expensive intermediate: each then
    scans Parquet instead of re-running the plan, and the lineage is cut, so a
    lost executor recomputes from the copy rather than from the sources.
    """
    path = f"{run_dir(spark, job)}/data"
    frame.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def in_parallel(*steps: Callable[[], object]) -> list[object]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Each step submits its own jobs from its own thread, so the scheduler can
    run small jobs side by side instead of one after another; the first
    failure is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        wait(futures)
    return [f.result() for f in futures]
