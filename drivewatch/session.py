"""Session settings and the shared work folder.

Jobs that cut lineage, keep stream checkpoints or write intermediate tables
put them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
Only a local session without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering, ANSI casts, adaptive execution.
# The parsing stages of cleaning generate large methods; above 8,000 bytes of
# bytecode HotSpot does not JIT-compile a method, so whole-stage code that
# large is split back into per-operator code instead of being interpreted.
SESSION_DEFAULTS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "drivewatch",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Streams started inside run the reading checks as compiled code, in sessions of any settings.

    The Java machine interprets methods as large as the checks in one piece,
    which more than doubles their time. See ``SESSION_DEFAULTS``.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(min(int(usual), int(SESSION_DEFAULTS[key]))))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


@contextmanager
def few_state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams first started inside keep their state in ``most`` partitions, or the session's number if lower.

    Every micro-batch opens and commits each partition of the state, even an
    empty one. This is for state whose size does not follow the input. A stream
    that restarts keeps the number it began with.
    """
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(min(int(usual), most)))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


@contextmanager
def hashed_groups(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams started inside aggregate up to ``most`` groups a task by hashing, or the session's number if higher.

    Beyond that number, Spark sorts the readings to collect values or estimate
    quartiles. Its usual number is lower than that of the vaults in a few days.
    """
    key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(max(int(usual), most)))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from the session. When it is unset and the session runs in
    local mode, a private temporary folder is created and registered; on a
    cluster an unset folder is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    folder = tempfile.mkdtemp(prefix="drivewatch-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, local or shared, and ``path`` as that system takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/drivewatch/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Downstream stages then read the written copy, so an executor lost later
    does not force the whole plan above it to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
