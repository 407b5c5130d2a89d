"""Session construction and the shared work folder.

Jobs that publish tables (snapshots, partitioned copies, streaming state) write under
one shared folder. On a cluster that folder is the one named by ``spark.checkpoint.dir``;
only a local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tradewind") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory). A local
    session without one gets a new temporary folder; a cluster session without one is
    an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="tradewind-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows as written to the shared checkpoint folder, so that later steps don't compute them again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


# Settings for streams whose state never expires: it is kept on disk.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each shuffle partition has a store of its own; without this each reserves megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # All stores of an executor share this much memory outside the heap; the rest stays on disk.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
}


@contextlib.contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


# Session settings every job relies on.
JOB_CONF = {
    # Exports record instants in UTC, and month, quarter and year boundaries are UTC
    # boundaries; truncation functions follow the session zone.
    "spark.sql.session.timeZone": "UTC",
    # Written tables store timestamps as INT64 micros, so timestamp filters reach the scan.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Of a key that a JSON object repeats, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def utc_job(fn):
    """Run a job with the session settings it relies on (UTC time zone, micros timestamps)."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        for key, value in JOB_CONF.items():
            if spark.conf.get(key, None) != value:
                spark.conf.set(key, value)
        return fn(spark, *args, **kwargs)

    return run
