"""Spark session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Every date and hour in the reports is a UTC date and hour.
UTC = "UTC"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(shuffle_bytes: int, partition_bytes: int = 128 * 1024 * 1024) -> int:
    """Initial shuffle partitions so that the largest shuffle splits into ~128 MB pieces.

    Adaptive execution merges small partitions afterwards but cannot split a
    partition it was given, so the initial number must be sized for the largest
    shuffle of the job (for a distinct over a few columns of the log, roughly the
    bytes of those columns).
    """
    return max(1, -(-shuffle_bytes // partition_bytes))


def build_session(
    master: str | None = None,
    app_name: str = "shoplens",
    conf: dict | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and RocksDB state.

    ``shuffle_partitions`` sets the initial partition count of adaptive shuffles (see
    :func:`shuffle_partitions_for`); leave it unset for small local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = {}
    if shuffle_partitions:
        sizing = {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle_partitions),
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
        }
    for key, value in {**DEFAULT_CONF, **sizing, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: days, hours and weekdays are UTC values."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


# Folders made for local sessions that had no spark.checkpoint.dir, one per session.
_LOCAL_DIRS: dict[int, str] = {}


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None over Spark Connect."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    sc = _context(spark)
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    return (master or "").startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, exported tables and saved models below it. When the
    setting is unset on a local session (tests, trial runs) a fresh folder is made
    and recorded; on a cluster an unset setting is an error, because a machine-local
    folder would not be visible to the executors.
    """
    sc = _context(spark)
    if sc is not None:
        path = sc.getConf().get("spark.checkpoint.dir", None)
    else:
        path = spark.conf.get("spark.checkpoint.dir", None)
    key = id(sc if sc is not None else spark)
    path = path or _LOCAL_DIRS.get(key)
    if not path:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running shoplens jobs")
        path = tempfile.mkdtemp(prefix="shoplens-")
        _LOCAL_DIRS[key] = path
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def kept_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder below the shared folder that later runs over the same ``base_dir`` find again."""
    place = base_dir.rstrip("/") if "://" in base_dir else os.path.abspath(base_dir)
    return f"{shared_dir(spark)}/{name}-{hashlib.sha1(place.encode()).hexdigest()[:12]}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
