"""Intermediate tables in the cluster's shared folder, and code for its Python workers."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import run_dir


TEXTS_PER_BATCH = 1000
ROW_GROUP = 32 << 20


def send_few_texts(spark: SparkSession) -> None:
    """Let the session's Python workers get at most a thousand rows at a time.

    Spark's own ten thousand texts can take a hundred megabytes, several times over: in the
    executor's buffers, in the worker's and again as Python strings.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(name)) > TEXTS_PER_BATCH:
        spark.conf.set(name, TEXTS_PER_BATCH)


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(spark: SparkSession, df: DataFrame, name: str, drop_shuffles: bool = False) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    The result has no lineage: a lost executor costs a reread, not a recomputation. A
    writing task holds one row group of whole texts, so row groups are kept small. With
    ``drop_shuffles`` Spark frees the disk that the shuffles behind ``df`` took as soon as
    it is written, not when their plan is collected as garbage.
    """
    path = run_dir(spark, name)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    if drop_shuffles:
        spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.option("parquet.block.size", ROW_GROUP).parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


_SENT: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, once per application.

    Executors then need no installed copy, and always run the code that planned the job.
    """
    context = spark.sparkContext
    if context.applicationId in _SENT:
        return
    root = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="shoplens-code-")) / "shoplens-package.zip"
    with zipfile.ZipFile(archive, "w") as package:
        for source in sorted(root.rglob("*.py")):
            package.write(source, source.relative_to(root.parent))
    context.addPyFile(str(archive))
    _SENT.add(context.applicationId)
