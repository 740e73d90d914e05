"""Tables that are republished as a whole.

Each version goes to a folder of its own below the table's folder, and readers
take the newest finished one.  They never see a table half written or missing,
also when a job is stopped while it writes.  A stream keeps the last few
versions that it made; all others stay until their owner removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def publish_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the newest version of ``table`` and return that version's folder."""
    folder = f"{table.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return folder


def batch_publisher(table: str, keep: int = 3) -> Callable[[DataFrame], None]:
    """A function that publishes a stream's batches as versions of ``table``.

    Of the versions that it made itself, it keeps the last ``keep``, so a table
    doesn't grow with the number of batches.  A reader of an older one has to
    read again.
    """
    made: list[str] = []

    def publish(df: DataFrame) -> None:
        made.append(publish_version(df, table))
        while len(made) > max(1, keep):
            old = df.sparkSession._jvm.org.apache.hadoop.fs.Path(made.pop(0))
            old.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(old, True)

    return publish


def read_newest(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of ``table`` whose write has finished."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/*/_SUCCESS")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = [mark.getPath().getParent() for mark in fs.globStatus(marks)]
    if not finished:
        raise FileNotFoundError(f"no finished version of table {table}")
    return spark.read.parquet(max(finished, key=lambda path: path.getName()).toString())
