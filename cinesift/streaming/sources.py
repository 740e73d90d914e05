"""File stream sources over Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def parquet_stream(spark: SparkSession, path: str, schema: str,
                   max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
    """Stream the files of a Parquet table (a folder, or a single file).

    New files dropped into the folder are picked up by later micro-batches;
    each batch is bounded by ``max_files_per_trigger`` if given, else by
    ``max_bytes_per_trigger``, so that a long load commits as it goes.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)
