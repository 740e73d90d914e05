"""Tables kept equal to a folder of files that are added, replaced or removed.

A ledger beside the data says which files are loaded: path, size, change time,
number of rows and the folder that holds them.  Files are loaded in portions,
and a portion counts once the ledger that lists it is published.  So a load that
is stopped leaves nothing half loaded and goes on where it was, and no row is
loaded twice.  Rows of replaced and removed files leave the table with their
line in the ledger; their data stays on disk until its owner removes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.sinks.versions import publish_version, read_newest

LEDGER = "file string, path string, size bigint, changed timestamp, rows bigint, folder string"


def _ledger(spark: SparkSession, table: str) -> DataFrame:
    try:
        return read_newest(spark, f"{table}/ledger")
    except FileNotFoundError:
        return spark.createDataFrame([], LEDGER)


def _files(spark: SparkSession, source: str, pattern: str) -> DataFrame:
    """The files at ``source`` as in a ledger; their contents are not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(source)
    return found.select(F.col("_metadata.file_path").alias("file"), "path", F.col("_metadata.file_size").alias("size"),
                        F.col("_metadata.file_modification_time").alias("changed"))


def sync_files(spark: SparkSession, source: str, table: str, schema: str, form: str = "parquet", pattern: str = "*.parquet",
               most_bytes: int = 64 << 30) -> DataFrame:
    """Bring ``table`` up to date with the files at ``source``; return ``file``, ``change`` and ``rows`` of every file.

    ``change`` is ``added``, ``replaced`` (another size or change time),
    ``removed`` or ``unchanged``, seen from the state that this run found;
    ``rows`` counts the file's rows in the table now.  Only added and replaced
    files are read, in portions of about ``most_bytes``.
    """
    table = table.rstrip("/")

    def kept(rows: DataFrame, purpose: str) -> DataFrame:
        return spark.read.parquet(publish_version(rows, f"{table}/{purpose}"))

    f, b = _files(spark, source, pattern).alias("f"), _ledger(spark, table).alias("b")
    same = (F.col("f.size") == F.col("b.size")) & (F.col("f.changed") == F.col("b.changed"))
    change = (F.when(F.col("b.file").isNull(), "added").when(F.col("f.file").isNull(), "removed")
              .when(same, "unchanged").otherwise("replaced"))
    # Stored, so that the plan stays as it is while files come and go.
    plan = kept(f.join(b, "file", "full").select("file", change.alias("change"), "f.path", "f.size", "f.changed", "b.rows", "b.folder"), "plans")
    if plan.where("change != 'unchanged'").isEmpty():
        return plan.select("file", "change", "rows")

    ledger = kept(plan.where("change = 'unchanged'").select("file", "path", "size", "changed", "rows", "folder"), "ledger")
    new = plan.where("change in ('added', 'replaced')")
    portions = -(-(new.agg(F.sum("size")).first()[0] or 0) // most_bytes)
    for portion in range(portions):
        some = new.where(F.pmod(F.xxhash64("file"), F.lit(portions)) == portion)
        paths = [r.path for r in some.select("path").collect()]
        if not paths:
            continue
        folder = f"{table}/data/{uuid.uuid4().hex}"
        (spark.read.schema(schema).format(form).load(paths).withColumn("of_file", F.sha1(F.col("_metadata.file_path").cast("binary")))
         .write.partitionBy("of_file").parquet(folder))
        held = (spark.read.schema(f"{schema}, of_file string").parquet(folder)
                .groupBy("of_file").agg(F.count(F.lit(1)).alias("n")))
        loaded = some.join(held, F.sha1(F.col("file").cast("binary")) == F.col("of_file"), "left").select(
            "file", "path", "size", "changed", F.coalesce("n", F.lit(0)).alias("rows"),
            F.concat(F.lit(f"{folder}/of_file="), "of_file").alias("folder"))
        ledger = kept(ledger.unionByName(loaded), "ledger")
    now = ledger.select("file", F.col("rows").alias("held"))
    return plan.join(now, "file", "left").select("file", "change", F.coalesce("held", F.lit(0)).alias("rows"))


def read_synced(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all files that the ledger of ``table`` lists."""
    folders = [r.folder for r in _ledger(spark, table.rstrip("/")).where("folder is not null").select("folder").collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
