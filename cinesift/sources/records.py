"""Schemaless JSON records: parsing, quarantine and file scans.

Raw records arrive as ``(pos, record)``: a position that sorts in dump order
and one JSON object text.  Parsing keeps each record in two maps (see
``cinesift.functions.records``) so that keys differing only in case, values of
mixed types and keys present with JSON null all survive until the film-specific
steps decide what to do with them.  Texts that are not JSON objects are set
aside with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.records import is_json, kind_map, last_wins, parse_text_map, parse_variant_map
from cinesift.operators.filters import keep_rows
from cinesift.sources.ranges import JSON_ARRAY, scan_ranges

REASON_INVALID = "invalid_json"
REASON_NOT_OBJECT = "not_object"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects nested in a record repeat a key.

    Without this session setting, the value types of such a record are lost.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_records(raw: DataFrame, pos: str = "pos", record: str = "record",
                  with_kinds: bool = True) -> DataFrame:
    """Valid JSON objects as ``(pos, rec, kinds)``; other texts are left out.

    Each map is parsed once per record.  ``kinds`` needs a second parse (to a
    variant map); callers that only test key presence or read string values
    can skip it.
    """
    allow_repeated_keys(raw.sparkSession)
    cols = [F.col(pos).alias("pos"), parse_text_map(F.col(record)).alias("rec")]
    if with_kinds:
        cols.append(parse_variant_map(F.col(record)).alias("vmap"))
    kept = keep_rows(raw.select(*cols), F.col("rec").isNotNull())
    out = [F.col("pos"), last_wins(F.col("rec")).alias("rec")]
    if with_kinds:
        out.append(kind_map(F.col("vmap")).alias("kinds"))
    return kept.select(*out)


def quarantine_records(raw: DataFrame, pos: str = "pos", record: str = "record") -> DataFrame:
    """Rows whose text is not a JSON object, with ``reason``.

    ``invalid_json`` when the text does not parse (for example a cut-off
    record), ``not_object`` when it is valid JSON of another kind.
    """
    as_object = parse_text_map(F.col(record))
    reason = F.when(is_json(F.col(record)), F.lit(REASON_NOT_OBJECT)).otherwise(F.lit(REASON_INVALID))
    return (raw.where(as_object.isNull())
            .select(F.col(pos).alias("pos"), F.col(record).alias("record"), reason.alias("reason")))


def scan_json_records(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """Read JSON records from files as ``(pos, record)`` texts.

    ``lines=False`` reads files that each hold one JSON array, cut into ranges so
    that many tasks share a large file; a file that is not a complete array
    fails the job.  ``lines=True`` reads JSON Lines.  ``pos`` is a sortable struct
    taken at the scan (file, then the record's place in it), so dump order
    survives any later shuffle.
    """
    if lines:
        raw = spark.read.text(path)
        return raw.select(
            F.struct(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row")).alias("pos"),
            F.col("value").alias("record"))
    found = scan_ranges(spark, path, JSON_ARRAY)
    cut = F.raise_error(F.concat(F.lit("not a complete JSON array: "), F.col("file"))).cast("array<string>")
    value = F.coalesce(F.from_json(F.concat(F.lit("["), "record", F.lit("]")), "array<string>"), cut)
    return found.select(F.struct("file", "item").alias("pos"), F.get(value, F.lit(0)).alias("record"))
