"""Jobs over the raw film catalogue: cleaning and data-quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators.aggregates import value_counts
from cinesift.operators.dependencies import column_dependencies
from cinesift.operators.filters import domain_violations
from cinesift.operators.profile import conversion_failures, infer_text_types, null_profile
from cinesift.plans import catalog as C
from cinesift.plans import links as L
from cinesift.plans import near_titles as N
from cinesift.session import job_dir, new_run_dir
from cinesift.sinks.tables import create_table
from cinesift.sinks.versions import publish_version
from cinesift.sources.tables import CATALOG_COLUMNS, load_catalog


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-adult rows with repaired types; strict columns fail the job."""
    return C.clean_catalog(load_catalog(spark, data_dir))


def clean_catalog_tolerant(spark: SparkSession, data_dir: str, report_to: str | None = None) -> DataFrame:
    """Non-adult rows; id and popularity converted only if the whole column converts.

    The values that fail are counted in table ``report_to``
    (``column_name, failures``; see ``conversion_report_table``).
    """
    table, report = C.clean_catalog_tolerant(load_catalog(spark, data_dir))
    publish_version(report, report_to or conversion_report_table(spark))
    return table


def conversion_report_table(spark: SparkSession) -> str:
    """Where tolerant jobs publish their failure counts unless told otherwise; read it with ``read_newest``."""
    return f"{job_dir(spark, 'catalogue-conversions')}/failures"


def tolerant_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the tolerant cleaning reports beside its table: for id and
    popularity, the non-null kept values that do not convert
    (``column_name, failures``)."""
    _table, report = C.clean_catalog_tolerant(load_catalog(spark, data_dir))
    return report


def catalog_conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per converted column, values that do not convert, over all and kept rows."""
    raw = load_catalog(spark, data_dir)
    return conversion_failures(raw, C.CATALOG_TYPES, kept=F.col("adult") == F.lit(C.KEEP_ADULT))


def catalog_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose adult flag is neither True nor False (null included)."""
    return domain_violations(load_catalog(spark, data_dir), "adult", ["True", "False"])


def catalog_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(load_catalog(spark, data_dir))


def catalog_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_text_types(load_catalog(spark, data_dir))


def adult_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(load_catalog(spark, data_dir), "adult")


def video_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(C.non_adult(load_catalog(spark, data_dir)), "video")


def duplicate_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on more than one line, with the number of distinct lines among them.

    Lines are compared by a SHA-256 digest of all columns (nulls left out, so
    they equal each other but not an empty text); only ids and digests are
    shuffled, and both aggregates combine map-side.
    """
    raw = load_catalog(spark, data_dir).where(F.col("id").isNotNull())
    line = F.sha2(F.to_json(F.struct(*CATALOG_COLUMNS)), 256)
    lines = raw.groupBy("id", line.alias("line")).agg(F.count(F.lit(1)).alias("copies"))
    per_id = lines.groupBy("id").agg(F.sum("copies").cast("bigint").alias("lines"),
                                     F.count(F.lit(1)).alias("distinct_lines"))
    return per_id.where(F.col("lines") > 1)


def catalog_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the cleaned catalogue, alone or two together, determine
    others: real keys and redundant columns (``determined, determinants``)."""
    return column_dependencies(clean_catalog(spark, data_dir))


def duplicate_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films listed under two ids, by nearly equal title and year; their ratings are split."""
    return N.duplicate_films(clean_catalog(spark, data_dir))


def load_catalog_links(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the films' genres, companies, countries, languages and collections as table ``catalog_links`` and return it.

    Texts that can't be read go to table ``unreadable_links`` beside it, with film and column.
    """
    target = target or new_run_dir(spark, "links")
    create_table(L.nested_values(clean_catalog(spark, data_dir)), f"{target}/nested_values")
    values = spark.read.parquet(f"{target}/nested_values")
    create_table(L.unreadable(values), f"{target}/unreadable_links")
    create_table(L.links_of(values), f"{target}/catalog_links")
    return spark.read.parquet(f"{target}/catalog_links")
