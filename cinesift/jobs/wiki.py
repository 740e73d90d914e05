"""Jobs over the scraped wiki records: parsing, cleaning steps and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions import records as R
from cinesift.functions import text as T
from cinesift.operators.profile import pattern_coverage
from cinesift.operators.records import (explode_records, key_case_clashes, key_census,
                                        key_presence, presence_counts, records_to_table)
from cinesift.operators.slices import slice_rows
from cinesift.plans import wiki as W
from cinesift.sources.records import parse_records, quarantine_records
from cinesift.sources.tables import load_wiki


def _parsed(spark: SparkSession, data_dir: str, with_kinds: bool = True) -> DataFrame:
    return parse_records(load_wiki(spark, data_dir), with_kinds=with_kinds)


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.kept_film_fields(_parsed(spark, data_dir))


def read_wiki_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records as key/value rows: ``pos, key, value_type, value``."""
    return explode_records(_parsed(spark, data_dir))


def quarantined_wiki_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that are not JSON objects: ``pos, record, reason``."""
    return quarantine_records(load_wiki(spark, data_dir))


def wiki_records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column per key seen in any valid record."""
    return records_to_table(_parsed(spark, data_dir, with_kinds=False))


def filter_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the film records."""
    return W.filter_film_records(_parsed(spark, data_dir, with_kinds=False)).select("pos")


def merge_alias_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.merge_alias_keys(_parsed(spark, data_dir, with_kinds=False))


def collect_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.collect_alt_titles(_parsed(spark, data_dir, with_kinds=False))


def extract_imdb_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.extract_imdb_ids(_parsed(spark, data_dir))


def dedup_wiki_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dedup_wiki_records(_parsed(spark, data_dir))


def parse_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.parse_field(_parsed(spark, data_dir), "box_office")


def parse_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.parse_field(_parsed(spark, data_dir), "budget")


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.parse_field(_parsed(spark, data_dir), "release_date")


def parse_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.parse_field(_parsed(spark, data_dir), "running_time")


def clean_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per title id."""
    return W.clean_wiki(load_wiki(spark, data_dir))


def wiki_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after each cleaning stage, from a single pass over the records.

    The deduplicated count is the number of distinct title ids among film
    records, a null id counting as one.
    """
    raw = load_wiki(spark, data_dir)
    rec = R.parse_text_map(F.col("record"))
    flags = raw.select(rec.alias("rec"), R.parse_variant_map(F.col("record")).alias("vmap"))
    flags = flags.select(R.last_wins(F.col("rec")).alias("rec"), R.kind_map(F.col("vmap")).alias("kinds"))
    director = (F.map_contains_key("rec", F.lit(W.DIRECTOR_KEYS[0])) |
                F.map_contains_key("rec", F.lit(W.DIRECTOR_KEYS[1])))
    dl = F.coalesce(director & F.map_contains_key("rec", F.lit(W.LINK_KEY)), F.lit(False))
    film = dl & ~F.coalesce(F.map_contains_key("rec", F.lit(W.SERIES_KEY)), F.lit(False))
    marked = flags.select(F.col("rec").isNotNull().alias("parsed"), dl.alias("dl"), film.alias("film"),
                          F.when(film, W.title_id_of()).alias("imdb_id"))
    agg = marked.agg(F.count(F.lit(1)).alias("raw"), F.count_if("parsed").alias("parsed"),
                     F.count_if("dl").alias("dl"), F.count_if("film").alias("film"),
                     (F.count_distinct("imdb_id") +
                      F.coalesce(F.max(F.when(F.col("film") & F.col("imdb_id").isNull(), 1).otherwise(0)), F.lit(0)))
                     .alias("dedup"))
    names = [("raw", "raw"), ("parsed", "parsed"), ("director_and_link", "dl"),
             ("not_series", "film"), ("deduplicated", "dedup")]
    rows = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("stage_order"), F.lit(n).alias("stage"),
                                        F.col(c).cast("bigint").alias("rows"))
                               for i, (n, c) in enumerate(names)]))
    return agg.select(rows.alias("s")).select("s.stage_order", "s.stage", "s.rows")


def wiki_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: parsed records, records holding it, non-null values, nulls."""
    return key_presence(_parsed(spark, data_dir, with_kinds=False))


def wiki_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key and JSON value type."""
    return key_census(_parsed(spark, data_dir))


def wiki_key_case_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_case_clashes(_parsed(spark, data_dir, with_kinds=False))


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.alias_conflicts(_parsed(spark, data_dir, with_kinds=False))


# Fields of the free-text parsers: key -> column of the cleaned table.
FREE_TEXT_FIELDS = {"Box office": "box_office", "Budget": "budget", "Release date": "release_date",
                    "Running time": "running_time"}


def non_string_wiki_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept film records whose free-text fields hold lists, numbers or objects."""
    kept = _kept(spark, data_dir)
    fields = [(key, *W.unparsed(name)) for key, name in FREE_TEXT_FIELDS.items()]
    items = F.array(*[F.struct(F.lit(key).alias("key"), kind.alias("value_type"), text.alias("value"))
                      for key, text, kind in fields])
    odd = F.filter(items, lambda x: x["value_type"].isNotNull() &
                   ~x["value_type"].isin("string", "null"))
    return (kept.select("pos", F.explode(odd).alias("v"))
            .select("pos", "v.key", "v.value_type", "v.value"))


def prune_sparse_wiki_keys(spark: SparkSession, data_dir: str, max_null_fraction: float = 0.9) -> DataFrame:
    """Which fields of the cleaned wiki records are dense enough to keep."""
    kept = W.kept_film_records(_parsed(spark, data_dir), fields=W.resolved_fields())
    n, nulls = F.col("records"), F.col("records") - F.col("non_null")
    return presence_counts(kept, "fields", "field").select(
        "field", nulls.alias("null_count"), n.alias("rows"), (nulls < F.lit(max_null_fraction) * n).alias("kept"))


def slice_wiki_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five, the last five and ranks 3600-3604 of the raw dump.

    The slices are found by position alone; only their records are fetched.
    """
    raw = load_wiki(spark, data_dir)
    places = raw.select("pos")
    parts = [("head", slice_rows(places, "pos", 5)),
             ("tail", slice_rows(places, "pos", 5, from_end=True)),
             ("middle", slice_rows(places, "pos", 5, offset=3600))]
    out = None
    for name, df in parts:
        df = df.select(F.lit(name).alias("slice"), "rank", "pos")
        out = df if out is None else out.unionByName(df)
    return out.join(raw, "pos").select("slice", "rank", "pos", "record")


def _texts(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    """``pos, text`` of the kept film records whose field is a string or a list."""
    text = R.list_to_text(*W.unparsed(field))
    return _kept(spark, data_dir).select("pos", text.alias("text")).where(F.col("text").isNotNull())


MONEY_PATTERNS = [("form_one", T.MONEY_SCALED), ("form_two", T.MONEY_GROUPED)]


def box_office_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _texts(spark, data_dir, "box_office")
    return pattern_coverage(F.col("text"), MONEY_PATTERNS, texts)


def budget_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _texts(spark, data_dir, "budget")
    cleaned = texts.select(T.strip_citations(T.collapse_ranges(F.col("text"))).alias("text"))
    return pattern_coverage(F.col("text"), MONEY_PATTERNS, cleaned)


def running_time_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-time texts that are plain minutes, and that begin with a number and m."""
    texts = _texts(spark, data_dir, "running_time")
    t = F.col("text")
    agg = texts.agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(t.rlike(r"(?iU)^\d*\s*minutes\z")).alias("minutes_only"),
                    F.count_if(t.rlike(r"(?iU)^\d*\s*m")).alias("starts_with_m"))
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("pattern"), F.col(n).alias("texts"))
                               for n in ("total", "minutes_only", "starts_with_m")]))
    return agg.select(rows.alias("s")).select("s.pattern", "s.texts")


def box_office_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-office texts matching neither money form."""
    texts = _texts(spark, data_dir, "box_office")
    t = F.col("text")
    return texts.where(~T.matches(t, T.MONEY_SCALED) & ~T.matches(t, T.MONEY_GROUPED))


def running_time_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running times that are not text beginning with a number and m."""
    kept = _kept(spark, data_dir)
    text, kind = W.unparsed("running_time")
    joined = R.list_to_text(text, kind)
    shown = F.when(kind.isin("string", "array"), joined).otherwise(text)
    odd = (kind.isNotNull() & (kind != "null") &
           (~kind.isin("string", "array") | ~F.coalesce(joined.rlike(r"(?iU)^\d*\s*m"), F.lit(False))))
    return kept.where(odd).select("pos", shown.alias("text"))


def budget_form_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each money form occurs in a budget text after range collapse."""
    texts = _texts(spark, data_dir, "budget")
    collapsed = T.collapse_ranges(F.col("text"))
    return texts.select("pos", F.coalesce(T.matches(collapsed, T.MONEY_SCALED), F.lit(False)).alias("form_one"),
                        F.coalesce(T.matches(collapsed, T.MONEY_GROUPED), F.lit(False)).alias("form_two"))


def parse_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed field: records with source text, and how many of them parse."""
    kept = _kept(spark, data_dir)
    fields = {"box_office": W.box_office_value, "budget": W.budget_value,
              "release_date": W.release_date_value, "running_time": W.running_time_value}
    aggs = []
    for name, parse in fields.items():
        text, kind = W.unparsed(name)
        present = kind.isin("string", "array")
        value = parse(text, kind)
        ok = value.isNotNull() & (value != 0) if name == "running_time" else value.isNotNull()
        aggs += [F.count_if(F.coalesce(present, F.lit(False))).alias(f"{name}__p"),
                 F.count_if(F.coalesce(present & ok, F.lit(False))).alias(f"{name}__ok")]
    agg = kept.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"{n}__p").alias("present"),
                                        F.col(f"{n}__ok").alias("parsed"),
                                        (F.col(f"{n}__p") - F.col(f"{n}__ok")).alias("unparsed"))
                               for n in fields]))
    return agg.select(rows.alias("s")).select("s.field", "s.present", "s.parsed", "s.unparsed")


def wiki_alt_title_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many kept film records hold each alternate-title key, and how many
    of those values are not plain strings: ``key, records, non_string``.
    Shows which keys the alternate-title map actually gathers."""
    alt = F.array(*[F.lit(k) for k in W.ALT_TITLE_KEYS])
    entries = F.filter(F.map_entries("kinds"), lambda e: F.array_contains(alt, e["key"]))
    kept = W.kept_film_records(_parsed(spark, data_dir), entries=entries)
    return (kept.select(F.explode("entries").alias("e"))
            .groupBy(F.col("e.key").alias("key"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("e.value") != "string").alias("non_string")))


# Dollars for one unit of each currency.
DOLLAR_RATES = {"USD": 1.0, "HKD": 0.13, "AUD": 0.75, "CAD": 0.77, "GBP": 1.3, "EUR": 1.1, "JPY": 0.009, "INR": 0.015}


def film_money_in_dollars(spark: SparkSession, data_dir: str, rates: dict[str, float] | None = None) -> DataFrame:
    """Budgets and box office given in any known currency, converted by ``rates``:
    ``pos, field, currency, amount, dollars``.  A currency without a rate has null dollars."""
    texts = _parsed(spark, data_dir).select(
        "pos", R.list_to_text(*W.raw("Budget")).alias("budget"), R.list_to_text(*W.raw("Box office")).alias("box_office"))
    found = texts.select("pos", F.explode(F.create_map(
        F.lit("budget"), T.parse_budget_amount(F.col("budget")),
        F.lit("box_office"), T.parse_amount(F.col("box_office")))).alias("field", "money"))
    table = F.create_map(*[F.lit(x) for pair in (rates or DOLLAR_RATES).items() for x in pair])
    return (found.select("pos", "field", "money.*").where(F.col("amount").isNotNull())
            .withColumn("dollars", F.col("amount") * F.try_element_at(table, F.col("currency"))))
