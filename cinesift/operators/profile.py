"""Data-quality profiles.  Each is one pass that returns a small DataFrame;
nothing but summary rows ever reaches the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions.casts import DECIMAL_TEXT, INTEGER_TEXT, converts
from cinesift.operators.names import col
from cinesift.operators.order import exact_quantiles


def _unpivot(one_row: DataFrame, items: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    rows = F.explode(F.array(*[
        F.struct(F.lit(label).alias(names[0]), *[v.alias(n) for v, n in zip(values, names[1:])])
        for label, values in items])).alias("s")
    return one_row.select(rows).select(*[F.col("s").getField(n).alias(n) for n in names])


def null_profile(df: DataFrame, name: str = "column_name") -> DataFrame:
    """Null and non-null counts of every column, in one aggregate."""
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(col(c)).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    return _unpivot(agg, [(c, [F.col("__rows") - F.col(f"__n{i}"), F.col(f"__n{i}")])
                          for i, c in enumerate(df.columns)],
                    [name, "null_count", "non_null_count"])


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding exactly one distinct value, null counting as a value.

    A column qualifies when every value is null, or none is and min equals
    max (arrays compare element by element).  An empty table has none.
    """
    checks = []
    for i, c in enumerate(df.columns):
        n = F.count(col(c))
        same = F.min(col(c)) == F.max(col(c))
        checks.append(((F.count(F.lit(1)) > 0) &
                       ((n == 0) | ((n == F.count(F.lit(1))) & F.coalesce(same, F.lit(False)))))
                      .alias(f"__c{i}"))
    agg = df.agg(*checks)
    out = _unpivot(agg, [(c, [F.col(f"__c{i}")]) for i, c in enumerate(df.columns)],
                   ["column_name", "constant"])
    return out.where("constant").select("column_name")


def pattern_coverage(texts: Column, patterns: list[tuple[str, str]], source: DataFrame,
                     ignore_case: bool = True) -> DataFrame:
    """Texts matching each pattern anywhere, plus ``total``, ``both`` (all
    patterns) and ``neither`` rows: ``pattern, texts``."""
    flags = "(?iU)" if ignore_case else "(?U)"
    base = source.select(texts.alias("t")).where(F.col("t").isNotNull())
    hits = [F.col("t").rlike(flags + p) for _, p in patterns]
    every = hits[0]
    anyone = hits[0]
    for h in hits[1:]:
        every = every & h
        anyone = anyone | h
    agg = base.agg(F.count(F.lit(1)).alias("total"),
                   *[F.count_if(h).alias(f"__p{i}") for i, h in enumerate(hits)],
                   F.count_if(every).alias("both"), F.count_if(~anyone).alias("neither"))
    items = ([("total", [F.col("total")])] +
             [(name, [F.col(f"__p{i}")]) for i, (name, _) in enumerate(patterns)] +
             [("both", [F.col("both")]), ("neither", [F.col("neither")])])
    return _unpivot(agg, items, ["pattern", "texts"])


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """count, mean, sample std, min, quartiles by linear interpolation, max.

    The quartiles are exact and found in a few passes before the DataFrame is
    returned, in fixed memory however many distinct values there are.
    """
    v = col(column).cast("double")
    quartiles = exact_quantiles(df, column, [0.25, 0.5, 0.75])
    agg = df.select(v.alias("v")).where(F.col("v").isNotNull()).agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
        F.max("v").alias("max"))
    return agg.select("count", "mean", "std", "min",
                      *(F.lit(q).cast("double").alias(name) for q, name in zip(quartiles, ("q25", "q50", "q75"))), "max")


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max: ``bin, lower, upper, count``.

    A value belongs to the bin with ``lower <= v < upper`` (bounds computed as
    ``lo + k * width``), the last bin also holding the maximum; empty bins are
    listed with 0.  When min equals max the range is widened by 0.5 each side;
    with no values there are no rows.  Min and max come from one small
    aggregate whose single row is read first; the counting is then one pass
    with a map-side combined count per bin.
    """
    spark = df.sparkSession
    v = col(column).cast("double")
    base = df.select(v.alias("v")).where(F.col("v").isNotNull())
    lo, hi = base.agg(F.min("v"), F.max("v")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col("v")
    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)),
                    F.lit(bins))

    def low_of(b):
        return F.lit(lo) + (b - 1) * F.lit(width)

    adjusted = (F.when((guess > 1) & (x < low_of(guess)), guess - 1)
                .when((guess < bins) & (x >= low_of(guess + 1)), guess + 1)
                .otherwise(guess))
    counts = base.select(adjusted.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def grid_counts(df: DataFrame, x: Column, y: Column, x_width: float, y_width: float | None = None,
                names: tuple[str, str] = ("x_bin", "y_bin"), count_name: str = "pairs") -> DataFrame:
    """Counts per 2-D cell ``floor(x / w), floor(y / w)``: a scatter plot as a table."""
    y_width = y_width or x_width
    cells = df.select(F.floor(x / F.lit(float(x_width))).cast("bigint").alias(names[0]),
                      F.floor(y / F.lit(float(y_width))).cast("bigint").alias(names[1]))
    return cells.groupBy(*names).agg(F.count(F.lit(1)).alias(count_name))


def conversion_failures(df: DataFrame, targets: list[tuple[str, str]],
                        kept: Column | None = None) -> DataFrame:
    """Per column, non-null values that do not convert to the target type:
    ``column_name, target_type, failures_all, failures_kept``."""
    kept = F.lit(True) if kept is None else F.coalesce(kept, F.lit(False))
    aggs = []
    for i, (c, t) in enumerate(targets):
        bad = col(c).isNotNull() & ~F.coalesce(converts(col(c), t), F.lit(False))
        aggs += [F.count_if(bad).alias(f"__a{i}"), F.count_if(bad & kept).alias(f"__k{i}")]
    agg = df.agg(*aggs)
    label = {"integral": "BIGINT", "bigint": "BIGINT", "double": "DOUBLE", "date": "DATE"}
    items = [(c, [F.lit(label[t]), F.col(f"__a{i}"), F.col(f"__k{i}")])
             for i, (c, t) in enumerate(targets)]
    return _unpivot(agg, items, ["column_name", "target_type", "failures_all", "failures_kept"])


def infer_text_types(df: DataFrame, true_false: tuple[str, str] = ("True", "False")) -> DataFrame:
    """Narrowest type every value of each text column fits, in one pass.

    BOOLEAN: no nulls and every value exactly one of ``true_false``.  BIGINT:
    no nulls and every value an optional minus sign and digits.  DOUBLE: every
    non-null value a decimal number (digits with optional sign, point and
    exponent; not NaN or infinity), or all values null.  Otherwise STRING.
    Returns ``column_name, inferred_type, nulls``.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        v = col(c)
        aggs += [F.count(v).alias(f"__n{i}"),
                 F.count_if(v.isin(*true_false)).alias(f"__b{i}"),
                 F.count_if(v.rlike(INTEGER_TEXT)).alias(f"__i{i}"),
                 F.count_if(v.rlike(DECIMAL_TEXT)).alias(f"__d{i}")]
    agg = df.agg(*aggs)
    rows = F.col("__rows")
    items = []
    for i, c in enumerate(df.columns):
        n = F.col(f"__n{i}")
        kind = (F.when((n == rows) & (F.col(f"__b{i}") == rows), "BOOLEAN")
                .when((n == rows) & (F.col(f"__i{i}") == rows), "BIGINT")
                .when(F.col(f"__d{i}") == n, "DOUBLE")
                .otherwise("STRING"))
        items.append((c, [kind, rows - n]))
    return _unpivot(agg, items, ["column_name", "inferred_type", "nulls"])


def schema_profile(df: DataFrame) -> DataFrame:
    """Field names of a fixed table, sorted, with their types (for records
    with varying keys use ``operators.records.key_census``)."""
    rows = sorted((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string")


def compare_sources(df: DataFrame, x: str, y: str, bin_width: float,
                    x_below: float | None = None) -> DataFrame:
    """Two sources' values of one quantity as 2-D cell counts (a scatter plot
    as a table).  ``x_below`` keeps rows whose unfilled ``x`` is below it;
    null numbers then count as 0.  Date columns are compared by year."""
    types = dict(df.dtypes)
    if types[x] == "date" and types[y] == "date":
        kept = df.where(col(x).isNotNull() & col(y).isNotNull())
        return (kept.groupBy(F.year(col(x)).alias("x_year"), F.year(col(y)).alias("y_year"))
                .agg(F.count(F.lit(1)).alias("pairs")))
    if x_below is not None:
        df = df.where(col(x) < F.lit(x_below))
    return grid_counts(df, F.coalesce(col(x), F.lit(0.0)), F.coalesce(col(y), F.lit(0.0)), bin_width)
