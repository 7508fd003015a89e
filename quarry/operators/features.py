"""Feature preparation: coercion, exact imputation, one-hot encoding, splits.

Fill values are fitted on training rows only. Medians are exact: values are
reduced to one row per distinct value with its count, and the middle
positions are found through range-partitioned running counts, so no task
holds all values. Modes take the smallest value on a tie.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quarry.operators.ranking import with_position, with_running_sums
from quarry.session import ensure_checkpoint_dir

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
MISSING_TOKENS = ("", "NaN", "nan")
VALUES_PER_TASK = 100_000


def select_required(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fail naming every required column absent from ``df``; else pass it through."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError("missing required input columns: " + ", ".join(missing))
    return df


def clean_cell(col: Column) -> Column:
    """Trim spaces; empty, 'NaN' and 'nan' become null."""
    t = F.trim(col)
    return F.when(t.isin(*MISSING_TOKENS), F.lit(None)).otherwise(t)


def coerce_columns(df: DataFrame, numbers: dict[str, str], texts: list[str], defaults: dict[str, object],
                   required: list[str], order: list[str], error: str = "error") -> DataFrame:
    """Turn text cells into typed values and collect per-row problems.

    ``numbers`` maps a column to ``int`` or ``double``; its text must be an
    optional sign and digits (with an optional fraction for doubles), else the
    value is null and ``malformed:COLUMN`` is reported. A missing value takes
    its default if it has one; a missing required value reports
    ``missing:COLUMN``. Entries are joined with ',' in ``order``.
    """
    cleaned = {c: clean_cell(F.col(c)) for c in list(numbers) + texts}
    values: dict[str, Column] = {}
    problems: dict[str, Column] = {}
    for c, kind in numbers.items():
        v = cleaned[c]
        pattern = INT_PATTERN if kind == "int" else DECIMAL_PATTERN
        ok = v.rlike(pattern)
        typed = v.try_cast(kind)
        malformed = v.isNotNull() & (~ok | typed.isNull())
        value = F.when(ok, typed)
        if c in defaults:
            value = F.when(v.isNull(), F.lit(defaults[c]).cast(kind)).otherwise(value)
        values[c] = value
        problems[c] = F.when(malformed, F.lit(f"malformed:{c}"))
        if c in required:
            problems[c] = F.coalesce(problems[c], F.when(v.isNull(), F.lit(f"missing:{c}")))
    for c in texts:
        v = cleaned[c]
        if c in defaults:
            v = F.coalesce(v, F.lit(defaults[c]))
        values[c] = v
        if c in required:
            problems[c] = F.when(v.isNull(), F.lit(f"missing:{c}"))
    errs = F.array_compact(F.array(*[problems[c] for c in order if c in problems]))
    # One projection, so every problem is judged on the original cell text.
    kept = [F.col(c) for c in df.columns if c not in values and c != error]
    typed = [v.alias(c) for c, v in values.items()]
    return df.select(*kept, *typed, F.when(F.size(errs) > 0, F.array_join(errs, ",")).alias(error))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, number, text, rows): how often each value of each column occurs, nulls too, from one pass."""
    def number(c: str) -> Column:
        return F.col(c) if isinstance(df.schema[c].dataType, NumericType) else F.lit(None)
    cells = [F.struct(F.lit(c).alias("column"), number(c).cast("double").alias("number"),
                      F.col(c).cast("string").alias("text")) for c in cols]
    return df.select(F.inline(F.array(*cells))).groupBy("column", "number", "text").agg(
        F.count(F.lit(1)).alias("rows"))


def _medians(counts: DataFrame) -> DataFrame:
    """(column, median): exact, as the mean of the values at positions floor((m+1)/2) and ceil((m+1)/2) of m."""
    # Few values need few tasks: a fit repeats these steps for every fold.
    ranked = with_running_sums(counts.where("number is not null"), [F.col("column"), F.col("number")],
                               {"upto": F.col("rows")}, num_partitions=math.ceil(counts.count() / VALUES_PER_TASK) or 1)
    # One row per column: a bounded broadcast.
    sizes = ranked.groupBy("column").agg(F.min(F.col("upto") - F.col("rows")).alias("before"), F.sum("rows").alias("m"))
    upto, placed = F.col("upto") - F.col("before"), ranked.join(F.broadcast(sizes), "column")

    def value_at(place: Column) -> Column:
        return F.max(F.when((upto - F.col("rows") < place) & (upto >= place), F.col("number")))
    return placed.groupBy("column").agg(
        ((value_at(F.floor((F.col("m") + 1) / 2)) + value_at(F.ceil((F.col("m") + 1) / 2))) / 2).alias("median"))


def column_fills(df: DataFrame, medians: list[str], modes: list[str]) -> DataFrame:
    """One row per column: ``median`` or ``mode``, sorted ``categories`` (both as text) and ``missing_rows``.

    The rows are read once, for all columns together. A mode is the smallest value on
    a tie. A column without values has null fills and no categories.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = value_counts(df, medians + modes).checkpoint()
    mode = F.min_by("text", F.when(F.col("text").isNotNull(), F.struct(-F.col("rows"), "number", "text")))
    is_mode = F.col("column").isin(modes)
    found = counts.groupBy("column").agg(
        F.sum(F.when(F.col("text").isNull(), F.col("rows")).otherwise(0)).alias("missing_rows"),
        mode.alias("mode"), F.array_sort(F.collect_set(F.when(is_mode, F.col("text")))).alias("categories"))
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, medians + modes))).alias("column"))
    return (names.join(found, "column", "left").join(_medians(counts.where(~is_mode)), "column", "left")
            .select("column", "median", F.when(is_mode, F.col("mode")).alias("mode"),
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                    F.coalesce("missing_rows", F.lit(0)).alias("missing_rows")))


def missing_count(df: DataFrame, col: str) -> Column:
    return F.count_if(F.col(col).isNull()).cast("long")


def one_hot(value: Column, categories: Column) -> Column:
    """0/1 per category (in the given order), 1 where ``value`` equals it exactly."""
    return F.transform(categories, lambda c: F.coalesce((c == value).cast("int"), F.lit(0)))


def class_quotas(df: DataFrame, label: str, fraction: float) -> DataFrame:
    """Test rows per class for an exact stratified split.

    t = ceil(fraction * n) rows in total; class c gets floor(t n_c / n) plus one
    of the leftover slots when its remainder is among the largest (the smaller
    label first on a tie). One row per class, so the windows here are tiny.
    """
    from pyspark.sql import Window
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    w_all = Window.partitionBy(F.lit(1))
    n = F.sum("n_c").over(w_all)
    num, den = int(round(fraction * 1000000)), 1000000
    t = F.ceil(n * F.lit(num) / F.lit(den)).cast("long")
    step = (classes.withColumn("n", n).withColumn("t", t)
            .withColumn("base", F.floor(F.col("t") * F.col("n_c") / F.col("n")).cast("long"))
            .withColumn("rem", F.pmod(F.col("t") * F.col("n_c"), F.col("n"))))
    left = F.col("t") - F.sum("base").over(w_all)
    order = Window.partitionBy(F.lit(1)).orderBy(F.col("rem").desc(), F.col(label).asc())
    step = step.withColumn("slot", F.row_number().over(order)).withColumn("left", left)
    step = step.withColumn("quota", F.col("base") + F.when(F.col("slot") <= F.col("left"), 1).otherwise(0))
    # Rows of all earlier classes, for turning a global position into a class rank.
    before = Window.partitionBy(F.lit(1)).orderBy(F.col(label)).rowsBetween(Window.unboundedPreceding, -1)
    return step.select(label, "n_c", "quota", F.coalesce(F.sum("n_c").over(before), F.lit(0)).alias("offset"))


def seeded_order(key: str, seed: int) -> Column:
    """A pseudo-random but fixed order of rows: a seeded hash of the key."""
    return F.xxhash64(F.lit(seed), F.col(key))


def stratified_positions(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Adds ``_pos``: 0-based position in (label, seeded hash, key) order."""
    order = [F.col(label).asc(), seeded_order(key, seed).asc(), F.col(key).asc()]
    return with_position(df, order, "_pos").withColumn("_pos", F.col("_pos") - 1)


def stratified_split(df: DataFrame, label: str, key: str, test_size: float = 0.2, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Adds ``out`` = 'test' for each class's first quota rows in seeded order."""
    quotas = class_quotas(df, label, test_size)
    ranked = stratified_positions(df, label, key, seed)
    # One row per class: a bounded broadcast.
    joined = ranked.join(F.broadcast(quotas.select(label, "quota", "offset")), label)
    is_test = (F.col("_pos") - F.col("offset")) < F.col("quota")
    return joined.withColumn(out, F.when(is_test, "test").otherwise("train")).drop("_pos", "quota", "offset")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42, out: str = "fold") -> DataFrame:
    """Adds ``out`` = (rows of earlier classes + rank in class) mod k.

    That sum is the row's position in (label, seeded hash) order, so every
    class is spread over the folds as evenly as possible.
    """
    ranked = stratified_positions(df, label, key, seed)
    return ranked.withColumn(out, F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_pos")
