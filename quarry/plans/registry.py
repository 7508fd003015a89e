"""The passenger registry: validation, search, paging and key lookups."""

from __future__ import annotations

import logging
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import paging, validation
from quarry.operators.validation import Rule
from quarry.session import run_dir
from quarry.sources.csv_files import read_csv
from quarry.sources.tables import read_table, write_snapshot

KEY = "passenger_id"

# The registry's columns in table order, with their Spark types.
PASSENGER_SCHEMA = (
    "passenger_id bigint, survived int, pclass int, name string, sex string, age double, "
    "sibsp int, parch int, ticket string, fare double, cabin string, embarked string"
)
PASSENGER_COLUMNS = [c.split()[0] for c in PASSENGER_SCHEMA.split(", ")]
VALUE_COLUMNS = PASSENGER_COLUMNS[1:]

# The registry's rules: required columns, allowed values, ranges and text lengths.
REGISTRY_RULES = [
    Rule("survived", "not_null"),
    Rule("survived", "set", (0, 1)),
    Rule("pclass", "not_null"),
    Rule("pclass", "set", (1, 2, 3)),
    Rule("name", "not_null"),
    Rule("name", "length", high=100),
    Rule("sex", "not_null"),
    Rule("sex", "set", ("male", "female")),
    Rule("age", "range", low=0, high=120),
    Rule("sibsp", "not_null"),
    Rule("sibsp", "range", low=0),
    Rule("parch", "not_null"),
    Rule("parch", "range", low=0),
    Rule("ticket", "not_null"),
    Rule("ticket", "length", high=30),
    Rule("fare", "not_null"),
    Rule("fare", "range", low=0),
    Rule("cabin", "length", high=30),
    Rule("embarked", "set", ("C", "Q", "S")),
    Rule("passenger_id", "unique"),
]

# Search defaults of the registry view, and the page the report shows.
SEARCH_TERM = "ra"
SEARCH_PAGE = 3
PER_PAGE = 20
# Terms of the match summary: plain, case variants, wildcards, accents, quote, backslash.
SUMMARY_TERMS = ["", "ra", "RA", "%", "_", "a_c", "É", "é", "'", "\\"]


def passengers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "passengers")


def registry_order() -> list:
    return [F.col(c).asc_nulls_first() for c in PASSENGER_COLUMNS]


def search_page(df: DataFrame, term: str = "", page: int = 1, per_page: int = 20) -> DataFrame:
    """One page of rows whose name contains ``term``, ordered by key and then
    every other column, with ``position``, ``total`` and ``pages``."""
    matches = paging.search_like(df, "name", term)
    rows = paging.paginate(matches, registry_order(), page, per_page)
    summary = paging.page_summary(matches, per_page)
    # The summary is a single aggregated row, so broadcasting it is bounded.
    out = rows.crossJoin(F.broadcast(summary))
    return out.select(F.col("position").cast("long"), *PASSENGER_COLUMNS, "total", "pages")


def search_passenger_page(spark: SparkSession, base: str, term: str = SEARCH_TERM,
                          page: int = SEARCH_PAGE, per_page: int = PER_PAGE) -> DataFrame:
    """Page ``page`` of registry rows whose name contains ``term``."""
    return search_page(passengers(spark, base), term, page, per_page)


def match_summary(df: DataFrame, terms: list[str], per_page: int = 20) -> DataFrame:
    """Matching row count and pages for each search term, in one scan."""
    from quarry.functions.strings import like_contains
    counts = df.agg(*[F.count_if(like_contains(F.col("name"), t)).alias(f"t{i}") for i, t in enumerate(terms)])
    rows = F.array(*[F.struct(F.lit(t).alias("term"), F.col(f"t{i}").alias("total")) for i, t in enumerate(terms)])
    out = counts.select(F.inline(rows))
    return out.select("term", F.col("total").cast("long"), paging.page_count(F.col("total"), per_page).alias("pages"))


def passenger_match_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows and pages matched by each of a fixed set of name search terms."""
    return match_summary(passengers(spark, base), SUMMARY_TERMS, PER_PAGE)


def lookup_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """For each requested key: how many table rows carry it, and whether any do.

    The table is first reduced to the requested keys with a semi join, so only
    matching rows are counted and shuffled.
    """
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    counts = table.select(key).join(wanted, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    out = wanted.join(counts, key, "left").select(key, F.coalesce("copies", F.lit(0)).cast("long").alias("copies"))
    return out.select(key, (F.col("copies") > 0).alias("found"), "copies")


def lookup_passengers(spark: SparkSession, base: str) -> DataFrame:
    """Found or not found for every key named by a change request."""
    changes = read_table(spark, base, "passenger_changes")
    return lookup_keys(passengers(spark, base), changes, KEY)


def registry_violations(df: DataFrame, rules: list[Rule] = REGISTRY_RULES, key: str = KEY) -> DataFrame:
    """Keys with at least one broken rule: their row count and sorted rule names."""
    report = validation.key_report(df, rules, key)
    broken = validation.broken_names(rules)
    return (report.select(F.col(key), F.col("rows").cast("long"), broken.alias("broken"))
            .where(F.size("broken") > 0))


def load_passenger_registry(spark: SparkSession, base: str) -> DataFrame:
    """Rule violations that would fail a load of the registry export; empty when it loads."""
    return registry_violations(passengers(spark, base))


class LoadRefused(ValueError):
    """An export breaks registry rules; the message names them."""


def load_registry(spark: SparkSession, export: str, path: str) -> str:
    """Write the CSV ``export`` as a new snapshot at ``path``, or write nothing and raise ``LoadRefused``."""
    rows = read_csv(spark, export, PASSENGER_SCHEMA)
    broken = validation.rule_counts(rows, REGISTRY_RULES).where("broken_rows > 0").orderBy("rule").collect()
    if broken:
        raise LoadRefused(", ".join(f"{r['rule']} ({r['broken_rows']} rows)" for r in broken))
    return write_snapshot(rows, path, [KEY])


def load_in_turn(spark: SparkSession, exports: list[str]) -> DataFrame:
    """The registry after loading each export; a refused one leaves the snapshot before it in place."""
    snapshot = None
    for export in exports:
        try:
            snapshot = load_registry(spark, export, run_dir(spark, "registry"))
        except LoadRefused as refused:
            logging.getLogger(__name__).warning("%s was not loaded: %s", export, refused)
    return spark.read.parquet(snapshot) if snapshot else spark.createDataFrame([], PASSENGER_SCHEMA)


def passenger_rule_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking each registry rule."""
    return validation.rule_counts(passengers(spark, base), REGISTRY_RULES)


def duplicate_keys(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys on two or more rows: ``copies`` and distinct ``versions`` of the row.

    Identical rows collapse map-side in the first aggregate (nulls compare
    equal in grouping); the second counts versions per key.
    """
    versions = df.groupBy(key, *[c for c in columns if c != key]).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(key).agg(F.sum("n").cast("long").alias("copies"),
                                        F.count(F.lit(1)).cast("long").alias("versions"))
    return per_key.where(F.col("copies") > 1)


def duplicate_passenger_keys(spark: SparkSession, base: str) -> DataFrame:
    """Registry keys that occur more than once and how many versions they have."""
    return duplicate_keys(passengers(spark, base), KEY, PASSENGER_COLUMNS)


def training_rows(df: DataFrame, rules: list[Rule] = REGISTRY_RULES, key: str = KEY) -> DataFrame:
    """Rows that break no rule; a key on more than one row is left out entirely.

    One aggregate per key: a key qualifies when it has a single row and that
    row breaks nothing, so its values are that row's values.
    """
    others = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bool_or(validation.any_broken(rules)).alias("_broken"),
        *[F.any_value(c).alias(c) for c in others])
    return agg.where((F.col("_rows") == 1) & ~F.col("_broken")).select(key, *others)


def registry_training_rows(spark: SparkSession, base: str) -> DataFrame:
    return training_rows(passengers(spark, base))


def _fold(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _sql_literal(term: str) -> str:
    return "'" + term.replace("'", "''") + "'"


def _match_sql(term: str) -> str:
    if not term:
        return "TRUE"
    return f"coalesce({_fold('name')} LIKE '%' || {_fold(_sql_literal(term))} || '%', FALSE)"


_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in PASSENGER_COLUMNS)

SEARCH_PASSENGER_PAGE_SQL = f"""
WITH m AS (SELECT * FROM passengers WHERE {_match_sql(SEARCH_TERM)}),
o AS (SELECT row_number() OVER (ORDER BY {_ORDER_SQL}) AS position, * FROM m),
t AS (SELECT count(*) AS total FROM m)
SELECT o.*, t.total, CAST(ceil(t.total / {PER_PAGE}.0) AS BIGINT) AS pages
FROM o, t
WHERE o.position > {(SEARCH_PAGE - 1) * PER_PAGE} AND o.position <= {SEARCH_PAGE * PER_PAGE}
"""

PASSENGER_MATCH_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT {_sql_literal(t)} AS term, count(*) FILTER (WHERE {_match_sql(t)}) AS total, "
    f"CAST(ceil(count(*) FILTER (WHERE {_match_sql(t)}) / {PER_PAGE}.0) AS BIGINT) AS pages FROM passengers"
    for t in SUMMARY_TERMS)

LOOKUP_PASSENGERS_SQL = """
SELECT k.passenger_id, count(p.passenger_id) > 0 AS found, count(p.passenger_id) AS copies
FROM (SELECT DISTINCT passenger_id FROM passenger_changes WHERE passenger_id IS NOT NULL) k
LEFT JOIN passengers p ON p.passenger_id = k.passenger_id
GROUP BY k.passenger_id
"""


def _broken_sql(rule: Rule) -> str:
    c = rule.column
    if rule.kind == "not_null":
        return f"{c} IS NULL"
    if rule.kind == "set":
        vals = ", ".join(_sql_literal(v) if isinstance(v, str) else str(v) for v in rule.values)
        return f"coalesce({c} NOT IN ({vals}), FALSE)"
    if rule.kind == "range":
        conds = []
        if rule.low is not None:
            conds.append(f"{c} < {rule.low}")
        if rule.high is not None:
            conds.append(f"{c} > {rule.high}")
        return f"coalesce({' OR '.join(conds)}, FALSE)"
    if rule.kind == "length":
        return f"coalesce(length({c}) > {int(rule.high)}, FALSE)"
    raise ValueError(rule.kind)


_ROW_RULES = [r for r in REGISTRY_RULES if r.kind != "unique"]

LOAD_PASSENGER_REGISTRY_SQL = f"""
WITH flags AS (
  SELECT passenger_id, count(*) OVER (PARTITION BY passenger_id) AS n,
         list_value({', '.join(f"CASE WHEN {_broken_sql(r)} THEN '{r.name}' END" for r in _ROW_RULES)}) AS b
  FROM passengers),
names AS (
  SELECT passenger_id, n, unnest(list_concat(b, [CASE WHEN n > 1 THEN 'passenger_id:unique' END])) AS rule
  FROM flags)
SELECT passenger_id, any_value(n) AS rows,
       list_sort(list_distinct(list(rule) FILTER (WHERE rule IS NOT NULL))) AS broken
FROM names GROUP BY passenger_id
HAVING count(rule) > 0
"""

PASSENGER_RULE_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{r.name}' AS rule, count(*) FILTER (WHERE {_broken_sql(r)}) AS broken_rows FROM passengers"
     for r in _ROW_RULES]
    + ["SELECT 'passenger_id:unique' AS rule, coalesce(sum(n), 0)::BIGINT AS broken_rows FROM "
       "(SELECT count(*) AS n FROM passengers GROUP BY passenger_id HAVING count(*) > 1)"])

DUPLICATE_PASSENGER_KEYS_SQL = f"""
SELECT passenger_id, sum(n)::BIGINT AS copies, count(*) AS versions
FROM (SELECT {', '.join(PASSENGER_COLUMNS)}, count(*) AS n FROM passengers GROUP BY ALL)
GROUP BY passenger_id HAVING sum(n) > 1
"""

# Training rows in SQL: single-row keys that break no row rule.
REGISTRY_TRAINING_ROWS_SQL = f"""
SELECT * EXCLUDE (_n) FROM (
  SELECT *, count(*) OVER (PARTITION BY passenger_id) AS _n FROM passengers)
WHERE _n = 1 AND NOT ({' OR '.join(_broken_sql(r) for r in _ROW_RULES)})
"""
