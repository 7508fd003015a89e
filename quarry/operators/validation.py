"""Row rules: NOT NULL, allowed sets, ranges and lengths, plus key uniqueness.

A rule yields a boolean Column that is true where a row breaks it. As in SQL
CHECK constraints, a null value passes set, range and length rules; NOT NULL
is its own rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One rule on one column. ``kind`` is not_null, set, range, length or unique."""

    column: str
    kind: str
    values: tuple[Any, ...] = ()
    low: float | None = None
    high: float | None = None

    @property
    def name(self) -> str:
        return f"{self.column}:{self.kind}"

    def broken(self, row: dict[str, Column] | None = None) -> Column:
        """True where the row breaks the rule (uniqueness is checked per table)."""
        c = row[self.column] if row is not None else F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "set":
            return F.coalesce(~c.isin(list(self.values)), F.lit(False))
        if self.kind == "range":
            cond = F.lit(False)
            if self.low is not None:
                cond = cond | (c < F.lit(self.low))
            if self.high is not None:
                cond = cond | (c > F.lit(self.high))
            return F.coalesce(cond, F.lit(False))
        if self.kind == "length":
            return F.coalesce(F.char_length(c) > F.lit(int(self.high)), F.lit(False))
        raise ValueError(f"rule {self.name} is checked per table, not per row")


def row_rules(rules: list[Rule]) -> list[Rule]:
    return [r for r in rules if r.kind != "unique"]


def unique_rule(rules: list[Rule]) -> Rule | None:
    found = [r for r in rules if r.kind == "unique"]
    return found[0] if found else None


def any_broken(rules: list[Rule], row: dict[str, Column] | None = None) -> Column:
    """True where any row rule is broken."""
    cond = F.lit(False)
    for rule in row_rules(rules):
        cond = cond | rule.broken(row)
    return cond


def check_constraints(df: DataFrame, rules: list[Rule], out: str = "broken") -> DataFrame:
    """Add ``out``: the names of the row rules each row breaks, in rule order."""
    names = [F.when(r.broken(), F.lit(r.name)) for r in row_rules(rules)]
    return df.withColumn(out, F.array_compact(F.array(*names)) if names else F.array().cast("array<string>"))


def key_report(df: DataFrame, rules: list[Rule], key: str) -> DataFrame:
    """Per key: its row count and, per rule, whether any of its rows breaks it.

    One partially aggregated ``groupBy`` with O(1) state per key, so a key
    holding a large share of the rows is combined map-side before the shuffle.
    Columns: key, ``rows``, and one boolean ``<rule name>`` column per rule
    (the unique rule is true when the key has more than one row).
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.bool_or(r.broken()).alias(r.name) for r in row_rules(rules)]
    report = df.groupBy(key).agg(*aggs)
    uniq = unique_rule(rules)
    if uniq is not None:
        report = report.withColumn(uniq.name, F.col("rows") > 1)
    return report


def broken_names(rules: list[Rule]) -> Column:
    """Sorted array of the rule names flagged true in a ``key_report`` row."""
    names = sorted(r.name for r in rules)
    return F.array_compact(F.array(*[F.when(F.col(f"`{n}`"), F.lit(n)) for n in names]))


def check_unique_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def rule_counts(df: DataFrame, rules: list[Rule], key: str | None = None) -> DataFrame:
    """Number of rows breaking each rule, one output row per rule (zeros kept).

    Row rules are counted in one global aggregate; the unique rule counts all
    rows of keys that occur more than once.
    """
    counts = [F.count_if(r.broken()).alias(r.name) for r in row_rules(rules)]
    totals = df.agg(*counts) if counts else None
    uniq = unique_rule(rules)
    parts = []
    if totals is not None:
        stack = ", ".join(f"'{r.name}', `{r.name}`" for r in row_rules(rules))
        parts.append(totals.selectExpr(f"stack({len(row_rules(rules))}, {stack}) as (rule, broken_rows)"))
    if uniq is not None:
        per_key = df.groupBy(uniq.column).agg(F.count(F.lit(1)).alias("n"))
        dup = per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("broken_rows"))
        parts.append(dup.select(F.lit(uniq.name).alias("rule"), F.col("broken_rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.col("broken_rows").cast("long").alias("broken_rows"))
