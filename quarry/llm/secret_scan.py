"""Find secrets in texts with a trigram index over the documents.

Each rule's pattern is turned into a Boolean query: which runs of three
characters must a text hold to match at all? Postings list the documents that
hold each such trigram. Intersecting them leaves few candidates to run the
pattern on. Patterns without a mandatory trigram run on every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

_SMALL_CLASS = 8
_MOST_ALTERNATIVES = 256
_STRETCH = 200
_NO_SPANS = "cast(array() as array<struct<start: int, order: int, end: int, kind: string>>)"
_OPEN = ("",)


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, min_chars=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _literal_runs(parsed) -> list[tuple[str, ...]]:
    """Every way to match, as the literal runs it must hold; the last run may still grow."""
    found: list[tuple[str, ...]] = [_OPEN]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            parts, closed = [(chr(value),)], False
        elif name == "IN" and len(value) <= _SMALL_CLASS and all(str(o) == "LITERAL" for o, _ in value):
            parts, closed = [(chr(v),) for _, v in value], False
        elif name == "BRANCH":
            parts, closed = [p for branch in value[1] for p in _literal_runs(branch)], False
        elif name == "SUBPATTERN":
            parts, closed = _literal_runs(value[-1]), False
        elif name.endswith("REPEAT") and value[0] == 0 and value[1] == 1:
            parts, closed = [_OPEN, *_literal_runs(value[2])], False
        elif name.endswith("REPEAT") and value[0] > 0:
            parts, closed = _literal_runs(value[2]), True
        else:
            parts, closed = [_OPEN], True
        if len(found) * len(parts) > _MOST_ALTERNATIVES:
            parts, closed = [_OPEN], True
        found = [(*left[:-1], left[-1] + right[0], *right[1:], *([""] if closed else []))
                 for left in found for right in parts]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The Boolean trigram query of ``pattern``: one of these sets must be wholly present.

    Trigrams are in lower case. An empty list means that a match needs no trigram.
    """
    ways = {frozenset(run[i:i + 3].lower() for run in runs for i in range(len(run) - 2))
            for runs in _literal_runs(re._parser.parse(pattern))}
    if frozenset() in ways:
        return []
    return sorted((w for w in ways if not any(o < w for o in ways)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """trigram, doc_id: the documents that hold each of ``trigrams``, in either case."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidate_rules(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """doc_id, kinds: the rules whose Boolean query the document's postings fulfil."""
    def fulfilled(clauses: list[frozenset[str]]) -> Column:
        return reduce(lambda a, b: a | b, [
            reduce(lambda a, b: a & b, [F.array_contains("held", t) for t in sorted(clause)]) for clause in clauses])

    kinds = F.array_compact(F.array(*[F.when(fulfilled(q), F.lit(kind)) for kind, q in queries.items()]))
    return (postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
            .select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """array<struct<start, order, end, kind>> of the matches of ``rule``, in code points.

    The text around the matches and the matches themselves alternate, so their
    lengths add up to the positions. They are added up in stretches of
    ``_STRETCH`` matches: Spark copies what an aggregate has gathered at each
    step, which one long stretch would pay for with the square of its length.
    """
    between = F.split(text, rule.pattern, -1)
    pairs = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hit"))

    def chars(pair: Column) -> Column:
        return F.length(pair["gap"]) + F.coalesce(F.length(pair["hit"]), F.lit(0))

    def step(so_far: Column, pair: Column) -> Column:
        first = so_far["at"] + F.length(pair["gap"])
        value = pair["hit"] if not rule.group else F.regexp_extract(pair["hit"], rule.pattern, rule.group)
        span = F.struct(first.alias("start"), F.lit(order).alias("order"), (first + F.length(pair["hit"])).alias("end"),
                        F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(value) >= rule.min_chars, F.array_append(so_far["spans"], span))
        return F.struct((so_far["at"] + chars(pair)).alias("at"), F.coalesce(kept, so_far["spans"]).alias("spans"))

    def of_stretch(stretch: Column) -> Column:
        start = F.struct(stretch["at"].alias("at"), F.expr(_NO_SPANS).alias("spans"))
        return F.aggregate(stretch["pairs"], start, step, lambda done: done["spans"])

    def positions(stretches: Column) -> Column:
        sizes = F.transform(stretches, lambda s: F.aggregate(s, F.lit(0), lambda sum_, pair: sum_ + chars(pair)))
        return F.aggregate(F.slice(sizes, 1, F.size(sizes) - 1), F.array(F.lit(0)),
                           lambda at, size: F.array_append(at, F.element_at(at, -1) + size))

    def cut(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / _STRETCH).cast("int")),
                           lambda i: F.slice(pairs, i * _STRETCH + 1, F.lit(_STRETCH)))

    return _once(_once(pairs, cut), lambda stretches: F.flatten(F.transform(
        F.arrays_zip(stretches.alias("pairs"), positions(stretches).alias("at")), of_stretch)))


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add ``secrets`` to ``docs(doc_id, text, ...)``: all spans, by start, then in the order of ``rules``.

    Matches of one rule never overlap; those of different rules may. A null or
    empty text has no spans. Documents that share an id are candidates together,
    and each is verified on its own text.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q}
    trigrams = sorted({t for q in indexed.values() for clause in q for t in clause})
    text = F.coalesce(docs["text"], F.lit(""))
    none = F.expr(_NO_SPANS)
    if trigrams:
        found = candidate_rules(trigram_postings(docs, trigrams), indexed).withColumnsRenamed(
            {"doc_id": "_found_id", "kinds": "_kinds"})
        docs = docs.join(found, docs["doc_id"].eqNullSafe(found["_found_id"]), "left")
    else:
        docs = docs.withColumns({"_found_id": F.lit(None), "_kinds": F.array().cast("array<string>")})
    spans = [_spans(text, r, i) if r.kind not in indexed else
             F.when(F.array_contains("_kinds", r.kind), _spans(text, r, i)).otherwise(none)
             for i, r in enumerate(rules)]
    return (docs.withColumn("secrets", F.array_sort(F.concat(*[F.coalesce(s, none) for s in spans])))
            .drop("_found_id", "_kinds"))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch covered by ``secrets`` replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= so_far["at"], F.concat(so_far["out"], gap, F.lit(mark)))
                        .otherwise(so_far["out"]).alias("out"))

    cut = F.aggregate(secrets, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text) - done["at"])))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts, digest and list of the secrets in each row of ``docs(doc_id, text)``."""
    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    return scan_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *[of(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def secrets_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Scan every text of ``documents`` for secrets."""
    return secret_report(read_table(spark, base, "documents"))
