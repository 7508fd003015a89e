"""Apply keyed insert, update and delete requests to a table, in arrival order.

Semantics: a repeated change id counts once; the op is trimmed and
lower-cased and unknown ops change nothing; an insert or update whose new
values break a row rule changes nothing. An insert takes the current largest
key plus one (so a deleted largest key is reused); an update rewrites every
row of its key, nulls included; a delete removes every row of its key; an
update or delete of an absent key is not found.

Plan. Everything except new-key generation is independent per key: after
keys are known, each key's events are ordered by ``seq`` in a window
partitioned by key, which tells whether the key was present before each
event and what the key's final rows are. New keys depend on the running
maximum key: each insert raises it by one, and few deletes lower it. Those
deletes are found first; the keys are then running sums over all inserts.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import with_position, with_running_sums
from quarry.operators.validation import Rule, any_broken
from quarry.session import ensure_checkpoint_dir

KNOWN_OPS = ("insert", "update", "delete")

#: This many deletes near the largest key are replayed in one go; beyond it, more are ruled out first.
REPLAYED_DELETES = 100_000


def normalise_changes(changes: DataFrame, rules: list[Rule], change_id: str = "change_id",
                      op: str = "op") -> DataFrame:
    """One row per change id with ``_op`` (normalised op) and ``_pre`` status.

    ``_pre`` is 'unknown_op', 'invalid' or null (still to be applied).
    """
    once = changes.dropDuplicates([change_id])
    op_n = F.lower(F.trim(F.col(op)))
    valid = ~any_broken(rules)
    pre = (F.when(~F.coalesce(op_n.isin(*KNOWN_OPS), F.lit(False)), F.lit("unknown_op"))
           .when(op_n.isin("insert", "update") & ~valid, F.lit("invalid")))
    return once.withColumn("_op", op_n).withColumn("_pre", pre)


def _bounds(table: DataFrame, deletes: DataFrame, key: str) -> tuple[int, int]:
    """The largest starting key with no delete request, and the largest starting key; 0 if there is none."""
    asked = deletes.select(key, F.lit(True).alias("_asked")).distinct()
    keys = table.select(key).distinct().join(asked, key, "left")
    row = keys.agg(F.max(F.when(F.col("_asked").isNull(), F.col(key))).alias("floor"), F.max(key).alias("top")).head()
    return max(row["floor"] or 0, 0), max(row["top"] or 0, 0)


def _outgrown_at(deletes: DataFrame, top: int) -> DataFrame:
    """For each key with a delete request, the next key above it (and above ``top``) that has none.

    Runs of neighbouring keys share the difference of key and position. Once an
    insert has taken the key after a run, the run can never hold the largest key again.
    """
    keys = deletes.select(F.greatest("key", F.lit(top)).alias("_k")).distinct()
    runs = with_position(keys, [F.col("_k")], "_at").withColumn("_run", F.col("_k") - F.col("_at"))
    ends = runs.groupBy("_run").agg((F.max("_k") + 1).alias("outgrown"))
    return runs.join(ends, "_run").select("_k", "outgrown")


def _relevant_deletes(deletes: DataFrame, floor: int, top: int, enough: int) -> DataFrame:
    """The deletes that may lower the largest key; ``inserts`` counts the inserts before each.

    After i inserts and d deletes the largest key is at least floor + i - d, so
    deletes of keys that are outgrown by then cannot matter. Without them d is
    smaller, which rules out more. This goes on until ``enough`` are left or none drops out.
    """
    left = deletes.where(F.col("key") <= top + F.col("inserts")).checkpoint()
    count = left.count()
    if count <= enough:
        return left
    left = (left.withColumn("_k", F.greatest("key", F.lit(top))).join(_outgrown_at(deletes, top), "_k").drop("_k"))
    while count > enough:
        counted = with_running_sums(left, [F.col("seq")], {"_deletes": F.lit(1)})
        left = counted.where(floor + F.col("inserts") - F.col("_deletes") < F.col("outgrown")).drop("_deletes")
        left, before = left.checkpoint(), count
        count = left.count()
        if count == before:
            break
    return left


def _replay_deletes(floor: int):
    """Follow the largest key through the deletes, and return by how much each lowers it.

    Rows come in order: starting keys above the floor (``inserts`` is -1), then deletes.
    Present keys are kept as ranges, since inserts only ever extend the last one.
    """
    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts, stops, gone, done = [floor], [floor], set(), 0
        for pdf in batches:
            drops = []
            for seq, key, inserts in zip(pdf["seq"], pdf["key"], pdf["inserts"]):
                if inserts < 0:
                    if key == stops[-1] + 1:
                        stops[-1] = key
                    else:
                        starts.append(key)
                        stops.append(key)
                    continue
                stops[-1] += inserts - done
                done = inserts
                at = bisect.bisect_right(starts, key) - 1
                if at < 0 or key > stops[at] or key <= floor:
                    continue
                gone.add(key)
                top = stops[-1]
                while stops[-1] in gone:
                    gone.remove(stops[-1])
                    stops[-1] -= 1
                    if stops[-1] < starts[-1]:
                        starts.pop()
                        stops.pop()
                if stops[-1] < top:
                    drops.append((seq, stops[-1] - top))
            yield pd.DataFrame(drops, columns=["seq", "step"])

    return replay


def assign_insert_keys(table: DataFrame, effective: DataFrame, key: str, order: str = "seq",
                       enough: int = REPLAYED_DELETES) -> DataFrame:
    """(seq, new_key) for every insert still to be applied.

    The largest key rises by one with each insert and falls with some deletes, so
    new keys are running sums of these steps. Only the deletes that may lower the
    largest key are replayed one after another, and no inserts.
    """
    ensure_checkpoint_dir(table.sparkSession)
    is_insert = F.col("_op") == "insert"
    events = effective.where(F.col("_op").isin("insert", "delete")).select(
        F.col(order).cast("long").alias("seq"), is_insert.alias("insert"),
        F.when(~is_insert, F.col(key)).cast("long").alias("key"))
    floor, top = _bounds(table, events.where("key is not null").select(F.col("key").alias(key)), key)
    events = events.where(F.col("insert") | (F.col("key") > floor))
    counted = with_running_sums(events, [F.col("seq")], {"inserts": F.col("insert").cast("long")})
    deletes = _relevant_deletes(counted.where(~F.col("insert")).drop("insert"), floor, top, enough)
    # Every starting key above the floor has a delete request.
    start = table.where(F.col(key) > floor).select(F.lit(0).cast("long").alias("seq"),
                                                   F.col(key).cast("long").alias("key"),
                                                   F.lit(-1).cast("long").alias("inserts")).distinct()
    # One task sees these few rows only: each delete depends on where the ones before it left the largest key.
    ordered = (start.unionByName(deletes.select("seq", "key", "inserts")).repartition(1)
               .sortWithinPartitions("inserts", "seq", "key"))
    drops = ordered.mapInPandas(_replay_deletes(floor), "seq long, step long")
    steps = events.where("insert").select("seq", F.lit(1).cast("long").alias("step")).unionByName(drops)
    numbered = with_running_sums(steps, [F.col("seq")], {"risen": F.col("step")})
    return numbered.where("step = 1").select("seq", (F.col("risen") + top).alias("new_key"))


def resolve_changes(table: DataFrame, changes: DataFrame, key: str, values: list[str], rules: list[Rule],
                    order: str = "seq", change_id: str = "change_id", op: str = "op") -> DataFrame:
    """Every change with its target key, whether the key was present before it,
    and its status. Columns: change_id, seq, _op, _key, status, values."""
    norm = normalise_changes(changes, rules, change_id, op)
    effective = norm.where(F.col("_pre").isNull())
    new_keys = assign_insert_keys(table, effective, key, order)
    keyed = (effective.join(new_keys, effective[order] == new_keys["seq"], "left")
             .drop(new_keys["seq"])
             .withColumn("_key", F.when(F.col("_op") == "insert", F.col("new_key")).otherwise(F.col(key)))
             .drop("new_key"))
    counts = table.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_c0"))
    timeline = keyed.join(counts, "_key", "left").withColumn("_c0", F.coalesce("_c0", F.lit(0)))
    marker = F.when(F.col("_op") == "insert", F.lit(1)).when(F.col("_op") == "delete", F.lit(0))
    before = Window.partitionBy("_key").orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.last(marker, ignorenulls=True).over(before)
    present = F.coalesce(prior == 1, F.col("_c0") > 0)
    status = F.when(F.col("_key").isNull(), F.lit("not_found")).when(
        (F.col("_op") != "insert") & ~present, F.lit("not_found")).otherwise(F.lit("applied"))
    resolved = timeline.withColumn("status", status).drop("_c0")
    rejected = norm.where(F.col("_pre").isNotNull()).withColumn("status", F.col("_pre")).withColumn(
        "_key", F.when(F.col("_op") == "insert", F.lit(None).cast("long")).otherwise(F.col(key)))
    cols = [change_id, order, "_op", "_key", "status"] + values
    return resolved.select(*cols).unionByName(rejected.select(*cols))


def change_status(resolved: DataFrame, change_id: str = "change_id", order: str = "seq",
                  key: str = "passenger_id") -> DataFrame:
    """One row per change: its seq, status and the key it acted on."""
    return resolved.select(change_id, order, "status", F.col("_key").cast("long").alias(key))


def apply_resolved(table: DataFrame, resolved: DataFrame, key: str, values: list[str],
                   order: str = "seq") -> DataFrame:
    """The table after all applied changes, repeated rows kept."""
    applied = resolved.where(F.col("status") == "applied")
    touched = applied.select(F.col("_key").alias(key)).distinct()
    untouched = table.join(touched, key, "left_anti")
    vals = F.struct(*[F.col(v) for v in values])
    per_key = applied.groupBy(F.col("_key").alias(key)).agg(
        F.max_by(F.struct(F.col(order).alias("s"), (F.col("_op") == "insert").alias("ins"), vals.alias("v")),
                 F.when(F.col("_op") != "update", F.col(order))).alias("pres"),
        F.max_by(F.struct(F.col(order).alias("s"), vals.alias("v")),
                 F.when(F.col("_op") == "update", F.col(order))).alias("upd"))
    has_pres = F.col("pres.s").isNotNull()
    present = F.when(has_pres, F.col("pres.ins")).otherwise(F.lit(True))
    upd_after = F.col("upd.s").isNotNull() & (~has_pres | (F.col("upd.s") > F.col("pres.s")))
    final = per_key.where(present)
    # Keys whose rows come from the starting table, possibly rewritten by an update.
    from_start = final.where(~has_pres)
    start_rows = table.join(from_start.select(key, "pres", "upd"), key)
    rewritten = start_rows.select(key, *[F.when(upd_after, F.col(f"upd.v.{v}")).otherwise(F.col(v)).alias(v)
                                         for v in values])
    inserted = final.where(has_pres).select(key, *[F.when(upd_after, F.col(f"upd.v.{v}")).otherwise(
        F.col(f"pres.v.{v}")).alias(v) for v in values])
    return untouched.select(key, *values).unionByName(rewritten).unionByName(inserted)
