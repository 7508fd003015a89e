import os
import random

import pandas as pd
import pytest

from quarry.operators import changes as ch
from quarry.plans import changes, registry
from tests.brute_changes import VALUES, replay
from tests.compare import _key, _norm


def _rows(rs):
    return sorted((tuple(_norm(v, 6) for v in r) for r in rs), key=_key)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_match_row_by_row_replay(spark, folder):
    from tests.conftest import data_root
    base = os.path.join(data_root(), folder)
    p = pd.read_parquet(f"{base}/passengers.parquet")
    c = pd.read_parquet(f"{base}/passenger_changes.parquet")
    p = p.astype(object).where(p.notna(), None)
    c = c.astype(object).where(c.notna(), None)
    rows, status = replay(p, c)
    got = [tuple(r) for r in changes.apply_passenger_changes(spark, base).collect()]
    assert _rows(got) == _rows([tuple(r[k] for k in ["passenger_id"] + VALUES) for r in rows])
    got_status = [tuple(r) for r in changes.passenger_change_status(spark, base).collect()]
    assert _rows(got_status) == _rows(status)


def _change(spark, rows):
    cols = ("change_id long, batch_id long, seq long, op string, passenger_id long, changed_at timestamp, "
            "survived int, pclass int, name string, sex string, age double, sibsp int, parch int, ticket string, "
            "fare double, cabin string, embarked string")
    return spark.createDataFrame(rows, cols)


def test_deleted_largest_key_is_reused_and_updates_write_nulls(spark):
    import datetime
    now = datetime.datetime(2026, 1, 1)
    base = [(k, 1, 3, f"P{k}", "male", 30.0, 0, 0, "T", 7.0, None, "S") for k in (1, 2, 5)]
    table = spark.createDataFrame(base, registry.PASSENGER_SCHEMA)
    vals = (1, 2, "New", "female", 20.0, 0, 0, "T2", 9.0, None, "C")
    reqs = _change(spark, [
        (10, 1, 1, "delete", 5, now) + (None,) * 11,
        (11, 1, 2, " Insert ", 99, now) + vals,
        (12, 1, 3, "update", 2, now) + (1, 2, "Upd", "male", None, 0, 0, "T3", 1.0, None, None),
        (13, 1, 4, "update", 42, now) + vals,
        (14, 1, 5, "upsert", 1, now) + vals,
    ])
    resolved = ch.resolve_changes(table, reqs, "passenger_id", registry.VALUE_COLUMNS, registry.REGISTRY_RULES)
    status = {r["change_id"]: (r["status"], r["passenger_id"]) for r in ch.change_status(resolved).collect()}
    assert status == {10: ("applied", 5), 11: ("applied", 3), 12: ("applied", 2), 13: ("not_found", 42),
                      14: ("unknown_op", 1)}
    final = {r["passenger_id"]: r for r in ch.apply_resolved(table, resolved, "passenger_id",
                                                             registry.VALUE_COLUMNS).collect()}
    assert sorted(final) == [1, 2, 3]
    assert final[2]["age"] is None and final[2]["name"] == "Upd"


@pytest.mark.parametrize("enough", [0, 1_000])
def test_many_inserts_and_deletes_near_the_largest_key(spark, enough):
    draw = random.Random(7)
    keys = [1, 2, 3, 7, 8, 20, 21, 40]
    present, expected, events = set(keys), [], []
    for seq in range(3_000):
        top = max(present, default=0)
        if draw.random() < 0.6:
            events.append((seq, "insert", None))
            expected.append((seq, top + 1))
            present.add(top + 1)
        else:
            gone = max(1, top + 2 - int(draw.expovariate(1 / draw.choice([2, 500]))))
            events.append((seq, "delete", gone))
            present.discard(gone)
    table = spark.createDataFrame([(k,) for k in keys], "passenger_id long")
    log = spark.createDataFrame(events, "seq long, _op string, passenger_id long")
    got = ch.assign_insert_keys(table, log, "passenger_id", enough=enough)
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_deletes_of_outgrown_keys_are_not_replayed(spark):
    # Every third new key is deleted long after it came, so no delete can lower the largest key.
    events = [(2 * i, i - 1_000 if i % 3 == 0 and i > 1_000 else None, i) for i in range(6_000)]
    deletes = spark.createDataFrame([(seq, key, i) for seq, key, i in events if key], "seq long, key long, inserts long")
    assert ch._relevant_deletes(deletes, 0, 0, 0).count() < 10
