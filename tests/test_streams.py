"""Streams split over several input files, with a stop and restart, equal the batch jobs."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from quarry.plans import changes as batch_changes
from quarry.plans import registry
from quarry.streaming import changes as cs
from tests.compare import _key, _norm


def _split(src: str, folder: str, sort_by: str, parts: int) -> None:
    table = pq.read_table(src).sort_by(sort_by)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def _rows(df):
    return sorted((tuple(_norm(v, 6) for v in r) for r in df.collect()), key=_key)


def test_a_change_batch_that_runs_again_changes_nothing(spark, sf_small, scratch):
    changes = spark.read.parquet(os.path.join(sf_small, "passenger_changes.parquet"))
    middle = changes.approxQuantile("change_id", [0.5], 0.0)[0]
    start = registry.passengers(spark, sf_small)
    for batch_id, part in ((0, f"change_id <= {middle}"), (1, f"change_id > {middle}"), (1, f"change_id > {middle}")):
        cs.apply_change_batch(changes.where(part), batch_id, start, scratch)
    assert _rows(cs.current_registry(spark, scratch, start)) == _rows(batch_changes.apply_passenger_changes(spark, sf_small))
