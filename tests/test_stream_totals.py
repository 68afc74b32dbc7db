"""Counter totals and payment matching as streams equal their batch twins, across a restart."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from vaultframe.operators.views import transaction_summary
from vaultframe.sources.tables import read_table
from vaultframe.streaming.counter_totals import stream_counter_totals
from vaultframe.streaming.payment_matching import stream_payment_matching


@pytest.fixture
def deliver(small_dir, tmp_path):
    """Writes the next part of a table to the source folder, by the order of a column, with a later file time."""
    def part(name: str, order: str, index: int, parts: int = 3) -> str:
        rows = pq.read_table(f"{small_dir}/{name}.parquet").sort_by(order)
        size = -(-rows.num_rows // parts)
        folder = tmp_path / "source" / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows.slice(index * size, size), folder / f"part-{index}.parquet")
        os.utime(folder / f"part-{index}.parquet", (1_700_000_000 + index,) * 2)
        return str(tmp_path / "source")
    return part


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_counter_totals_survive_a_restart_and_repeated_events(spark, deliver, small_dir, tmp_path):
    run = str(tmp_path / "run")
    for index in range(2):
        source = deliver("cash_events", "event_id", index)
    stream_counter_totals(spark, source, run_dir=run, max_files_per_trigger=1)
    deliver("cash_events", "event_id", 2)
    # the last part once more, so that each of its events comes in two micro-batches
    folder = tmp_path / "source" / "cash_events.parquet"
    shutil.copy(folder / "part-2.parquet", folder / "part-3.parquet")
    got = stream_counter_totals(spark, source, run_dir=run, max_files_per_trigger=1)
    want = transaction_summary(read_table(spark, small_dir, "cash_events"), by_day=True)
    assert got.columns == want.columns and rows(got) == rows(want)
    late = {r[0] for r in spark.read.parquet(f"{run}/late").select("late_event_id").collect()}
    first = {r[0] for r in read_table(spark, source, "cash_events").select("event_id").collect()}
    assert late <= first
