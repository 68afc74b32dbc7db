"""Keys of a stream share the parts of its state, however many keys there are."""

from __future__ import annotations

import pytest

from tests.rows import branch, cash, table
from vaultframe.operators import card_ledger, rules
from vaultframe.sources.tables import read_tables
from vaultframe.streaming import card_blocks, ledgers, ordered
from vaultframe.streaming.payment_matching import stream_payment_matching
from vaultframe.streaming.runner import read_state

PARTS = 3


@pytest.fixture(autouse=True)
def few_parts(monkeypatch):
    monkeypatch.setattr(ordered, "PARTS", PARTS)


def keyed(df, key):
    return {row[key]: tuple(row) for row in df.collect()}


def test_customers_share_parts_of_the_state(spark, small_dir, tmp_path):
    got = ledgers.stream_card_payments(spark, small_dir, run_dir=str(tmp_path / "run"))
    t = read_tables(spark, small_dir, "card_payments", "accounts", "credit_cards")
    assert keyed(got, "payment_id") == keyed(card_ledger.apply_card_payments(*t.values()), "payment_id")
    assert read_state(spark, str(tmp_path / "run/_checkpoint"), "moved").count() == PARTS


def test_cards_share_parts_of_the_state(spark, small_dir, tmp_path):
    got = card_blocks.stream_card_blocks(spark, small_dir, run_dir=str(tmp_path / "run"))
    t = read_tables(spark, small_dir, "credit_cards", "card_updates")
    assert keyed(got, "card_id") == keyed(rules.apply_card_updates(*t.values()).audit, "card_id")
    assert spark.read.format("statestore").load(str(tmp_path / "run/_checkpoint")).count() == PARTS


def test_state_has_no_more_partitions_than_run_at_once(spark, small_dir, tmp_path):
    partitions, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(partitions)
    spark.conf.set(partitions, str(cores + 5))
    try:
        stream_payment_matching(spark, small_dir, run_dir=str(tmp_path / "run"))
        assert spark.conf.get(partitions) == str(cores + 5)
    finally:
        spark.conf.set(partitions, before)
    for side in ("payments", "snapshots"):
        state = spark.read.format("state-metadata").load(str(tmp_path / f"run/{side}/_checkpoint"))
        assert {row.numPartitions for row in state.collect()} == {cores}


def test_events_of_one_branch_spread_over_parts_and_keep_one_balance(spark, tmp_path):
    source = tmp_path / "source"
    table(spark, "branches", [branch("B001", "20000.00")]).write.parquet(str(source / "branches.parquet"))
    for day in (1, 11, 21):  # each micro-batch lets those of the one before be posted
        rows = [cash(day * 100 + i, "B001", "Deposit", "1.00", f"2024-01-{day:02d}T00:00:{i:02d}") for i in range(20)]
        table(spark, "cash_events", rows).coalesce(1).write.mode("append").parquet(str(source / "cash_events.parquet"))
        got = ledgers.stream_cash_ledger(spark, str(source), run_dir=str(tmp_path / "run"))
    balances = [str(row.balance_after) for row in got.orderBy("event_id").collect()]
    assert balances == [f"{20001 + i}.00" for i in range(60)]
    assert read_state(spark, str(tmp_path / "run/_checkpoint"), "held").select("key").distinct().count() == PARTS
