"""Streams equal their batch twins, across micro-batches and a restart."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from vaultframe.operators import card_ledger, cash_ledger, rules
from vaultframe.sources.tables import read_tables
from vaultframe.streaming import audits, card_blocks, ledgers

PARTS = 6


def split_in_stored_order(src: str, dst: str, name: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in stored order with increasing file times."""
    table = pq.read_table(f"{src}/{name}.parquet")
    size = -(-table.num_rows // parts)
    os.makedirs(f"{dst}/{name}.parquet")
    files = []
    for i in range(parts):
        path = f"{dst}/{name}.parquet/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return files


@pytest.fixture(scope="module")
def feed(tmp_path_factory, small_dir):
    """Two source folders that first hold half of each streamed table's files.

    ``events`` streams the event tables beside whole reference tables (branches,
    accounts, cards); ``rows`` streams accounts and customers themselves.
    Tables are split in stored order, in which no event is late."""
    root = tmp_path_factory.mktemp("feed")
    staged = str(root / "staged")
    os.makedirs(staged)
    layout = {"events": (("cash_events", "card_payments", "card_updates", "logins"), ("branches", "accounts", "credit_cards")),
              "rows": (("accounts", "customers"), ())}
    pending = []
    for folder, (streamed, whole) in layout.items():
        source = str(root / folder)
        os.makedirs(source)
        for name in streamed:
            files = split_in_stored_order(small_dir, f"{staged}/{folder}", name, PARTS)
            os.makedirs(f"{source}/{name}.parquet")
            for f in files[:PARTS // 2]:
                shutil.copy2(f, f"{source}/{name}.parquet/")
            pending += [(f, f"{source}/{name}.parquet/") for f in files[PARTS // 2:]]
        for name in whole:
            shutil.copy2(f"{small_dir}/{name}.parquet", f"{source}/{name}.parquet")

    def deliver_rest():
        for f, target in pending:
            shutil.copy2(f, target)
    return str(root / "events"), str(root / "rows"), deliver_rest, str(root)


def keyed(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


def test_streams_equal_batch_across_restart(spark, feed, small_dir):
    events, rows, deliver_rest, root = feed
    runs = {k: f"{root}/run-{k}" for k in ("cash", "pay", "logins", "customers", "screening", "blocks")}

    def run_all():
        return {
            "cash": ledgers.stream_cash_ledger(spark, events, run_dir=runs["cash"], max_files_per_trigger=1),
            "pay": ledgers.stream_card_payments(spark, events, run_dir=runs["pay"], max_files_per_trigger=1),
            "logins": audits.stream_failed_logins(spark, events, run_dir=runs["logins"], max_files_per_trigger=1),
            "customers": audits.stream_new_customers(spark, rows, run_dir=runs["customers"], max_files_per_trigger=2),
            "screening": audits.stream_account_screening(spark, rows, run_dir=runs["screening"],
                                                         max_files_per_trigger=1),
            "blocks": card_blocks.stream_card_blocks(spark, events, run_dir=runs["blocks"], max_files_per_trigger=1),
        }

    run_all()
    deliver_rest()
    out = run_all()
    t = read_tables(spark, small_dir, "cash_events", "branches", "card_payments", "accounts", "credit_cards",
                    "logins", "customers", "card_updates")
    assert keyed(out["cash"], "event_id") == keyed(cash_ledger.post_cash(t["cash_events"], t["branches"]), "event_id")
    assert keyed(out["pay"], "payment_id") == keyed(
        card_ledger.apply_card_payments(t["card_payments"], t["accounts"], t["credit_cards"]), "payment_id")
    assert keyed(out["logins"].drop("logged_at"), "login_id") == keyed(
        rules.audit_failed_logins(t["logins"]).drop("logged_at"), "login_id")
    assert out["logins"].count() == out["logins"].select("login_id").distinct().count()
    assert sorted(tuple(r) for r in out["customers"].drop("created_at").collect()) == sorted(
        tuple(r) for r in rules.audit_new_customers(t["customers"]).drop("created_at").collect())
    assert sorted(tuple(r) for r in out["screening"].collect()) == sorted(
        tuple(r) for r in rules.screen_new_accounts(t["accounts"]).outcomes.collect())
    want = rules.apply_card_updates(t["credit_cards"], t["card_updates"]).audit
    assert out["blocks"].columns == want.columns and keyed(out["blocks"], "card_id") == keyed(want, "card_id")


def test_late_events_are_refused_and_change_nothing(spark, tmp_path):
    from tests.rows import branch, cash, table
    source = tmp_path / "source"
    (source / "cash_events.parquet").mkdir(parents=True)
    table(spark, "branches", [branch("B001", "20000.00")]).coalesce(1).write.parquet(str(source / "branches.parquet"))
    batches = [[cash(1, "B001", "Deposit", "100.00", "2024-01-10T00:00:00")],
               [cash(2, "B001", "Withdrawal", "50.00", "2024-01-05T00:00:00"),
                cash(3, "B001", "Deposit", "1.00", "2024-01-08T00:00:00")]]
    for i, rows in enumerate(batches):
        folder = tmp_path / f"b{i}"
        table(spark, "cash_events", rows).coalesce(1).write.parquet(str(folder))
        part = next(p for p in os.listdir(folder) if p.endswith(".parquet"))
        target = source / "cash_events.parquet" / f"part-{i}.parquet"
        shutil.copy2(folder / part, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    got = keyed(ledgers.stream_cash_ledger(spark, str(source), run_dir=str(tmp_path / "run"),
                                           max_files_per_trigger=1), "event_id")
    assert got[2][6] == "late" and got[2][7] is None
    assert got[3][6] == "posted" and str(got[3][7]) == "20001.00"
    assert str(got[1][7]) == "20101.00"


def test_unordered_tables_in_one_micro_batch_equal_batch(spark, odd_dir, tmp_path):
    """Rows out of time order are fine when they arrive together: nothing is late."""
    cash = ledgers.stream_cash_ledger(spark, odd_dir, run_dir=str(tmp_path / "cash"))
    pay = ledgers.stream_card_payments(spark, odd_dir, run_dir=str(tmp_path / "pay"))
    t = read_tables(spark, odd_dir, "cash_events", "branches", "card_payments", "accounts", "credit_cards")
    assert keyed(cash, "event_id") == keyed(cash_ledger.post_cash(t["cash_events"], t["branches"]), "event_id")
    assert keyed(pay, "payment_id") == keyed(
        card_ledger.apply_card_payments(t["card_payments"], t["accounts"], t["credit_cards"]), "payment_id")


def test_late_updates_move_or_withdraw_a_block(spark, tmp_path):
    from tests.rows import D, table, ts
    source = tmp_path / "source"
    (source / "card_updates.parquet").mkdir(parents=True)
    cards = table(spark, "credit_cards", [{"card_id": i, "customer_id": 1, "credit_limit": D("1000.00"), "outstanding": D("500.00"), "status": s}
                                          for i, s in ((7, "Active"), (8, "Active"), (9, "Active"), (10, None))])
    cards.coalesce(1).write.parquet(str(source / "credit_cards.parquet"))

    def update(uid, card, at, outstanding=None, limit=None, status=None):
        return {"update_id": uid, "card_id": card, "changed_at": ts(f"2024-01-{at}"), "status": status,
                "outstanding": outstanding and D(outstanding), "credit_limit": limit and D(limit)}

    batches = [[update(1, 7, "10T00:00", "1500.00"), update(2, 8, "10T00:00", "1500.00"), update(3, 9, "10T00:00", "10.00"),
                update(4, 10, "10T00:00", "1500.00"), update(5, 99, "10T00:00", "1500.00")],
               # Card 7 was over its limit earlier, card 8's limit had been raised, and card 9's update comes too late.
               [update(6, 7, "09T00:00", "1200.00", status="Expired"), update(7, 8, "09T12:00", limit="2000.00"),
                update(8, 9, "06T23:59", "5000.00"), update(1, 7, "10T00:00", "1500.00")]]
    for i, rows in enumerate(batches):
        folder = tmp_path / f"u{i}"
        table(spark, "card_updates", rows).coalesce(1).write.parquet(str(folder))
        part = next(p for p in os.listdir(folder) if p.endswith(".parquet"))
        target = source / "card_updates.parquet" / f"part-{i}.parquet"
        shutil.copy2(folder / part, target)
        blocks = card_blocks.stream_card_blocks(spark, str(source), run_dir=str(tmp_path / "run"))
        found = {row.card_id: (row.update_id, row.reason, row.old_status) for row in blocks.collect()}
        reason = "Outstanding Balance ({}) exceeded Credit Limit (1000.00)"
        assert found == ({7: (6, reason.format("1200.00"), "Active")} if i else
                         {7: (1, reason.format("1500.00"), "Active"), 8: (2, reason.format("1500.00"), "Active")})


def test_any_batch_sizes_give_the_batch_result(spark, small_dir, tmp_path_factory):
    """Read in stored order, split into any number of files and micro-batches,
    the ledger streams end equal to the batch jobs."""
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    t = read_tables(spark, small_dir, "cash_events", "branches", "card_payments", "accounts", "credit_cards")
    want_cash = keyed(cash_ledger.post_cash(t["cash_events"], t["branches"]), "event_id")
    want_pay = keyed(card_ledger.apply_card_payments(t["card_payments"], t["accounts"], t["credit_cards"]),
                     "payment_id")

    @settings(max_examples=2, deadline=None, suppress_health_check=list(HealthCheck))
    @given(parts=st.integers(min_value=2, max_value=7), per_trigger=st.integers(min_value=1, max_value=3))
    def check(parts, per_trigger):
        root = str(tmp_path_factory.mktemp("sizes"))
        for name in ("cash_events", "card_payments"):
            split_in_stored_order(small_dir, root, name, parts)
        for name in ("branches", "accounts", "credit_cards"):
            shutil.copy2(f"{small_dir}/{name}.parquet", f"{root}/{name}.parquet")
        cash = ledgers.stream_cash_ledger(spark, root, run_dir=f"{root}/cash", max_files_per_trigger=per_trigger)
        pay = ledgers.stream_card_payments(spark, root, run_dir=f"{root}/pay", max_files_per_trigger=per_trigger)
        assert keyed(cash, "event_id") == want_cash
        assert keyed(pay, "payment_id") == want_pay

    check()


def test_ledger_streams_write_the_batch_audits(spark, feed, tmp_path):
    source = feed[0]
    ledgers.stream_cash_ledger(spark, source, run_dir=str(tmp_path / "cash"), max_files_per_trigger=2)
    t = read_tables(spark, source, "cash_events", "branches", "card_payments", "accounts", "credit_cards")
    posted = cash_ledger.posted_audit(cash_ledger.post_cash(t["cash_events"], t["branches"]))
    written = spark.read.parquet(str(tmp_path / "cash" / "audit" / "posted_cash")).select(*posted.columns)
    assert written.exceptAll(posted).count() == posted.exceptAll(written).count() == 0
    ledgers.stream_card_payments(spark, source, run_dir=str(tmp_path / "cards"), max_files_per_trigger=2)
    outcomes = card_ledger.apply_card_payments(t["card_payments"], t["accounts"], t["credit_cards"])
    batch = card_ledger.payment_outputs(outcomes, t["card_payments"], t["accounts"], t["credit_cards"])
    for name, want in (("card_payments", batch.audit), ("card_blocks", batch.card_blocks)):
        got = spark.read.parquet(str(tmp_path / "cards" / "audit" / name)).select(*want.columns)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
