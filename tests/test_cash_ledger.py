"""Cash posting: worked cases, boundaries and the sequential model."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.models import cash_model
from tests.rows import D, branch, cash, table
from vaultframe.operators import cash_ledger
from vaultframe.sources.tables import read_tables


def outcomes(spark, events, branches, channel=None):
    ev = table(spark, "cash_events", events)
    br = table(spark, "branches", branches)
    return {r.event_id: (r.outcome, r.balance_after)
            for r in cash_ledger.post_cash(ev, br, channel).collect()}


def test_refused_withdrawals_change_nothing_and_later_ones_still_post(spark):
    # from 15000, in time order: -2980.88, -3501.11, -2554.51, -4255.40, +2840.45
    events = [cash(1, "B004", "Withdrawal", "2980.88", "2024-03-01T09:00:00"),
              cash(2, "B004", "Withdrawal", "3501.11", "2024-03-01T10:00:00"),
              cash(3, "B004", "Withdrawal", "2554.51", "2024-03-01T11:00:00"),
              cash(4, "B004", "Withdrawal", "4255.40", "2024-03-01T12:00:00"),
              cash(5, "B004", "Deposit", "2840.45", "2024-03-01T13:00:00")]
    got = outcomes(spark, events, [branch("B004", "15000.00")])
    assert [got[i][0] for i in range(1, 6)] == ["posted", "below_floor", "below_floor", "below_floor", "posted"]
    assert got[5][1] == D("14859.57")
    assert got[3][1] == D("12019.12")


def test_landing_exactly_on_the_floor_posts(spark):
    got = outcomes(spark, [cash(1, "B001", "Withdrawal", "5000.00", "2024-01-01T00:00:00"),
                           cash(2, "B001", "Withdrawal", "0.01", "2024-01-01T00:00:01")],
                   [branch("B001", "15000.00")])
    assert got[1] == ("posted", D("10000.00"))
    assert got[2] == ("below_floor", D("10000.00"))


def test_static_outcomes_in_order(spark):
    branches = [branch("B001", "20000.00"), branch("B002"), branch("B003", "20000.00", "30000.00")]
    events = [cash(1, "B099", "Deposit", "1.00", "2024-01-01T00:00:00"),
              cash(2, "B002", "Deposit", "1.00", "2024-01-01T00:00:00"),
              cash(3, "B003", "Deposit", "1.00", "2024-01-01T00:00:00"),
              cash(4, "B001", "Deposit", "1.00", None),
              cash(5, "B001", "Transfer", "1.00", "2024-01-01T00:00:01"),
              cash(6, "B001", "Deposit", None, "2024-01-01T00:00:02"),
              cash(7, "B001", "Deposit", "-1.00", "2024-01-01T00:00:03"),
              cash(8, "B001", "Deposit", "10000.00", "2024-01-01T00:00:04"),
              cash(9, "B001", "Deposit", "9999.99", "2024-01-01T00:00:05"),
              cash(10, "b001", "Balance Inquiry", "0.00", "2024-01-01T00:00:06")]
    got = outcomes(spark, events, branches)
    assert got[1] == ("unknown_branch", None)
    assert got[2] == ("no_single_vault", None)
    assert got[3] == ("no_single_vault", None)
    assert got[4] == ("missing_time", None)
    assert got[5] == ("unsupported_service", D("20000.00"))
    assert got[6] == ("invalid_amount", D("20000.00"))
    assert got[7] == ("invalid_amount", D("20000.00"))
    assert got[8] == ("amount_out_of_range", D("20000.00"))
    assert got[9] == ("posted", D("29999.99"))
    assert got[10] == ("unsupported_service", D("29999.99"))


def test_replayed_event_posts_once(spark):
    e = cash(1, "B001", "Deposit", "100.00", "2024-01-01T00:00:00")
    rows = cash_ledger.post_cash(table(spark, "cash_events", [e, e]),
                                 table(spark, "branches", [branch("B001", "10000.00")])).collect()
    assert len(rows) == 1 and rows[0].balance_after == D("10100.00")


def test_events_apply_in_time_order_not_arrival_order(spark):
    events = [cash(1, "B001", "Withdrawal", "500.00", "2024-01-02T00:00:00"),
              cash(2, "B001", "Deposit", "500.00", "2024-01-01T00:00:00")]
    got = outcomes(spark, events, [branch("B001", "10000.00")])
    assert got[2] == ("posted", D("10500.00"))
    assert got[1] == ("posted", D("10000.00"))


def test_channels_post_against_their_own_copy_of_the_balance(spark):
    events = [cash(1, "B001", "Withdrawal", "600.00", "2024-01-01T00:00:00", "ATM"),
              cash(2, "B001", "Withdrawal", "600.00", "2024-01-01T00:00:01", "In-Store")]
    got_atm = outcomes(spark, events, [branch("B001", "10700.00")], "ATM")
    got_all = outcomes(spark, events, [branch("B001", "10700.00")])
    assert got_atm == {1: ("posted", D("10100.00"))}
    assert got_all[2] == ("below_floor", D("10100.00"))


def test_positions_follow_the_law(spark, odd_dir):
    t = read_tables(spark, odd_dir, "cash_events", "branches")
    out = cash_ledger.post_cash(t["cash_events"], t["branches"])
    net = {}
    for r in out.filter("outcome = 'posted'").collect():
        net[r.branch_id] = net.get(r.branch_id, 0) + (r.amount if r.service_type == "Deposit" else -r.amount)
    positions = cash_ledger.branch_positions(out, t["branches"]).collect()
    assert positions
    for row in positions:
        assert row.closing_balance == row.opening_balance + net.get(row.branch_id, 0)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_fold_matches_sequential_model_whatever_the_partitioning(spark, odd_dir, partitions):
    t = read_tables(spark, odd_dir, "cash_events", "branches")
    got = {r.event_id: (r.branch_id, r.outcome, r.balance_after)
           for r in cash_ledger.post_cash(t["cash_events"], t["branches"], partitions=partitions).collect()}
    want = cash_model(pd.read_parquet(f"{odd_dir}/cash_events.parquet"),
                      pd.read_parquet(f"{odd_dir}/branches.parquet"))
    assert got == want
