"""Property tests: on random small ledgers that keep hitting the floor or
running short, the Spark folds equal the sequential models, and every request
gets exactly one outcome."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.models import cash_model, payment_model
from tests.rows import D, branch, table
from vaultframe.operators import card_ledger, cash_ledger

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
KINDS = ["Deposit", "Withdrawal", "Withdrawal", "Transfer"]

cash_event = st.tuples(
    st.sampled_from(["B001", "B002", "b002", "B003"]),
    st.sampled_from(KINDS),
    st.one_of(st.none(), st.integers(min_value=-100, max_value=1_200_000)),
    st.integers(min_value=0, max_value=6 * 3600),
    st.sampled_from(["ATM", "In-Store"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(cash_event, min_size=1, max_size=40),
       openings=st.tuples(st.integers(9_000_00, 14_000_00), st.integers(9_990_00, 10_010_00)),
       replay=st.integers(min_value=0, max_value=3))
def test_cash_fold_equals_sequential_model(spark, events, openings, replay):
    rows = [{"event_id": i + 1, "channel": ch, "branch_id": b, "service_type": kind,
             "service_at": START + timedelta(seconds=sec), "amount": None if cents is None else D(cents) / 100}
            for i, (b, kind, cents, sec, ch) in enumerate(events)]
    rows += rows[:replay]
    branches = [branch("B001", str(D(openings[0]) / 100)), branch("B002", str(D(openings[1]) / 100)),
                branch("B003", "10000.00", "20000.00")]
    got = {r.event_id: (r.branch_id, r.outcome, r.balance_after)
           for r in cash_ledger.post_cash(table(spark, "cash_events", rows), table(spark, "branches", branches),
                                          partitions=3).collect()}
    ev = pd.DataFrame(rows)
    br = pd.DataFrame([{"branch_id": b["branch_id"], "vaults": [{"vault_id": v, "amount": a} for v, a in b["vaults"]]}
                       for b in branches])
    assert got == cash_model(ev, br)


payment = st.tuples(
    st.integers(min_value=1, max_value=3),            # customer
    st.integers(min_value=0, max_value=3),            # account index
    st.integers(min_value=0, max_value=3),            # card index
    st.one_of(st.none(), st.integers(min_value=-50, max_value=1_100_000)),
    st.integers(min_value=0, max_value=5 * 3600),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(requests=st.lists(payment, min_size=1, max_size=40), replay=st.integers(min_value=0, max_value=3),
       balances=st.lists(st.integers(min_value=0, max_value=600_000), min_size=8, max_size=8))
def test_card_fold_equals_sequential_model(spark, requests, replay, balances):
    accounts = [{"account_id": 10 + i, "customer_id": 1 + i % 3, "account_type": "Checking",
                 "balance": None if i == 3 else D(balances[i]) / 100, "status": "Active"} for i in range(4)]
    cards = [{"card_id": 20 + i, "customer_id": 1 + i % 3, "card_type": "Visa", "card_number": str(i),
              "credit_limit": D("2000.00"), "outstanding": D(balances[4 + i]) / 100,
              "status": ["Active", None, "Expired", "Blocked"][i], "cvv": 1} for i in range(4)]
    rows = [{"payment_id": i + 1, "customer_id": c, "account_id": 10 + a, "card_id": 20 + k,
             "amount": None if cents is None else D(cents) / 100,
             "requested_at": START + timedelta(seconds=sec)}
            for i, (c, a, k, cents, sec) in enumerate(requests)]
    rows += rows[:replay]
    out = card_ledger.apply_card_payments(table(spark, "card_payments", rows), table(spark, "accounts", accounts),
                                          table(spark, "credit_cards", cards), partitions=2)
    got = {r.payment_id: (r.outcome, r.account_balance_after, r.card_outstanding_after, r.card_blocked)
           for r in out.collect()}
    assert got == payment_model(pd.DataFrame(rows), pd.DataFrame(accounts), pd.DataFrame(cards))
    assert len(got) == len({r["payment_id"] for r in rows})


card_update = st.tuples(
    st.integers(min_value=1, max_value=4),                        # card
    st.integers(min_value=0, max_value=10_000),                   # seconds after start, distinct per card below
    st.one_of(st.none(), st.integers(min_value=0, max_value=300_000)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=200_000)),
    st.sampled_from([None, None, "Active", "Blocked", "Expired"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(updates=st.lists(card_update, min_size=1, max_size=25, unique_by=lambda u: (u[0], u[1])))
def test_card_updates_equal_sequential_model(spark, updates):
    from tests.models import card_update_model
    from vaultframe.operators import rules

    cards = [{"card_id": i, "customer_id": 1, "card_type": "Visa", "card_number": str(i), "cvv": 1,
              "credit_limit": D("1000.00"), "outstanding": D("500.00"), "status": s}
             for i, s in [(1, "Active"), (2, None), (3, "Blocked"), (4, "Expired")]]
    rows = [(n, c, START + timedelta(seconds=sec), None if o is None else D(o) / 100,
             None if lim is None else D(lim) / 100, st_) for n, (c, sec, o, lim, st_) in enumerate(updates)]
    frame = spark.createDataFrame(rows, "update_id bigint, card_id bigint, changed_at timestamp, outstanding decimal(10,2), "
                                        "credit_limit decimal(10,2), status string")
    result = rules.apply_card_updates(table(spark, "credit_cards", cards), frame)
    got_blocks = {r.card_id: (r.old_status, r.reason) for r in result.audit.collect()}
    got_cards = {r.card_id: (r.outstanding, r.credit_limit, r.status) for r in result.cards.collect()}
    want_blocks, want_cards = card_update_model(
        pd.DataFrame(cards), pd.DataFrame(rows, columns=["update_id", "card_id", "changed_at", "outstanding", "credit_limit",
                                                         "status"]))
    assert got_cards == want_cards
    assert {k: v[0] for k, v in got_blocks.items()} == {k: v[0] for k, v in want_blocks.items()}
    for k, (_, outstanding, limit) in want_blocks.items():
        assert got_blocks[k][1] == f"Outstanding Balance ({outstanding:.2f}) exceeded Credit Limit ({limit:.2f})"
