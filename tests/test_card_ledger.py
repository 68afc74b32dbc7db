"""Card payments: worked cases, the sequential model and conservation laws."""

from __future__ import annotations

import pandas as pd

from tests.models import payment_model
from tests.rows import D, table, ts
from vaultframe.operators import card_ledger
from vaultframe.sources.tables import read_tables


def setup(spark, payments, accounts, cards):
    return (table(spark, "card_payments", payments), table(spark, "accounts", accounts),
            table(spark, "credit_cards", cards))


def acct(aid, cid, balance, status="Active"):
    return {"account_id": aid, "customer_id": cid, "account_type": "Checking",
            "balance": D(balance) if balance is not None else None, "status": status}


def card(kid, cid, outstanding, limit="10000.00", status="Active"):
    return {"card_id": kid, "customer_id": cid, "card_type": "Visa", "card_number": f"{kid:016d}",
            "credit_limit": D(limit), "outstanding": D(outstanding) if outstanding is not None else None,
            "status": status, "cvv": 123}


def pay(pid, cid, aid, kid, amount, at):
    return {"payment_id": pid, "customer_id": cid, "account_id": aid, "card_id": kid,
            "amount": D(amount) if amount is not None else None, "requested_at": ts(at)}


def run(spark, payments, accounts, cards):
    p, a, c = setup(spark, payments, accounts, cards)
    return {r.payment_id: r for r in card_ledger.apply_card_payments(p, a, c).collect()}


def test_overpayment_refused_and_statuses_not_checked(spark):
    got = run(spark,
              [pay(1, 4, 10, 20, "500.00", "2024-01-01T00:00:00"),
               pay(2, 4, 11, 21, "500.00", "2024-01-01T00:00:01")],
              [acct(10, 4, "14185.50"), acct(11, 4, "14185.50", "Closed")],
              [card(20, 4, "286.02"), card(21, 4, "16011.88", status="Blocked")])
    assert got[1].outcome == "overpayment"
    assert got[2].outcome == "accepted"
    assert (got[2].account_balance_after, got[2].card_outstanding_after) == (D("13685.50"), D("15511.88"))


def test_equality_passes_and_order_matters(spark):
    got = run(spark,
              [pay(2, 1, 10, 20, "100.00", "2024-01-01T00:00:01"),
               pay(1, 1, 10, 20, "100.00", "2024-01-01T00:00:00")],
              [acct(10, 1, "100.00")], [card(20, 1, "150.00")])
    assert got[1].outcome == "accepted" and got[1].account_balance_after == D("0.00")
    assert got[2].outcome == "insufficient_funds" and got[2].account_balance_after == D("0.00")


def test_refusal_reasons_in_order(spark):
    got = run(spark,
              [pay(1, 1, 10, 20, None, "2024-01-01T00:00:00"),
               pay(2, 1, 10, 20, "0.00", "2024-01-01T00:00:01"),
               pay(3, 1, 10, 20, "10000.00", "2024-01-01T00:00:02"),
               pay(4, 1, 11, 20, "1.00", "2024-01-01T00:00:03"),
               pay(5, 1, 10, 99, "1.00", "2024-01-01T00:00:04"),
               pay(6, 1, 12, 22, "1.00", "2024-01-01T00:00:05"),
               pay(7, 1, 10, 20, "9999.99", "2024-01-01T00:00:06")],
              [acct(10, 1, "50.00"), acct(11, 2, "50.00"), acct(12, 1, None)],
              [card(20, 1, "5000.00"), card(22, 1, "10.00")])
    assert [got[i].outcome for i in range(1, 8)] == [
        "invalid_amount", "invalid_amount", "amount_out_of_range", "not_owner", "not_owner",
        "unknown_balance", "insufficient_funds"]
    assert got[4].account_balance_after is None
    assert got[6].account_balance_after is None and got[6].card_outstanding_after == D("10.00")


def test_block_after_payment_leaves_card_over_limit(spark):
    got = run(spark,
              [pay(1, 1, 10, 20, "100.00", "2024-01-01T00:00:00"),
               pay(2, 1, 10, 20, "100.00", "2024-01-01T00:00:01"),
               pay(3, 1, 10, 21, "100.00", "2024-01-01T00:00:02")],
              [acct(10, 1, "1000.00")],
              [card(20, 1, "12000.00"), card(21, 1, "12000.00", status=None)])
    assert got[1].card_blocked and not got[2].card_blocked
    assert got[3].outcome == "accepted" and not got[3].card_blocked


def test_matches_model_and_conserves_money(spark, odd_dir):
    t = read_tables(spark, odd_dir, "card_payments", "accounts", "credit_cards")
    out = card_ledger.apply_card_payments(t["card_payments"], t["accounts"], t["credit_cards"], partitions=5)
    got = {r.payment_id: (r.outcome, r.account_balance_after, r.card_outstanding_after, r.card_blocked)
           for r in out.collect()}
    want = payment_model(pd.read_parquet(f"{odd_dir}/card_payments.parquet"),
                         pd.read_parquet(f"{odd_dir}/accounts.parquet"),
                         pd.read_parquet(f"{odd_dir}/credit_cards.parquet"))
    assert got == want
    accounts = card_ledger.accounts_after_payments(t["accounts"], out)
    cards = card_ledger.cards_after_payments(t["credit_cards"], out)
    paid_out = accounts.agg({"paid_out": "sum"}).first()[0]
    paid_in = cards.agg({"paid_in": "sum"}).first()[0]
    accepted = out.filter("outcome = 'accepted'").agg({"amount": "sum"}).first()[0]
    assert paid_out == paid_in == accepted
    assert accounts.count() == t["accounts"].count() and cards.count() == t["credit_cards"].count()
