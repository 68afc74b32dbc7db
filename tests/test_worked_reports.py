"""Reports, rules and stored totals on rows worked by hand: NULLs, unknown customers and boundary values."""

from __future__ import annotations

import random

from tests.rows import D, branch, cash, date, table, ts
from tests.test_card_ledger import acct, card, pay, setup
from vaultframe.operators import card_ledger, cash_ledger, metrics, profiles, reports, rules, snapshots, totals, views


def person(cid: int, branch_id: str = "B001", **values) -> dict:
    return {"customer_id": cid, "first_name": "Ann", "last_name": f"L{cid}", "email": f"{cid}@x.example", "branch_id": branch_id, **values}


def rows(df) -> set[tuple]:
    found = [tuple(row) for row in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_branch_performance_and_scorecard(spark):
    branches = table(spark, "branches", [branch("B001", "20000.00", name="One"), branch("B002", "10000.00", "5.00"), branch("B003")])
    customers = table(spark, "customers", [person(1), person(2, "b001"), person(3, "B002"), person(4, "B099")])
    accounts = table(spark, "accounts", [acct(1, 1, "10.25"), acct(2, 1, None), acct(3, 2, "-4.00", "Closed"), acct(4, 3, None),
                                         acct(5, 4, "99.00"), acct(6, 77, "5.00")])
    assert rows(views.branch_performance(branches, customers, accounts)) == {
        ("B001", "One", 3, D("6.25")), ("B002", "Main", 1, None), ("B003", "Main", 0, None)}
    employees = table(spark, "employees", [{"employee_id": i, "branch_id": b} for i, b in enumerate(["B001", "b001", "B099", "B003"])])
    events = table(spark, "cash_events", [cash(1, "b001", "Deposit", "50.00", "2024-01-01T10:00"), cash(1, "b001", "Deposit", "50.00", "2024-01-01T10:00"),
                                          cash(2, "B001", "Withdrawal", "20.00", "2024-01-01T11:00"),
                                          cash(3, "B001", "Deposit", "7.00", "2024-01-01T12:00", channel="In-Store")])
    card_rows = profiles.branch_scorecard(branches, employees, customers, accounts, events, cash_ledger.post_cash(events, branches))
    assert rows(card_rows) == {("B001", "One", 2, 2, 3, D("6.25"), D("50.00"), D("20.00"), D("20037.00")),
                               ("B002", "Main", 0, 1, 1, None, None, None, None), ("B003", "Main", 1, 0, 0, None, None, None, None)}


def test_debt_to_liquidity_keeps_the_joined_sums(spark):
    customers = table(spark, "customers", [person(i) for i in range(1, 6)])
    cards = table(spark, "credit_cards", [card(1, 1, "30.00"), card(2, 1, "10.00"), card(3, 2, None), card(4, 3, "5.00"), card(5, 4, "5.00"), card(6, 9, "1.00")])
    accounts = table(spark, "accounts", [acct(1, 1, "10.00"), acct(2, 1, "20.00"), acct(3, 1, None), acct(4, 2, "5.00"), acct(5, 3, "0.00"), acct(6, 5, "1.00"), acct(7, 9, "1.00")])
    # Customer 1: debt 40 counted for each of 3 accounts, liquidity 30 for each of 2 cards.
    assert rows(metrics.debt_to_liquidity(cards, customers, accounts)) == {(1, 2.0), (2, None), (3, None)}


def test_directory_tickets_and_card_debt(spark):
    branches = table(spark, "branches", [branch("B001", name="North ")])
    employees = table(spark, "employees", [{"employee_id": i, "first_name": f, "last_name": "Li", "job_title": "Teller", "branch_id": b}
                                           for i, f, b in ((3, "Bo", "b001"), (1, "Al", "B001"), (2, "Cy", "B002"), (4, None, "B001"))])
    found = [tuple(row) for row in reports.employee_directory(employees, branches).collect()]
    assert found == [(1, "Al Li", "Teller", "B001 - North ", "1 Test Street"), (3, "Bo Li", "Teller", "B001 - North ", "1 Test Street"),
                     (4, None, "Teller", "B001 - North ", "1 Test Street")]
    customers = table(spark, "customers", [person(1), person(2)])
    accounts = table(spark, "accounts", [acct(10, 1, "1.00", "Closed"), acct(11, 1, "1.00"), acct(12, 2, "1.00"), acct(13, 9, "1.00")])
    tickets = table(spark, "tickets", [{"ticket_id": i, "account_id": a, "status": s} for i, (a, s) in enumerate(
        [(10, "Open"), (10, "In Progress"), (11, "Open"), (11, "open"), (12, "Resolved"), (12, None), (13, "Open"), (99, "Open")])])
    assert rows(reports.open_tickets(customers, accounts, tickets)) == {(1, "Ann L1", 2, 3)}
    cards = table(spark, "credit_cards", [card(1, 1, "5000.01"), card(2, 1, "5000.00"), card(3, 2, "6000.00", status=None), card(4, 2, "7000.00"), card(5, 9, "9000.00"), card(6, 1, None)])
    found = [tuple(row) for row in reports.high_card_debt(cards, customers).collect()]
    assert found == [(2, "Ann", "L2", D("13000.00"), 2), (1, "Ann", "L1", D("5000.01"), 1)]


def test_deposit_pairs_and_deletion_blockers(spark):
    customers = table(spark, "customers", [person(1), person(2)])
    deposits = table(spark, "fixed_deposits", [{"deposit_id": i, "customer_id": c, "amount": D("9.00"), "status": s, "matures_on": date(2025, 4, d)}
                                               for i, c, s, d in ((1, 1, "Active", 15), (2, 1, "Active", 16), (3, 1, "Closed", 20), (4, 2, "Active", 20), (5, 9, "Active", 20))])
    accounts = table(spark, "accounts", [acct(1, 1, "1.00"), acct(2, 1, None, "Inactive"), {**acct(3, 1, "2.00"), "account_type": "Business"}, {**acct(4, 1, None), "account_type": "Savings"}, acct(5, 9, "1.00")])
    pairs = reports.deposit_account_pairs(customers, deposits, accounts).select("deposit_id", "account_id", "balance")
    assert rows(pairs) == {(d, a, b) for d in (1, 2, 3) for a, b in ((1, D("1.00")), (4, None))}
    loans = table(spark, "loan_applications", [{"application_id": i, "customer_id": c} for i, c in ((1, 1), (2, 1), (3, 9))])
    assert rows(reports.deletion_blockers(customers, loans, deposits)) == {(1, i, 2, "Active", date(2025, 4, 16)) for i in (1, 2)}


def test_audits_block_deletes_and_never_name_a_removed_card(spark):
    customers = table(spark, "customers", [person(i) for i in range(1, 6)])
    cards = table(spark, "credit_cards", [card(i, i, "1.00") for i in range(1, 6)] + [card(50, 5, "1.00")])
    none = {name: table(spark, name, []) for name in ("loan_applications", "fixed_deposits", "accounts", "logins")}
    audits = {"new_customer_audit": customers.where("customer_id = 1").select("customer_id"), "card_block_audit": cards.where("card_id = 2").select("card_id"),
              "payment_audit": table(spark, "payment_audit", [{"transaction_id": 1, "customer_id": 5, "card_id": 3}])}
    result = rules.delete_customers(customers, none["loan_applications"], none["fixed_deposits"], none["accounts"], none["logins"], cards, **audits)
    outcomes = {row.customer_id: (row.deleted, row.cards_removed) for row in result.outcomes.collect()}
    assert outcomes == {1: (False, 0), 2: (False, 0), 3: (False, 0), 4: (True, 1), 5: (True, 2)}
    assert len({row.reason for row in result.refused.collect()}) == 3
    assert {row.card_id for row in result.cards.collect()} == {1, 2, 3}


def test_card_without_a_limit_is_never_blocked(spark):
    # The first request runs short, so that the customer's payments are folded in order.
    payments = [pay(1, 1, 1, 1, "500.00", "2024-01-01T00:00"), pay(2, 1, 1, 1, "5.00", "2024-01-02T00:00"), pay(3, 1, 1, 2, "5.00", "2024-01-03T00:00")]
    tables = setup(spark, payments, [acct(1, 1, "100.00")], [{**card(1, 1, "900.00"), "credit_limit": None}, card(2, 1, "900.00", "10.00")])
    found = {row.payment_id: (row.outcome, row.card_blocked) for row in card_ledger.apply_card_payments(*tables).collect()}
    assert found == {1: ("insufficient_funds", False), 2: ("accepted", False), 3: ("accepted", True)}


def test_refreshed_totals_equal_fresh_ones(spark):
    draw = random.Random(6)
    branches = table(spark, "branches", [branch(b) for b in ("B001", "B002", "B003")])
    customers = table(spark, "customers", [person(i, draw.choice(["B001", "b002", "B099"])) for i in range(1, 25)])
    payees = table(spark, "beneficiaries", [{"beneficiary_id": i, "account_id": draw.randint(1, 60), "name": "x"} for i in range(70)])
    older, newer = (table(spark, "accounts", [acct(i, draw.randint(1, 27), draw.choice([None, "0.00", "5.25", "-3.00"])) for i in range(1, 61) if draw.random() < 0.6])
                    for _ in range(2))
    changes = snapshots.compare_snapshots(older, newer, "account_id")
    assert {row.change for row in changes.collect()} == {"insert", "delete", "update"}
    stored = totals.account_totals(older, branches, customers, payees)
    fresh = totals.refresh_totals(stored, totals.account_totals(totals.signed_changes(changes), branches, customers, payees))
    by_branch = views.branch_performance(branches, customers, newer).selectExpr("'branch'", "branch_id", "total_accounts", "total_balance")
    by_customer = views.account_overview(customers, newer, payees).selectExpr("'customer'", "string(customer_id)", "beneficiary_count", "total_balance")
    assert rows(totals.show_totals(fresh, branches)) == rows(by_branch) | rows(by_customer)


def test_atm_flows_and_payment_candidates(spark):
    branches = table(spark, "branches", [branch("B002", name="Alpha"), branch("B001", name="Beta"), branch("B003", name="None")])
    deposit = cash(1, "b001", "Deposit", "50.00", "2024-01-01T10:00")
    events = table(spark, "cash_events", [deposit, deposit, cash(2, "B001", "Deposit", "-1.50", None), cash(3, "B001", "Withdrawal", None, None),
                                          cash(4, "B002", "Withdrawal", "9.00", None), cash(5, "B002", "Transfer", "9.00", None),
                                          cash(6, "B001", "Deposit", "7.00", None, channel="In-Store"), cash(7, "B099", "Deposit", "7.00", None)])
    flows = [tuple(row) for row in reports.atm_flow_by_branch(branches, events).collect()]
    assert flows[0] == ("B002", "Alpha", "Withdrawal", D("9.00"))
    assert set(flows[1:]) == {("B001", "Beta", "Deposit", D("48.50")), ("B001", "Beta", "Withdrawal", None)} and len(flows) == 3
    customers = table(spark, "customers", [person(1), person(2)])
    cards = table(spark, "credit_cards", [card(1, 1, "30.00"), card(2, 1, None, status="Blocked"), card(3, 2, "5.00"), card(4, 9, "5.00")])
    accounts = table(spark, "accounts", [acct(1, 1, "10.00"), acct(2, 1, None, "Closed"), acct(3, 9, "1.00")])
    found = reports.payment_candidates(cards, customers, accounts)
    assert {(row.customer_id, row.card_id, row.account_id) for row in found.collect()} == {(1, c, a) for c in (1, 2) for a in (1, 2)}
    assert found.count() == 4
