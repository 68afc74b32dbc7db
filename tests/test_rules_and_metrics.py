"""Boundaries of the metrics, the loan score and the change rules."""

from __future__ import annotations

from datetime import date

from tests.rows import D, table
from vaultframe.operators import metrics, reports, rules, views


def customer(cid, birth=None, score=700, branch="B001", first="Ann", last="Lee"):
    return {"customer_id": cid, "first_name": first, "last_name": last, "email": f"c{cid}@example.test",
            "phone": f"555-{cid:04d}", "birth_date": birth, "ssn": None, "credit_score": score,
            "address": "", "status": "Active", "branch_id": branch}


def account(aid, cid, balance, kind="Checking", status="Active"):
    return {"account_id": aid, "customer_id": cid, "account_type": kind,
            "balance": D(balance) if balance is not None else None, "status": status}


def test_age_bands_and_leap_day(spark):
    births = {1: date(2007, 4, 16), 2: date(2007, 4, 15), 3: date(1999, 4, 16), 4: date(1999, 4, 15),
              5: date(1965, 4, 16), 6: date(1965, 4, 15), 7: date(2008, 2, 29), 8: None}
    got = {r.customer_id: (r.age, r.suggested_account) for r in metrics.product_suggestion(
        table(spark, "customers", [customer(k, v) for k, v in births.items()]), "2025-04-15").collect()}
    assert got[1][0] == 17 and got[1][1].startswith("Youth")
    assert got[2][0] == 18 and got[2][1].startswith("Student")
    assert got[3][0] == 25 and got[4][0] == 26 and got[4][1].startswith("Standard")
    assert got[5][0] == 59 and got[6][0] == 60 and got[6][1] == "Senior Benefits Account"
    assert got[8] == (None, "Senior Benefits Account")
    leap = metrics.product_suggestion(table(spark, "customers", [customer(7, date(2008, 2, 29))]), "2026-02-28")
    assert leap.first().age == 17
    leap = metrics.product_suggestion(table(spark, "customers", [customer(7, date(2008, 2, 29))]), "2026-03-01")
    assert leap.first().age == 18


def test_deposit_return_rounds_rate_to_whole_percent(spark):
    deps = table(spark, "fixed_deposits", [
        {"deposit_id": i, "customer_id": 1, "amount": D("9687.91"), "rate": D(r), "matures_on": date(2026, 1, 1),
         "status": s, "schedule": []}
        for i, (r, s) in enumerate([("5.99", "Active"), ("5.50", "Active"), ("5.49", "Active"), ("5.99", "Closed")])])
    got = {r.deposit_id: r.annual_return for r in metrics.deposit_annual_return(deps).collect()}
    assert got[0] == 581.2746 and got[1] == 581.2746 and abs(got[2] - 484.3955) < 1e-9 and got[3] is None
    exact = {r.deposit_id: r.annual_return for r in metrics.deposit_annual_return(deps, corrected=True).collect()}
    assert abs(exact[0] - 580.305809) < 1e-9


def test_card_utilization_zero_limit_and_label(spark):
    cards = table(spark, "credit_cards", [
        {"card_id": 1, "customer_id": 1, "card_type": "Visa", "card_number": "1", "credit_limit": D("10000.00"),
         "outstanding": D("6000.00"), "cvv": 1},
        {"card_id": 2, "customer_id": 1, "card_type": "Visa", "card_number": "2", "credit_limit": D("0.00"),
         "outstanding": None, "cvv": 1},
        {"card_id": 3, "customer_id": 1, "card_type": "Visa", "card_number": "3", "credit_limit": D("3000.00"),
         "outstanding": D("35000.00"), "cvv": 1},
        {"card_id": 4, "customer_id": 1, "card_type": "Visa", "card_number": "4", "credit_limit": D("3.00"),
         "outstanding": D("0.02"), "cvv": 1}])
    got = {r.card_id: (r.utilization, r.utilization_label) for r in metrics.card_utilization(cards).collect()}
    assert got[1] == (D("60.00"), "60.00%")
    assert got[2] == (D("0.00"), "0.00%")
    assert got[3] == (D("1166.67"), "1166.67%")
    assert got[4] == (D("0.67"), "0.67%")


def test_fan_out_closed_forms(spark):
    custs = table(spark, "customers", [customer(4), customer(5)])
    accts = table(spark, "accounts", [account(1, 4, "450.75"), account(2, 4, "14185.50"),
                                      account(3, 4, "12378.05"), account(4, 4, "14717.97")])
    bens = table(spark, "beneficiaries", [
        {"beneficiary_id": i, "account_id": a, "name": n, "account_number": "0001"}
        for i, (a, n) in enumerate([(2, "Jo"), (2, "Max"), (3, "Jo"), (3, "Kim"), (4, "JO"), (4, "Kim")])])
    deps = table(spark, "fixed_deposits", [
        {"deposit_id": i, "customer_id": 4, "amount": D(a), "rate": D("5.00"), "matures_on": date(2026, 1, 1),
         "status": "Active", "schedule": []} for i, a in enumerate(["9687.91", "13228.63", "21666.47"])])
    overview = {r.customer_id: r for r in views.account_overview(custs, accts, bens).collect()}
    assert overview[4].total_balance == D("83013.79") and overview[4].beneficiary_count == 6
    assert 5 not in overview
    holdings = {r.customer_id: r.total_balance for r in reports.customer_total_holdings(custs, accts, deps).collect()}
    assert holdings[4] == D("303528.85") and holdings[5] == D("0.00")
    corrected = {r.customer_id: r.total_balance
                 for r in reports.customer_total_holdings(custs, accts, deps, corrected=True).collect()}
    assert corrected[4] == D("86315.28")
    by_name = {r.beneficiary_name: r.total_deposits
               for r in reports.deposits_by_beneficiary(accts, bens, custs, deps).collect()}
    assert by_name == {"JO": D("44583.01") * 3, "Kim": D("44583.01") * 2, "Max": D("44583.01")}


def test_customer_balances_orders_by_label_text(spark):
    custs = table(spark, "customers", [customer(1), customer(2), customer(3)])
    accts = table(spark, "accounts", [account(1, 1, "9.00"), account(2, 2, "41732.27")])
    labels = [r.balance_label for r in reports.customer_balances(custs, accts).collect()]
    assert labels == ["$ 9.00", "$ 41732.27", None]
    numeric = [r.customer_id for r in reports.customer_balances(custs, accts, corrected=True).collect()]
    assert numeric == [2, 1, 3]


def test_screening_boundaries_and_message(spark):
    accts = table(spark, "accounts", [account(1, 1, "5000.00"), account(2, 1, "4999.50"), account(3, 1, None),
                                      account(4, 1, "1.00", "Business"), account(5, 1, "1.00", "Savings")])
    got = {r.account_id: r for r in rules.screen_new_accounts(accts).outcomes.collect()}
    assert got[1].accepted and got[3].accepted and got[4].accepted
    assert not got[2].accepted and got[2].audit_amount == 5000
    assert got[5].description == "Initial deposit must be at least $5000 per account."


def test_block_rule_skips_blocked_null_and_at_limit(spark):
    cards = table(spark, "credit_cards", [
        {"card_id": i, "customer_id": 1, "card_type": "Visa", "card_number": str(i), "credit_limit": D("10000.00"),
         "outstanding": D(o), "status": s, "cvv": 1}
        for i, (o, s) in enumerate([("20000.00", "Active"), ("20000.00", "Expired"), ("20000.00", "Blocked"),
                                    ("20000.00", None), ("10000.00", "Active")])])
    blocks = rules.block_over_limit_cards(cards)
    audit = {r.card_id: r for r in blocks.audit.collect()}
    assert set(audit) == {0, 1}
    assert audit[0].reason == "Outstanding Balance (20000.00) exceeded Credit Limit (10000.00)"
    assert audit[1].old_status == "Expired"
    statuses = {r.card_id: r.status for r in blocks.cards.collect()}
    assert statuses == {0: "Blocked", 1: "Blocked", 2: "Blocked", 3: None, 4: "Active"}


def test_freeze_is_idempotent_and_unfreeze_ignores_balance(spark):
    accts = table(spark, "accounts", [account(1, 1, "999.99", "Business"), account(2, 1, "1000.00", "Investment"),
                                      account(3, 1, None, "Business"), account(4, 1, "5.00", "Savings")])
    first = rules.freeze_accounts(accts).accounts
    assert {r.account_id for r in first.filter("frozen").collect()} == {1}
    again = rules.freeze_accounts(first.drop("frozen")).accounts
    assert again.filter("frozen").count() == 0
    thawed = rules.unfreeze_accounts(first.drop("frozen")).accounts
    assert {r.account_id: r.status for r in thawed.collect()}[1] == "Active"


def test_delete_guard_and_cascade(spark):
    custs = table(spark, "customers", [customer(i) for i in range(1, 7)])
    apps = table(spark, "loan_applications", [{"application_id": 1, "customer_id": 1, "applied_on": date(2024, 1, 1),
                                               "loan_type": "Home", "amount": D("1.00")}])
    deps = table(spark, "fixed_deposits", [
        {"deposit_id": 1, "customer_id": 2, "amount": D("1.00"), "rate": D("5.00"), "matures_on": date(2025, 4, 16),
         "status": "Active", "schedule": []},
        {"deposit_id": 2, "customer_id": 5, "amount": D("1.00"), "rate": D("5.00"), "matures_on": date(2025, 4, 15),
         "status": "Active", "schedule": []}])
    accts = table(spark, "accounts", [account(1, 3, "1.00")])
    logins = table(spark, "logins", [{"login_id": 1, "customer_id": 4, "status": "Success", "ip_address": "192.0.2.1"}])
    cards = table(spark, "credit_cards", [
        {"card_id": i, "customer_id": c, "card_type": "Visa", "card_number": str(i), "credit_limit": D("1.00"), "cvv": 1}
        for i, c in [(1, 6), (2, 6), (3, 1), (4, 77)]])
    guard = {r.customer_id: r.reason for r in rules.guard_customer_deletes(custs, apps, deps).collect()}
    assert guard == {1: "has_loan_application", 2: "has_live_deposit", 3: None, 4: None, 5: None, 6: None}
    result = rules.delete_customers(custs, apps, deps, accts, logins, cards)
    got = {r.customer_id: (r.reason, r.cards_removed) for r in result.outcomes.collect()}
    assert got == {1: ("has_loan_application", 0), 2: ("has_live_deposit", 0), 3: ("has_account", 0),
                   4: ("has_login", 0), 5: ("has_deposit", 0), 6: (None, 2)}
    assert {r.card_id for r in result.cards.collect()} == {3, 4}


def test_card_updates_block_at_the_first_breach(spark):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    def at(hour):
        return datetime(2024, 5, 1, hour, tzinfo=timezone.utc)

    cards = table(spark, "credit_cards", [
        {"card_id": i, "customer_id": 1, "card_type": "Visa", "card_number": str(i), "cvv": 1,
         "credit_limit": D("1000.00"), "outstanding": D("100.00"), "status": s}
        for i, s in [(1, "Active"), (2, None), (3, "Active"), (4, "Expired"), (5, "Active")]])
    # balance-only updates, a limit cut, a status change to Blocked before a breach, and a
    # card set to Active again after its block, which a further breach leaves alone
    updates = spark.createDataFrame([
        (1, at(1), D("900.00"), None, None), (1, at(2), D("1500.00"), None, None), (1, at(3), D("1600.00"), None, None),
        (2, at(1), D("2000.00"), None, None),
        (3, at(1), None, None, "Blocked"), (3, at(2), D("5000.00"), None, None),
        (4, at(1), None, D("50.00"), None),
        (5, at(1), D("1500.00"), None, "Active"), (5, at(2), None, None, "Active"), (5, at(3), D("1700.00"), None, None),
        (9, at(1), D("1.00"), None, None)],
        "card_id bigint, changed_at timestamp, outstanding decimal(10,2), credit_limit decimal(10,2), status string")
    updates = updates.withColumn("update_id", F.hour("changed_at") + F.col("card_id") * 100)
    updates = updates.unionByName(updates)  # replayed copies
    result = rules.apply_card_updates(cards, updates)
    audit = {r.card_id: r for r in result.audit.collect()}
    assert set(audit) == {1, 4, 5} and result.audit.count() == 3
    assert audit[1].blocked_at == datetime.fromtimestamp(at(2).timestamp())
    assert audit[1].reason == "Outstanding Balance (1500.00) exceeded Credit Limit (1000.00)"
    assert audit[4].old_status == "Expired" and audit[4].reason.endswith("(50.00)")
    snap = {r.card_id: (r.outstanding, r.credit_limit, r.status) for r in result.cards.collect()}
    assert snap == {1: (D("1600.00"), D("1000.00"), "Blocked"), 2: (D("2000.00"), D("1000.00"), None),
                    3: (D("5000.00"), D("1000.00"), "Blocked"), 4: (D("100.00"), D("50.00"), "Blocked"),
                    5: (D("1700.00"), D("1000.00"), "Active")}
    assert result.cards.filter(F.col("card_id") == 2).count() == 1
