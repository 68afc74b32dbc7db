"""Merged customers, monthly statements and guessed passwords, against plain loops over small tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.rows import D, date, table, ts
from vaultframe.operators.activity import login_break_ins
from vaultframe.operators.people import duplicate_customers, under_kept_ids
from vaultframe.operators.statements import account_statements
from vaultframe.sources.tables import read_table


def test_chains_of_shared_contacts_are_one_person(spark):
    draw = random.Random(5)
    # e-mails and phones are made up; a chain of 40 customers alternates between the two
    people = [{"customer_id": 1000 + i, "email": f"chain{(i + 1) // 2}@test", "phone": f"9-{i // 2}"} for i in range(40)]
    people += [{"customer_id": i, "email": draw.choice(["", " ", "É@test", "e@TEST", f"m{draw.randrange(60)}@test"]),
                "phone": draw.choice(["\t", f"5-{draw.randrange(90)}"])} for i in range(1, 60)]
    draw.shuffle(people)
    group = {p["customer_id"]: p["customer_id"] for p in people}
    for _ in people:
        for column in ("email", "phone"):
            smallest = {}
            for p in people:
                value = p[column].lower().replace("é", "e")
                if value.strip():
                    smallest[value] = min(smallest.get(value, 10**9), group[p["customer_id"]])
            for p in people:
                value = p[column].lower().replace("é", "e")
                group[p["customer_id"]] = min(group[p["customer_id"]], smallest.get(value, 10**9))
    size = {kept: list(group.values()).count(kept) for kept in group.values()}
    customers = table(spark, "customers", people)
    found = duplicate_customers(customers).cache()
    assert sorted(map(tuple, found.collect())) == sorted(
        (i, kept, size[kept]) for i, kept in group.items() if size[kept] > 1)
    assert size[1000] == 40

    merged = customers.join(found.where("customer_id <> kept_customer_id"), "customer_id", "left_anti")
    assert duplicate_customers(merged).isEmpty()
    accounts = table(spark, "accounts", [{"account_id": 1, "customer_id": 1039}, {"account_id": 2, "customer_id": 7777}])
    assert {r.account_id: r.customer_id for r in under_kept_ids(accounts, found).collect()} == {1: 1000, 2: 7777}


def test_break_ins_equal_a_loop_over_each_customers_logins(spark, small_dir):
    draw, start = random.Random(7), datetime(2024, 1, 1)
    # made-up logins: two customers, many equal times, runs across hours, and copies
    rows = [{"login_id": i, "customer_id": draw.randrange(2), "ip_address": f"192.0.2.{draw.randrange(4)}",
             "login_at": None if draw.random() < .05 else start + timedelta(minutes=20 * draw.randrange(200)),
             "status": draw.choices(["Failed", "Success", "Locked"], [6, 2, 1])[0]} for i in range(400)]
    for logins in (table(spark, "logins", rows + rows[:50]), read_table(spark, small_dir, "logins")):
        want, failed = [], {}
        known = {r.login_id: r for r in logins.collect() if r.login_at}
        for r in sorted(known.values(), key=lambda r: (r.login_at, r.login_id)):
            run = failed.setdefault(r.customer_id, [])
            if r.status == "Failed":
                run.append(r)
                continue
            if r.status == "Success" and len(run) >= 3:
                want.append((r.login_id, r.customer_id, r.login_at, r.ip_address, len(run),
                             len({f.ip_address for f in run}), run[0].login_at))
            failed[r.customer_id] = []
        assert want and sorted(map(tuple, login_break_ins(logins).collect())) == sorted(want)


def test_each_month_opens_with_the_last_known_balance(spark):
    def seen(i, account, day, balance):
        return {"snapshot_id": i, "account_id": account, "snapshot_on": day, "balance": balance and D(balance)}

    def paid(i, account, amount, at):
        return {"transaction_id": i, "account_id": account, "amount": D(amount), "paid_at": ts(at)}

    snapshots = table(spark, "account_snapshots", [
        seen(1, 1, date(2021, 5, 1), "100.00"), seen(3, 1, date(2023, 2, 3), "80.00"), seen(2, 1, date(2023, 2, 3), "1.00"),
        seen(4, 1, date(2023, 2, 9), None), seen(5, 1, date(2024, 1, 1), "7.00"), seen(6, 2, date(2023, 4, 1), None)])
    payments = table(spark, "payment_audit", [
        paid(1, 1, "15.00", "2023-02-28 23:59:59"), paid(2, 1, "1.00", "2023-03-01 00:00:00"), paid(3, 3, "2.00", "2024-01-01 00:00:00")])
    got = {(r.account_id, r.month.month): tuple(r)[2:] for r in account_statements(snapshots, payments).collect()}
    assert len(got) == 36
    assert got[1, 1] == (D("100.00"), D("100.00"), 0, D("0.00"), D("0.00"))
    assert got[1, 2] == (D("100.00"), D("80.00"), 1, D("15.00"), D("-5.00"))
    assert got[1, 3] == (D("80.00"), D("80.00"), 1, D("1.00"), D("1.00"))
    assert got[2, 12] == got[3, 1] == (None, None, 0, D("0.00"), None)
