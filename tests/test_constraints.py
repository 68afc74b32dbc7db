"""Loading with constraints against a plain row-by-row load. All rows are made up."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

import pytest

from tests.rows import D, branch, date, table
from tests.test_plans import plan_text
from vaultframe.operators import constraints
from vaultframe.plans import quality


def folded(text: str) -> str:
    """Text without case and accents."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).casefold()


def customer(cid: int, email: str, phone: str, branch_id: str | None = "B001", score: int = 700) -> dict:
    return {"customer_id": cid, "first_name": "A", "last_name": "B", "email": email, "phone": phone, "address": "",
            "birth_date": date(1990, 1, 1), "ssn": "900-00-0000", "credit_score": score, "status": "Active", "branch_id": branch_id}


def row_by_row(customers: list[dict], branches: set[str]) -> dict[int, str]:
    """The reason for every refused customer, found by inserting one after the other."""
    emails, phones, reasons = set(), set(), {}
    for row in sorted(customers, key=lambda row: row["customer_id"]):
        email, phone = folded(row["email"]), folded(row["phone"])
        if not 300 <= row["credit_score"] <= 850:
            reasons[row["customer_id"]] = "row_rule"
        elif email in emails or phone in phones:
            reasons[row["customer_id"]] = "duplicate"
        elif row["branch_id"] and row["branch_id"].lower() not in branches:
            reasons[row["customer_id"]] = "no_parent"
        else:
            emails.add(email)
            phones.add(phone)
    return reasons


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_loading_row_by_row(spark, seed):
    draw = random.Random(seed)
    names = ["ana", "Ana", "ANÁ", *(f"p{i}" for i in range(40))]
    rows = [customer(i, draw.choice(names) + "@x.example", f"+{draw.randint(1, 45)}", draw.choice(["B001", "b001", "B099", None]),
                     draw.choice([700] * 6 + [0])) for i in range(120)]
    rows += [customer(200 + i, f"chain{(i + 1) // 2}", f"chain-{i // 2}") for i in range(9)]
    draw.shuffle(rows)
    load = constraints.insert_rows("customers", table(spark, "customers", rows), {"branches": table(spark, "branches", [branch("B001")])})
    expected = row_by_row(rows, {"b001"})
    assert {row.customer_id: row.reason for row in load.refused.collect()} == expected
    assert {"row_rule", "duplicate", "no_parent"} == set(expected.values())
    assert {row.customer_id for row in load.inserted.collect()} == {row["customer_id"] for row in rows} - set(expected)


def test_copies_of_a_row_are_inserted_once(spark):
    row = customer(1, "a", "b")
    load = constraints.insert_rows("customers", table(spark, "customers", [row, row, customer(2, "c", "d")]),
                                   {"branches": table(spark, "branches", [branch("B001")])})
    assert load.inserted.count() == 2 and [r.reason for r in load.refused.collect()] == ["duplicate"]


def test_broken_entries_leave_their_row_in_place(spark):
    rows = table(spark, "branches", [branch("B001", "9999.99", "10000.00"), branch("B002")])
    left, apart = constraints.set_entries_apart("branches", rows)
    assert {row.branch_id: [vault.amount for vault in row.vaults] for row in left.collect()} == {"B001": [D("10000.00")], "B002": []}
    assert [(row.row_key, row.column_name) for row in apart.collect()] == [("B001", "vaults")]
    feedback = [(1, 7, 5), (2, 7, 4), (3, 8, 9), (4, None, None)]
    tickets = table(spark, "tickets", [{"ticket_id": i, "account_id": 1, "category": "x", "feedback": (f, rating, None, None)}
                                       for i, f, rating in feedback] + [{"ticket_id": 5, "account_id": 1, "category": "x"}])
    left, apart = constraints.set_entries_apart("tickets", tickets)
    assert {row.ticket_id for row in left.collect() if row.feedback} == {1, 4} and left.count() == 5
    assert Counter(row.row_key for row in apart.collect()) == {"2": 1, "3": 1}


def test_loaded_tables_have_no_broken_reference_or_repeated_value(spark, small_dir, tmp_path):
    refused = quality.load_with_constraints(spark, small_dir, str(tmp_path))
    assert {row.reason for row in refused.select("reason").distinct().collect()} <= {"row_rule", "duplicate", "no_parent"}
    run = next((tmp_path / "load_with_constraints").iterdir())
    tables = {name: spark.read.parquet(f"{run}/tables/{name}") for name in quality.BANK_TABLES}
    assert quality.quality.check_unique(tables).count() == 0
    assert quality.quality.check_references(tables).count() == 0
    assert quality.quality.validate_tables(tables).count() == 0
    rows = spark.read.parquet(f"{small_dir}/customers.parquet").count()
    assert tables["customers"].count() + refused.where("table_name = 'customers'").count() == rows


def test_tables_that_grow_are_merged_not_broadcast(spark):
    customers = table(spark, "customers", [customer(i, f"{i}@x", f"{i}") for i in range(5)])
    cards = table(spark, "credit_cards", [{"card_id": i // 2, "customer_id": i} for i in range(8)])
    load = constraints.insert_rows("credit_cards", cards, {"customers": customers})
    load.refused.collect()
    plan = plan_text(load.refused, "simple")
    assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
