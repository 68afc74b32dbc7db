"""Data-quality checks on small rows with planted breaches."""

from __future__ import annotations

from datetime import date

from tests.rows import branch, table
from vaultframe.operators import quality
from vaultframe.sources.loading import type_table
from vaultframe.sources.tables import read_tables


def test_unique_check_folds_case_and_accents_but_not_spaces(spark):
    # made-up customers whose emails collide only under case and accent folding
    rows = [{"customer_id": i, "first_name": "A", "last_name": "B", "email": e, "phone": f"p{i}",
             "address": "", "status": "Active", "branch_id": "B001"}
            for i, e in enumerate(["zoe@example.test", "ZOË@example.test", "zoe@example.test ",
                                   "øle@example.test", "ole@example.test", "x@example.test"])]
    rows.append(dict(rows[5], customer_id=5))  # the key 5 appears twice
    found = {(r.column_name, r.value): r.occurrences
             for r in quality.check_unique({"customers": table(spark, "customers", rows)}).collect()}
    assert found == {("email", "ZOË@example.test"): 2, ("email", "ole@example.test"): 2,
                     ("customer_id", "5"): 2, ("email", "x@example.test"): 2, ("phone", "p5"): 2}


def test_references_match_branch_ids_ignoring_case(spark):
    t = {"branches": table(spark, "branches", [branch("B007", "20000.00")]),
         "cash_events": table(spark, "cash_events", [
             {"event_id": 1, "channel": "ATM", "branch_id": "b007", "service_type": "Deposit"},
             {"event_id": 2, "channel": "ATM", "branch_id": "B099", "service_type": "Deposit"},
             {"event_id": 3, "channel": "ATM", "branch_id": "B099", "service_type": "Deposit"}])}
    found = [tuple(r) for r in quality.check_references(t).collect()]
    assert found == [("cash_events", "branch_id", "B099", 2)]


def test_row_rules_null_passes_except_not_null(spark):
    custs = table(spark, "customers", [
        {"customer_id": 1, "first_name": "x" * 101, "last_name": "B", "email": "e", "phone": "p", "address": "",
         "status": "Pending", "branch_id": "B001", "credit_score": 299, "birth_date": date(1990, 1, 1), "ssn": "s"},
        {"customer_id": 2, "first_name": "A", "last_name": "B", "email": "e2", "phone": "p2", "address": "",
         "status": "Active", "branch_id": "B001", "credit_score": None, "birth_date": None, "ssn": "s"}])
    got = {(r.row_key, r.column_name, r.rule) for r in quality.validate_rows("customers", custs).collect()}
    assert got == {("1", "first_name", "length"), ("1", "status", "enum"), ("1", "credit_score", "range"),
                   ("2", "credit_score", "not_null"), ("2", "birth_date", "not_null")}
    vaults = table(spark, "branches", [branch("B001", "9999.99", "10000.00"), branch("B002", "10000.00")])
    assert [tuple(r) for r in quality.validate_rows("branches", vaults).collect()] == [
        ("branches", "B001", "vaults.amount", "range")]


def test_summary_covers_every_table_and_kind(spark, odd_dir):
    tables = read_tables(spark, odd_dir, "accounts", "customers")
    rows = quality.validate_tables(tables)
    summary = quality.quality_summary(["accounts", "customers"], rows, quality.check_unique(tables),
                                      quality.check_references(tables))
    got = {(r.table_name, r.check_kind): r for r in summary.collect()}
    assert len(got) == 6
    assert got[("accounts", "row_rule")].findings == rows.filter("table_name = 'accounts'").count()


def test_typing_quarantines_untypeable_rows(spark):
    raw = spark.createDataFrame([("1", "2", "Savings", "10.50", "Active"), ("x", "2", "Savings", "1", "Active"),
                                 (None, "3", "Savings", "1", "Active"), ("4", "3", "Savings", "abc", "Active")],
                                "account_id string, customer_id string, account_type string, balance string, "
                                "status string")
    typed = type_table(raw, "accounts")
    assert [r.account_id for r in typed.loaded.collect()] == [1]
    assert typed.loaded.schema["balance"].dataType.simpleString() == "decimal(12,2)"
    reasons = sorted(r.reason for r in typed.quarantined.collect())
    assert reasons == ["cannot_type:account_id", "cannot_type:balance", "missing_key"]


def test_unique_keys_match_a_brute_force_count(spark, odd_dir):
    import pandas as pd

    from vaultframe.sources.schemas import BANK_TABLES, key_column

    tables = read_tables(spark, odd_dir, *BANK_TABLES)
    found = {(r.table_name, r.column_name, r.value): r.occurrences
             for r in quality.check_unique(tables).collect()}
    for name in BANK_TABLES:
        frame = pd.read_parquet(f"{odd_dir}/{name}.parquet")
        key = key_column(name)
        counts = frame[key].dropna().astype(str).value_counts()
        if frame[key].dtype.kind in "iu":
            want = {(name, key, v): n for v, n in counts.items() if n > 1}
            got = {k: n for k, n in found.items() if k[0] == name and k[1] == key}
            assert got == want, name
        for column in quality.UNIQUE_COLUMNS.get(name, ()):
            values = (frame[column] if "." not in column else
                      frame[column.split(".")[0]].map(lambda s: None if s is None else s.get("feedback_id")))
            repeated = values.dropna().astype(str).value_counts()
            groups = {k for k in found if k[0] == name and k[1] == column}
            assert sum(found[g] for g in groups) >= int(repeated[repeated > 1].sum()), (name, column)
