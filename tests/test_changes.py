"""Write-path operators: defaults, keyed appends, keyed updates, identifier protection."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.rows import D, table
from vaultframe.operators import changes


def test_defaults_fill_only_omitted_columns(spark):
    batch = spark.createDataFrame([(1, 7, "Savings", None)], "account_id bigint, customer_id bigint, "
                                                              "account_type string, status string")
    row = changes.apply_defaults(batch, "accounts", "2025-04-15 00:00:00").first()
    assert row.balance == D("0.00") and row.status is None
    events = spark.createDataFrame([(1, "ATM", "B001", "Deposit")], "event_id bigint, channel string, "
                                                                     "branch_id string, service_type string")
    ev = changes.apply_defaults(events, "cash_events", "2025-04-15 00:00:00").first()
    assert ev.amount == D("0.00") and ev.service_at is not None


def test_append_numbers_keyless_rows_above_the_maximum(spark):
    base = table(spark, "accounts", [{"account_id": k, "customer_id": 1, "account_type": "Savings",
                                      "status": "Active"} for k in (3, 9)])
    batch = table(spark, "accounts", [{"account_id": k, "customer_id": c, "account_type": "Savings",
                                       "status": "Active"}
                                      for k, c in [(None, 5), (20, 1), (None, 2), (None, 8), (None, 2)]])
    batch = batch.repartition(3)
    out = changes.append_with_keys(base, batch, "account_id", ["customer_id"]).collect()
    keys = sorted(r.account_id for r in out)
    assert keys == [3, 9, 20, 21, 22, 23, 24]
    new = sorted((r.account_id, r.customer_id) for r in out if r.account_id > 20)
    assert [c for _, c in new] == [2, 2, 5, 8]


def test_append_keeps_large_nullable_ids(spark):
    big = 2 ** 53 + 1
    batch = table(spark, "accounts", [{"customer_id": c, "account_type": "Savings"} for c in (None, big)])
    out = changes.append_with_keys(batch.limit(0), batch, "account_id", ["customer_id"])
    assert sorted((r.account_id, r.customer_id) for r in out.collect()) == [(1, None), (2, big)]


def test_updates_set_columns_by_key_and_last_change_wins(spark):
    accts = table(spark, "accounts", [{"account_id": k, "customer_id": 1, "account_type": "Savings",
                                       "balance": D("1.00"), "status": "Active"} for k in (1, 2)])
    chg = spark.createDataFrame([(1, D("5.00"), 1), (1, D("7.00"), 2), (3, D("9.00"), 1)],
                                "account_id bigint, balance decimal(12,2), seq int")
    got = {r.account_id: (r.balance, r.status) for r in changes.apply_updates(accts, chg, "account_id", "seq").collect()}
    assert got == {1: (D("7.00"), "Active"), 2: (D("1.00"), "Active")}


def test_protected_identifiers_round_trip_and_wrong_key_fails(spark):
    # made-up identifiers in an invented range
    custs = table(spark, "customers", [{"customer_id": 1, "ssn": "900-12-3456", "first_name": "A", "last_name": "B",
                                        "email": "e", "phone": "p", "address": "", "status": "Active",
                                        "branch_id": "B001"},
                                       {"customer_id": 2, "ssn": None, "first_name": "A", "last_name": "B",
                                        "email": "f", "phone": "q", "address": "", "status": "Active",
                                        "branch_id": "B001"}])
    key = os.urandom(32)
    out = changes.protect_identifiers(custs, key)
    plan = out._jdf.queryExecution().toString().lower()
    assert key.hex() not in plan and str(list(key))[1:-1] not in plan
    assert out.schema["ssn"].dataType.simpleString() == "binary"
    back = {r.customer_id: r.plain for r in out.select(
        "customer_id", F.aes_decrypt("ssn", F.lit(key), F.lit("GCM")).cast("string").alias("plain")).collect()}
    assert back == {1: "900-12-3456", 2: None}
    wrong = out.select(F.try_aes_decrypt("ssn", F.lit(os.urandom(32)), F.lit("GCM")).alias("p")).collect()
    assert all(r.p is None for r in wrong)
    with pytest.raises(ValueError):
        changes.protect_identifiers(custs, b"short")
