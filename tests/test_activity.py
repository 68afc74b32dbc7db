"""Approximate analytics stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from vaultframe.operators import activity
from vaultframe.sources.tables import read_table


def test_distinct_address_estimate_within_five_percent(spark, medium_dir):
    logins = read_table(spark, medium_dir, "logins")
    exact = {r.customer_id: r.n for r in logins.groupBy("customer_id").agg(
        F.count_distinct("ip_address").alias("n")).collect()}
    approx = {r.customer_id: r.distinct_ips_estimate for r in activity.login_distinct_ips_approx(logins).collect()}
    assert set(exact) == set(approx)
    for cid, n in exact.items():
        assert abs(approx[cid] - n) <= 0.05 * n, (cid, n, approx[cid])


def test_quantiles_within_rank_error(spark, odd_dir):
    accounts = read_table(spark, odd_dir, "accounts")
    out = {r.account_type: r for r in activity.account_balance_quantiles_approx(accounts).collect()}
    for kind, row in out.items():
        values = sorted(r.balance for r in accounts.filter(
            (F.col("account_type") == kind) & F.col("balance").isNotNull()).collect())
        assert row.n == len(values)
        for q, v in ((0.5, row.p50), (0.99, row.p99)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * row.n and at_most >= (q - 0.01) * row.n


def test_types_with_only_null_balances_still_get_a_row(spark):
    from tests.rows import D, table
    accounts = table(spark, "accounts", [
        {"account_id": 1, "customer_id": 1, "account_type": "Business", "balance": None, "status": "Active"},
        {"account_id": 2, "customer_id": 1, "account_type": "Savings", "balance": D("5.00"), "status": "Active"}])
    got = {r.account_type: (r.n, r.p50, r.p99) for r in activity.account_balance_quantiles_approx(accounts).collect()}
    assert got == {"Business": (0, None, None), "Savings": (1, D("5.00"), D("5.00"))}
