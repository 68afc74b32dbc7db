"""Plan shape: no row-at-a-time Python, no cartesian products, pushed-down scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from vaultframe.plans import insights, reporting


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


REPORTS = ["branch_performance", "customer_balances", "atm_flow_by_branch", "open_tickets", "high_card_debt",
           "deposits_by_beneficiary", "customer_total_holdings", "account_overview", "debt_to_liquidity",
           "transaction_summary_by_day", "card_utilization", "loan_status"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, small_dir, name):
    text = plan_text(getattr(reporting, name)(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = reporting.high_card_debt(spark, small_dir)
    explained = plan_text(df)
    assert "PushedFilters: [IsNotNull(outstanding), GreaterThan(outstanding,5000.00)" in explained
    assert "ReadSchema: struct<card_id" not in explained
    assert "ReadSchema: struct<customer_id:bigint,outstanding:decimal(10,2)>" in explained


def test_profiles_have_no_cartesian_products(spark, small_dir):
    text = plan_text(insights.customer_risk_profile(spark, small_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


READ_ONLY_JOBS = [(reporting, name) for name in (
    "employee_directory", "customer_balances", "customer_balances_corrected", "atm_flow_by_branch",
    "open_tickets", "high_card_debt", "deposit_account_pairs", "deposits_by_beneficiary",
    "deposits_by_beneficiary_corrected", "customer_total_holdings", "customer_total_holdings_corrected",
    "loan_review_inputs", "payment_candidates", "cash_events_with_holdings", "deletion_blockers",
    "low_balance_accounts", "account_overview", "account_overview_corrected", "loan_status",
    "branch_performance", "transaction_summary", "transaction_summary_by_day", "debt_to_liquidity",
    "debt_to_liquidity_corrected", "deposit_annual_return", "deposit_annual_return_corrected",
    "product_suggestion", "card_utilization", "active_deposit_total", "interest_schedule_summary",
    "ticket_feedback_summary")] + [(insights, name) for name in (
    "failed_logins_by_customer_day", "login_distinct_ips_approx", "account_balance_quantiles_approx",
    "customer_risk_profile")]


def assert_distributed(text: str, python_allowed: bool = False) -> None:
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "SinglePartition" not in text, "a step runs in one task"
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    if not python_allowed:
        assert "MapInPandas" not in text and "FlatMapGroupsInPandas" not in text


@pytest.mark.parametrize("module,name", READ_ONLY_JOBS, ids=[n for _, n in READ_ONLY_JOBS])
def test_read_only_jobs_are_distributed_and_stay_in_the_jvm(spark, small_dir, module, name):
    assert_distributed(plan_text(getattr(module, name)(spark, small_dir), "simple"))


def test_ledgers_use_python_only_for_the_ordered_fold(spark, small_dir):
    from vaultframe.operators import card_ledger, cash_ledger
    from vaultframe.sources.tables import read_tables
    t = read_tables(spark, small_dir, "cash_events", "branches", "card_payments", "accounts", "credit_cards")
    cash = plan_text(cash_ledger.post_cash(t["cash_events"], t["branches"]), "simple")
    cards = plan_text(card_ledger.apply_card_payments(t["card_payments"], t["accounts"], t["credit_cards"]),
                      "simple")
    for text in (cash, cards):
        assert_distributed(text, python_allowed=True)
        assert text.count("MapInPandas") == 1
