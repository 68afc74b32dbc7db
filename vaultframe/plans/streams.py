"""Stream jobs over a table folder, run until the available input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultframe.streaming import audits, card_blocks, counter_totals, ledgers, payment_matching


def stream_failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-login audit rows appended as logins arrive on a stream."""
    return audits.stream_failed_logins(spark, data_dir)


def stream_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-customer audit rows appended as customer rows arrive on a stream."""
    return audits.stream_new_customers(spark, data_dir)


def stream_account_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account openings screened as they arrive on a stream."""
    return audits.stream_account_screening(spark, data_dir)


def stream_card_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards blocked the first time a streamed update takes them over their limit."""
    return card_blocks.stream_card_blocks(spark, data_dir)


def stream_cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash events posted in time order as they arrive on a stream."""
    return ledgers.stream_cash_ledger(spark, data_dir)


def stream_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card payments applied in time order as they arrive on a stream."""
    return ledgers.stream_card_payments(spark, data_dir)


def stream_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of counter transactions, kept current as cash events arrive on a stream."""
    return counter_totals.stream_counter_totals(spark, data_dir)


def stream_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited payments matched with falls of account balances while both arrive as streams."""
    return payment_matching.stream_payment_matching(spark, data_dir)
