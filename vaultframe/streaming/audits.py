"""Audit rules on streams: failed logins, new customers and account screening.
Each equals its batch twin on the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.operators.rules import failed_login_audit_rows, screen_new_accounts, screening_outcomes
from vaultframe.sources.tables import stream_table
from vaultframe.streaming.runner import read_output, run_until_caught_up, stream_run_dir


def _now_ntz() -> F.Column:
    return F.current_timestamp().cast("timestamp_ntz")


def stream_failed_logins(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                         out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append one audit row per distinct failed login as logins arrive.

    A login counts however late it arrives, so the state keeps the id of every
    failed login to recognise copies; use the RocksDB state store for long runs.
    ``logged_at`` is the processing time. Returns the audit folder as a table.
    """
    run = stream_run_dir(spark, "stream_failed_logins", run_dir, out_dir)
    failed = (stream_table(spark, source_dir, "logins", max_files_per_trigger)
              .filter(F.col("status") == "Failed")
              .dropDuplicates(["login_id"]))
    audit = failed_login_audit_rows(failed, _now_ntz())
    run_until_caught_up(audit.writeStream.format("parquet").outputMode("append"),
                        f"{run}/_checkpoint", f"{run}/audit")
    return read_output(spark, f"{run}/audit",
                       "login_id bigint, table_name string, action_type string, description string, "
                       "logged_at timestamp_ntz")


def stream_new_customers(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                         out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append a new-customer audit row for each customer row as it arrives."""
    run = stream_run_dir(spark, "stream_new_customers", run_dir, out_dir)
    audit = stream_table(spark, source_dir, "customers", max_files_per_trigger).select(
        "customer_id", "first_name", "last_name", "email", "phone", _now_ntz().alias("created_at"))
    run_until_caught_up(audit.writeStream.format("parquet").outputMode("append"),
                        f"{run}/_checkpoint", f"{run}/audit")
    return read_output(spark, f"{run}/audit",
                       "customer_id bigint, first_name string, last_name string, email string, "
                       "phone string, created_at timestamp_ntz")


def stream_account_screening(spark: SparkSession, source_dir: str, minimum: str = "5000.00",
                             run_dir: str | None = None, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Screen account openings as they arrive.

    Each micro-batch writes its screening outcomes, the accepted accounts and the
    refusal audit into folders named by the batch id, overwriting them when a
    batch is replayed after a failure, so every account lands exactly once.
    Returns the outcomes of all batches.
    """
    run = stream_run_dir(spark, "stream_account_screening", run_dir, out_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        outcomes = screening_outcomes(batch, minimum)
        outcomes.write.mode("overwrite").parquet(f"{run}/outcomes/batch={batch_id}")
        screen_new_accounts(batch, minimum).accepted.write.mode("overwrite").parquet(f"{run}/accounts/batch={batch_id}")
        (outcomes.filter(~F.col("accepted"))
         .select("customer_id", F.col("audit_amount").alias("amount"), "description", "account_id")
         .write.mode("overwrite").parquet(f"{run}/minimum_balance_audit/batch={batch_id}"))
        batch.unpersist()

    stream = stream_table(spark, source_dir, "accounts", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(write_batch), f"{run}/_checkpoint")
    return read_output(
        spark, f"{run}/outcomes",
        "account_id bigint, customer_id bigint, accepted boolean, audit_amount int, description string, "
        "batch bigint").drop("batch")
