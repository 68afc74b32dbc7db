"""Typed reads, the typed load's failures, and file-stream paths."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import AnalysisException

from vaultframe.sources.loading import load_bank_tables, type_table
from vaultframe.sources.schemas import BANK_TABLES, schema_of
from vaultframe.sources.tables import read_table, stream_table


def test_reads_use_the_declared_types(spark, small_dir):
    for name in BANK_TABLES:
        assert read_table(spark, small_dir, name).schema == schema_of(name)


def test_load_fails_when_a_table_is_missing(spark, small_dir, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    shutil.copy2(f"{small_dir}/branches.parquet", folder / "branches.parquet")
    with pytest.raises(AnalysisException):
        load_bank_tables(spark, str(folder), str(tmp_path / "run"), tables=("branches", "accounts"))


def test_typing_fails_when_a_column_is_absent(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/accounts.parquet").drop("status")
    with pytest.raises(ValueError, match="status"):
        type_table(raw, "accounts")


def test_values_that_a_cast_would_change_are_quarantined(spark, small_dir):
    accounts = spark.createDataFrame(
        [(1.0, 1, "Savings", "10.12", "Active"), (1.7, 1, "Savings", "10.12", "Active"),
         (2.0, 1, "Savings", "10.129", "Active"), (3.0, 1, "Savings", None, "Active")],
        "account_id double, customer_id int, account_type string, balance string, status string")
    typed = type_table(accounts, "accounts")
    assert typed.loaded.schema == schema_of("accounts")
    assert {r.account_id for r in typed.loaded.collect()} == {1, 3}
    assert sorted(r.reason for r in typed.quarantined.collect()) == ["cannot_type:account_id", "cannot_type:balance"]
    branches = spark.createDataFrame(
        [("B1", "a", "b", "c", [("7", 1.5)]), ("B2", "a", "b", "c", [("oops", 1.5)]), ("B3", "a", "b", "c", None)],
        "branch_id string, branch_name string, address string, phone string, "
        "vaults array<struct<vault_id: string, amount: double>>")
    typed = type_table(branches, "branches")
    assert {r.branch_id for r in typed.loaded.collect()} == {"B1", "B3"}
    assert [r.reason for r in typed.quarantined.collect()] == ["cannot_type:vaults"]


def test_load_counts_every_stored_row(spark, odd_dir, tmp_path):
    report = {r.table_name: r for r in load_bank_tables(spark, odd_dir, str(tmp_path / "run"),
                                                        tables=("logins", "branches")).collect()}
    assert report["logins"].rows_read == spark.read.parquet(f"{odd_dir}/logins.parquet").count()
    assert report["logins"].rows_read == report["logins"].rows_loaded + report["logins"].rows_quarantined
    assert spark.read.parquet(str(tmp_path / "run" / "tables" / "branches")).schema == schema_of("branches")


def test_streams_read_single_files_and_folders(spark, small_dir, tmp_path):
    single = stream_table(spark, small_dir, "logins")
    folder = tmp_path / "feed" / "logins.parquet"
    folder.mkdir(parents=True)
    shutil.copy2(f"{small_dir}/logins.parquet", folder / "part-0.parquet")
    many = stream_table(spark, str(tmp_path / "feed"), "logins", max_files_per_trigger=1)
    assert single.isStreaming and many.isStreaming
    assert single.schema == many.schema == schema_of("logins")
