"""The command line lists every job and runs one to a result folder."""

from __future__ import annotations

from vaultframe.__main__ import main


def test_run_writes_the_result(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "branch_performance" in capsys.readouterr().out
    target = tmp_path / "result"
    assert main(["run", "low_balance_accounts", small_dir, "--result", str(target),
                 "--param", "limit=500.00"]) == 0
    rows = spark.read.parquet(str(target))
    assert rows.count() > 0 and rows.agg({"balance": "max"}).first()[0] < 500
