"""What the write jobs leave on disk."""

from __future__ import annotations

import glob

from vaultframe.plans import quality


def test_deduplicated_tables_hold_one_stored_row_per_id(spark, odd_dir, tmp_path):
    report = {r.table_name: r for r in quality.deduplicate_events(spark, odd_dir, out_dir=str(tmp_path)).collect()}
    run = glob.glob(str(tmp_path / "deduplicate_events" / "*"))[0]
    for name, key in (("logins", "login_id"), ("cash_events", "event_id"), ("card_payments", "payment_id")):
        written = spark.read.parquet(f"{run}/{name}")
        stored = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        assert written.count() == written.select(key).distinct().count() == report[name].rows_out
        assert written.subtract(stored.select(*written.columns)).count() == 0
        assert report[name].rows_in == stored.count()
