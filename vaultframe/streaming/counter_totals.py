"""Daily totals of counter transactions, kept current as cash events arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from vaultframe.functions.columns import cents, from_cents, utc_date
from vaultframe.session import ship_package
from vaultframe.sources.tables import stream_table
from vaultframe.streaming.ordered import LATENESS
from vaultframe.streaming.runner import keyed_state, run_until_caught_up, stream_run_dir

#: Parts that the events of a day and service type are counted in, so that a busy day spreads over tasks.
PARTS = 16

_KEYS = ["service_date", "transaction_type", "part"]
_ROWS = ("service_date date, transaction_type string, part int, events bigint, amounts bigint, total_cents bigint, "
         "late_event_id bigint")


class RunningTotal(StatefulProcessor):
    """The events of one part of a day: how many, their total, and their ids while copies of them still count."""

    def __init__(self) -> None:
        # types are parsed here because Python workers have no session to do it
        self.id_type = StructType.fromDDL("event_id bigint")
        self.total_type = StructType.fromDDL("events bigint, amounts bigint, total_cents bigint")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.ids = handle.getListState("ids", self.id_type)
        self.total = handle.getValueState("total", self.total_type)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        known = {row[0] for row in self.ids.get()}
        events, amounts, total = self.total.get() if self.total.exists() else (0, 0, 0)
        new = []
        for batch in rows:
            late = (batch["micros"] < watermark).fillna(False).astype(bool) & (watermark > 0)
            if late.any():
                yield self._rows(key, late_event_id=batch.loc[late, "event_id"].tolist())
            batch = batch[~late & ~batch["event_id"].isin(known)].drop_duplicates("event_id")
            known.update(batch["event_id"].tolist())
            new += [(int(i),) for i in batch["event_id"]]
            paid = batch["amount_cents"].dropna()
            events, amounts, total = events + len(batch), amounts + len(paid), total + int(paid.sum())
        if new:
            self.ids.appendList(new)
            self.total.update((events, amounts, total))
            if key[0] is not None and not list(self.handle.listTimers()):
                next_day = pd.Timestamp(key[0]) + pd.Timedelta(days=1)
                self.handle.registerTimer(int(next_day.timestamp() * 1000))
            yield self._rows(key, events=[events], amounts=[amounts], total_cents=[total])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.ids.clear()  # the day is over: every further copy is late
        return iter([])

    def close(self) -> None:
        pass

    @staticmethod
    def _rows(key: tuple, **values: list) -> pd.DataFrame:
        n = len(next(iter(values.values())))
        rows = {name: [part] * n for name, part in zip(_KEYS, key)}
        for name in ("events", "amounts", "total_cents", "late_event_id"):
            rows[name] = pd.array(values.get(name, [None] * n), dtype="Int64")
        return pd.DataFrame(rows)


def stream_counter_totals(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                          out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count and total the counter (``In-Store``) cash events per UTC day and service type.

    Equals ``transaction_summary`` by day whenever no event is late. The ids of events more than 72
    hours older than the latest one of earlier micro-batches, on any channel, go to the ``late`` folder.
    """
    ship_package(spark)
    run = stream_run_dir(spark, "stream_counter_totals", run_dir, out_dir)
    # The condition names the event time, or Spark would filter before it takes the watermark of all channels.
    at_counter = F.when(F.col("service_at") < F.lit("0001-01-02").cast("timestamp"), F.lit(False)).otherwise(
        F.col("channel") == "In-Store")
    counted = (stream_table(spark, source_dir, "cash_events", max_files_per_trigger)
               .withWatermark("service_at", LATENESS).where(at_counter)
               .select(utc_date("service_at").alias("service_date"), F.col("service_type").alias("transaction_type"),
                       F.pmod(F.hash("event_id"), F.lit(PARTS)).alias("part"), "event_id",
                       F.unix_micros("service_at").alias("micros"), cents("amount").alias("amount_cents"))
               .groupBy(*_KEYS).transformWithStateInPandas(RunningTotal(), _ROWS, "append", "EventTime"))

    def write(batch: DataFrame, epoch: int) -> None:
        """Write the totals that changed; a repeated batch overwrites its own."""
        batch.write.mode("overwrite").parquet(f"{run}/changes/batch={epoch:012d}")
        changes = spark.read.schema(_ROWS).parquet(f"{run}/changes/batch={epoch:012d}")
        changes.where("late_event_id is not null").select("late_event_id").write.mode("overwrite").parquet(
            f"{run}/late/batch={epoch:012d}")

    with keyed_state(spark):
        run_until_caught_up(counted.writeStream.outputMode("append").foreachBatch(write), f"{run}/_checkpoint")
    latest = F.max_by(F.struct("events", "amounts", "total_cents"), "batch").alias("now")
    return (spark.read.schema(_ROWS + ", batch string").parquet(f"{run}/changes").where("events is not null")
            .groupBy(*_KEYS).agg(latest).groupBy("service_date", "transaction_type")
            .agg(F.sum("now.events").alias("transaction_count"),
                 F.when(F.sum("now.amounts") > 0, from_cents(F.sum("now.total_cents"), 22)).alias("total_amount")))
