"""Events in event-time order, from streams that bring them up to 72 hours out of order.

Keys (customers, accounts, events) are dealt to a fixed number of parts, and each part has keyed
state: the events that an earlier one could still precede, and what was posted so far. So the calls
to the state grow with the parts, not with the keys, and every call handles many events at once. The
watermark trails the latest event time of earlier micro-batches by 72 hours. An event behind it is
``late``. Once it has passed a held event, a timer fires, and the event is posted.

Spark keeps the state and its versions in the stream's checkpoint, so a restart neither
loses nor repeats an event. A copy of a posted event is always late and changes nothing, so
no list of posted ids is kept. When the input ends, the events still held are read from the
state and posted as a batch, without changing the state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from vaultframe.session import ship_package
from vaultframe.streaming.runner import keyed_state, read_state, run_until_caught_up

LATENESS = "72 hours"
FINAL = "final"

#: Parts that keys are dealt to. A stream's checkpoint is bound to their number.
PARTS = 512

MOVED_SCHEMA = "kind string, id bigint, cents bigint, blocked boolean"

_ARROW = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
_PANDAS = {pa.int64(): pd.Int64Dtype(), pa.bool_(): pd.BooleanDtype()}


def part_of(key: str) -> Column:
    """The part that a key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int").alias("part")


class InTimeOrder(StatefulProcessor):
    """Holds the events of one part until the watermark has passed them, then posts them in order.

    Rows have ``micros`` (their time), ``static_outcome`` and ``waits`` (whether their outcome
    or balance depends on earlier ones). The state keeps rows as Arrow tables: ``held`` one for each
    batch of events, ``moved`` one with what was posted so far, by ``kind`` and ``id``.
    """

    key: str            # the event id
    held_schema: str    # the columns of a held event
    output_schema: str  # the columns of an outcome

    def __init__(self) -> None:
        # types are parsed here because Python workers have no session to do it
        self.held_type, self.moved_type, self.output_type, self.rows_type = (
            StructType.fromDDL(ddl) for ddl in (self.held_schema, MOVED_SCHEMA, self.output_schema, "rows binary"))

    def post(self, events: pd.DataFrame, moved: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Outcomes of events in time order, and ``moved`` with what they added to it."""
        raise NotImplementedError

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", self.rows_type)
        self.moved = handle.getValueState("moved", self.rows_type)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        earliest = None
        for batch in rows:
            late = (batch["micros"] < watermark).fillna(False).astype(bool) & (watermark > 0)
            waits = batch["waits"].astype(bool) & ~late
            if waits.any():
                self.held.appendValue((_pack(batch[waits], self.held_type),))
                first = batch.loc[waits, "micros"].min()
                first = 0 if pd.isna(first) else int(first)
                earliest = first if earliest is None else min(first, earliest)
            settled = batch[~waits]
            if len(settled):
                outcome = settled["static_outcome"].mask(late[~waits], "late")
                yield _shaped(settled.assign(outcome=outcome), self.output_type)
        if earliest is not None:
            self._wake_after(earliest)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        held = pd.concat([_unpack(rows) for rows, in self.held.get()], ignore_index=True)
        ready = (held["micros"] < watermark).fillna(True).astype(bool)  # events without a time come first
        if not ready.any():
            return
        wait = held[~ready]
        if len(wait):
            self.held.put([(_pack(wait, self.held_type),)])
            self.handle.registerTimer(int(wait["micros"].min()) // 1000 + 1)  # the one that fired may still be listed
        else:
            self.held.clear()
        moved = self.moved.get()
        before = _unpack(moved[0] if moved else _pack(pd.DataFrame(), self.moved_type))
        events = held[ready].drop_duplicates(self.key).sort_values(
            ["micros", self.key], ignore_index=True, na_position="first")
        outcomes, after = self.post(events, before)
        if after is not before:
            self.moved.update((_pack(after, self.moved_type),))
        yield _shaped(outcomes, self.output_type)

    def close(self) -> None:
        pass

    def _wake_after(self, micros: int) -> None:
        """Keep one timer: the first millisecond after the earliest held event."""
        at = micros // 1000 + 1
        timers = list(self.handle.listTimers())
        if not timers or at < min(timers):
            for timer in timers:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(at)


def _shaped(rows: pd.DataFrame, kind: StructType) -> pd.DataFrame:
    """The columns of a type, in order; those that ``rows`` lacks are null."""
    columns = {}
    for field in kind:
        values = rows[field.name] if field.name in rows else pd.Series(None, rows.index, dtype=object)
        columns[field.name] = values.astype({"bigint": "Int64", "boolean": "boolean"}.get(field.dataType.simpleString(), object))
    return pd.DataFrame(columns)


def _pack(rows: pd.DataFrame, kind: StructType) -> bytes:
    """Rows as one value of the state."""
    schema = pa.schema([(field.name, _ARROW[field.dataType.simpleString()]) for field in kind])
    table = pa.Table.from_pandas(_shaped(rows, kind), schema, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(packed: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(packed).read_all().to_pandas(types_mapper=_PANDAS.get)


def _unpack_all(state: DataFrame, schema: str) -> DataFrame:
    """The rows that a column of packed ones holds."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0):
                yield from pa.ipc.open_stream(packed.as_py())

    return state.mapInArrow(unpack, schema)


def _write_batch(run: str, name: str, outcomes: DataFrame, audits: Callable[[DataFrame], dict[str, DataFrame]]) -> None:
    """Write a batch's outcomes, then the audits made of them; a repeated batch overwrites its own."""
    path = f"{run}/outcomes/batch={name}"
    outcomes.write.mode("overwrite").parquet(path)
    written = outcomes.sparkSession.read.schema(outcomes.schema).parquet(path)
    for audit, rows in audits(written).items():
        rows.write.mode("overwrite").parquet(f"{run}/audit/{audit}/batch={name}")


def run_in_time_order(spark: SparkSession, run: str, classified: DataFrame, ledger: InTimeOrder,
                      finish: Callable[[DataFrame, str], DataFrame], drain: Callable[[DataFrame, DataFrame], DataFrame],
                      audits: Callable[[DataFrame], dict[str, DataFrame]]) -> DataFrame:
    """Run a ledger stream to the end of its input and return one outcome per event id.

    ``classified`` has the ``part`` of each event (see ``part_of``). ``finish`` turns the processor's
    rows and the micro-batch's name into outcomes, ``drain`` posts the held events from what was moved,
    and ``audits`` makes audit tables of written outcomes. Names ascend with the micro-batches.
    """
    ship_package(spark)
    posted = classified.groupBy("part").transformWithStateInPandas(
        ledger, ledger.output_schema, "append", "EventTime")
    with keyed_state(spark):
        run_until_caught_up(posted.writeStream.outputMode("append").foreachBatch(
            lambda batch, epoch: _write_batch(run, f"{epoch:012d}", finish(batch, f"{epoch:012d}"), audits)), f"{run}/_checkpoint")
    held = _unpack_all(read_state(spark, f"{run}/_checkpoint", "held").select("list_element.rows"), ledger.held_schema)
    moved = _unpack_all(read_state(spark, f"{run}/_checkpoint", "moved").select("value.rows"), MOVED_SCHEMA)
    last = drain(held, moved)
    _write_batch(run, FINAL, last, audits)
    # a posted outcome wins over that of a late copy
    first = Window.partitionBy(ledger.key).orderBy((F.col("outcome") == "late").cast("int"), "batch")
    return (spark.read.schema(last.schema.add("batch", "string")).parquet(f"{run}/outcomes")
            .withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n", "batch"))
