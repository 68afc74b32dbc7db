"""Removing long passages that repeat anywhere in a corpus, to the byte.

A string of ``LENGTH`` bytes is a window. Every window has an anchor: the place in it whose
next ``ANCHOR`` bytes have the least hash. Equal windows have their anchors at the same place,
so only windows around equal anchors need comparing. Windows that follow one another mostly
share an anchor, and with it a row: their surroundings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultframe.llm.rolling import Substrings, mix
from vaultframe.llm.suffixes import suffix_order
from vaultframe.llm.tables import corpus_table, map_slices, row_key, stored
from vaultframe.session import ship_package

LENGTH = 200
ANCHOR = 48

#: Bytes of a text that are searched for anchors at a time, and bytes of text for each task that compares them.
STRETCH = 1 << 21
TASK_BYTES = 16 << 20

#: Different surroundings of one anchor that one task compares at most. The windows of more are dealt out by content.
CROWD = 5000

#: Bytes that are one symbol of the strings whose suffixes are sorted.
BLOCK = 50

_PACKET = np.dtype([("anchor", "<u8"), ("around", "<u8"), ("key", "<i8"), ("start", "<i4"), ("windows", "<i2"),
                    ("before", "<i2")])
_WINDOW = np.dtype([("hash", "<u8"), ("key", "<i8"), ("start", "<i4")])


def find_anchors(data: bytes, key: int) -> np.ndarray:
    """Runs of windows with one anchor: hashes of anchor and surroundings, first start, number of
    windows, and bytes from the first start to the anchor."""
    found = [np.empty(0, _PACKET)]
    for first in range(0, len(data) - LENGTH + 1, STRETCH):
        part = np.frombuffer(data, np.uint8)[first:first + STRETCH + LENGTH - 1]
        strings = Substrings(part)
        hashes = strings.hashes(slice(0, len(part) + 1 - ANCHOR), slice(ANCHOR, len(part) + 1))
        ranks = (hashes & ~np.uint64((1 << 22) - 1)) | np.arange(len(hashes), dtype=np.uint64)
        least = _sliding_least(ranks, LENGTH - ANCHOR + 1)
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        ends = np.append(starts[1:], len(least))
        places = (least[starts] & np.uint64((1 << 22) - 1)).astype(np.int64)
        runs = np.empty(len(starts), _PACKET)
        runs["anchor"], runs["key"], runs["start"] = hashes[places], key, starts + first
        runs["around"] = mix(strings.hashes(starts, ends + LENGTH - 1) + (places - starts).astype(np.uint64))
        runs["windows"], runs["before"] = ends - starts, places - starts
        found.append(runs)
    return np.concatenate(found)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by doubling."""
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    return np.minimum(values[:len(values) - (width - step)], values[width - step:])


def _deal(rows: np.ndarray, hashes: np.ndarray, tasks: int) -> pd.DataFrame:
    """Pack rows by the task that their hash leads to."""
    task = (hashes % np.uint64(tasks)).astype(np.int64)
    order = np.argsort(task, kind="stable")
    packets = np.split(rows[order], np.flatnonzero(np.diff(task[order])) + 1) if len(rows) else []
    return pd.DataFrame({"task": np.unique(task), "packet": [packet.tobytes() for packet in packets]})


def _announce(texts: DataFrame, tasks: int) -> DataFrame:
    """Anchors of all texts, packed by the task that compares them."""
    ship_package(texts.sparkSession)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for first in range(0, len(rows), 2000):
                part = rows[first:first + 2000]
                runs = np.concatenate([find_anchors(text.encode(), key) for key, text in zip(part["key"], part["text"])])
                yield _deal(runs, runs["anchor"], tasks)

    return texts.mapInPandas(pack, "task long, packet binary")


def _meet(packets: DataFrame, crowd: int) -> DataFrame:
    """Compare the surroundings of equal anchors.

    Runs whose surroundings all occur elsewhere are repeats as a whole (``open`` is false). Of
    other surroundings of a repeated anchor one run each is left to compare byte by byte, or window
    by window if the anchor has more than ``crowd`` of them (``crowded``).
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        runs = np.frombuffer(b"".join(rows["packet"]), _PACKET)
        runs = runs[np.lexsort((runs["around"], runs["anchor"]))]
        new = np.append(True, runs["anchor"][1:] != runs["anchor"][:-1])
        other = new | np.append(True, runs["around"][1:] != runs["around"][:-1])
        same = np.cumsum(other) - 1
        repeated = np.bincount(same)[same] > 1
        different = np.bincount(np.cumsum(new) - 1, other)[np.cumsum(new) - 1]
        left = (different > 1) & other
        compared, whole = runs[left], runs[repeated]
        out = np.concatenate([whole, compared])
        return pd.DataFrame({"key": out["key"], "start": out["start"], "windows": out["windows"],
                             "before": out["before"], "anchor": out["anchor"].astype(np.int64),
                             "open": np.arange(len(out)) >= len(whole),
                             "crowded": np.append(np.zeros(len(whole), bool), different[left] > crowd)})

    return packets.groupBy("task").applyInPandas(
        compare, "key long, start int, windows int, before int, anchor long, open boolean, crowded boolean")


def _surroundings(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes around each run's anchor."""
    asked = runs.groupBy("key").agg(F.collect_list(F.struct("start", "windows", "before", "anchor", "crowded")).alias("runs"))
    rows = texts.join(asked, "key").select("key", F.col("text").cast("binary").alias("data"), F.explode("runs").alias("run"))
    return rows.select("key", "run.*", F.substring("data", F.col("run.start") + 1, F.col("run.windows") + (LENGTH - 1))
                       .alias("around"))


def repeated_starts(around: list[bytes], before: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which windows occur in two rows: a flag for each row and each distance from start to anchor.

    What follows the anchors is sorted as suffixes of one string of blocks. Neighbours in that
    order share the longest beginnings, so rows fall into classes that agree in their first
    ``LENGTH - distance`` bytes. Windows are equal if the class and the bytes before are.
    """
    n = len(around)
    after, left = np.zeros((n, BLOCK * -(-LENGTH // BLOCK)), np.uint8), np.zeros((n, LENGTH), np.uint8)
    for row, data in enumerate(around):
        values = np.frombuffer(data, np.uint8)
        after[row, :len(data) - before[row]] = values[before[row]:]
        left[row, :before[row]] = values[:before[row]][::-1]
    blocks = after.reshape(-1, BLOCK)
    _, symbols = np.unique(blocks.copy().view(f"V{BLOCK}").ravel(), return_inverse=True)
    per_row = after.shape[1] // BLOCK
    string = np.ones((n, per_row + 1), np.int64)
    string[:, :per_row] = symbols.reshape(n, per_row) + 2
    order = np.array(suffix_order([*string.ravel().tolist(), 0]))
    order = order[(order % (per_row + 1) == 0) & (order < n * (per_row + 1))] // (per_row + 1)
    unlike = after[order[1:]] != after[order[:-1]]
    shared = np.where(unlike.any(axis=1), unlike.argmax(axis=1), after.shape[1])

    found = np.zeros((n, LENGTH), bool)
    hashes = np.zeros(n, np.uint64)
    classes = np.empty(n, np.uint64)
    for distance in range(int(before.max(initial=0)) + 1):
        if distance:
            hashes = mix(hashes + left[:, distance - 1])
        classes[order] = np.cumsum(np.append(0, shared < LENGTH - distance)).astype(np.uint64)
        rows = np.flatnonzero((distance <= before) & (distance > before - windows))
        _, which, times = np.unique(mix(hashes[rows] + mix(classes[rows], distance + 1)), return_inverse=True, return_counts=True)
        found[rows, distance] = times[which] > 1
    return found


def _compare_bytes(surroundings: DataFrame, tasks: int) -> DataFrame:
    """Runs of windows that occur elsewhere, among open runs."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        before, windows = rows["before"].to_numpy(np.int64), rows["windows"].to_numpy(np.int64)
        found = np.pad(repeated_starts(list(rows["around"]), before, windows)[:, ::-1], ((0, 0), (1, 1))).astype(np.int8)
        row, first = np.nonzero(np.diff(found, axis=1) > 0)
        _, last = np.nonzero(np.diff(found, axis=1) < 0)
        start = rows["start"].to_numpy(np.int64)[row] + before[row] - (LENGTH - 1 - first)
        return pd.DataFrame({"key": rows["key"].to_numpy()[row], "start": start, "windows": last - first})

    return (surroundings.groupBy(F.pmod("anchor", F.lit(tasks)).alias("task"))
            .applyInPandas(compare, "key long, start int, windows int"))


def _compare_windows(surroundings: DataFrame, tasks: int) -> DataFrame:
    """Single windows that occur elsewhere. They meet by their own hash, so a common anchor gathers nothing."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = np.empty(rows["windows"].sum(), _WINDOW)
            ends = np.cumsum(rows["windows"].to_numpy(np.int64))
            for key, start, n, data, end in zip(rows["key"], rows["start"], rows["windows"], rows["around"], ends):
                part = found[end - n:end]
                part["hash"] = Substrings(data).hashes(slice(0, n), slice(LENGTH, LENGTH + n))
                part["key"], part["start"] = key, np.arange(start, start + n)
            yield _deal(found, found["hash"], tasks)

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        windows = np.frombuffer(b"".join(rows["packet"]), _WINDOW)
        windows = windows[np.argsort(windows["hash"])]
        same = windows["hash"][1:] == windows["hash"][:-1]
        windows = windows[np.append(False, same) | np.append(same, False)]
        return pd.DataFrame({"key": windows["key"], "start": windows["start"], "windows": np.ones(len(windows), np.int32)})

    packets = surroundings.select("key", "start", "windows", "around").mapInPandas(pack, "task long, packet binary")
    return packets.groupBy("task").applyInPandas(repeated, "key long, start int, windows int")


def find_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``key`` (see ``row_key``) and ``runs`` of windows, first start and number, that occur anywhere else."""
    texts = docs.select(row_key(docs).alias("key"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(16, size // TASK_BYTES)
    runs = stored(_meet(_announce(texts, tasks), crowd), "anchors")
    around = _surroundings(texts.dropDuplicates(["key"]), runs.where("open"))  # both uses share its shuffles
    repeats = runs.where("not open").select("key", "start", "windows").unionAll(_compare_bytes(around.where("not crowded"), tasks))
    if not runs.where("crowded").isEmpty():
        repeats = repeats.unionAll(_compare_windows(around.where("crowded"), tasks))
    return repeats.groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Every row as ``doc``, with ``key``, ``text``, and the ``starts`` and numbers of ``windows`` that repeat."""
    others = F.struct(F.lit(0).alias("_"), *(F.col(f"`{name}`") for name in docs.columns if name != "text"))
    rows = docs.select(row_key(docs).alias("key"), others.alias("doc"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    none = F.array().cast("array<int>")
    return rows.join(find_repeats(docs), "key", "left").select(
        "key", "doc", "text", F.coalesce("runs.start", none).alias("starts"), F.coalesce("runs.windows", none).alias("windows"))


def repeated_bytes(size: int, starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes lie in a repeated window."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + windows + LENGTH - 1, -1)
    return np.cumsum(change[:-1]) > 0


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Remove from every whole text each byte in a string of ``LENGTH`` bytes that also starts elsewhere.

    Returns ``key``, ``doc_id``, ``n_bytes``, the removed ``spans`` (byte from, byte to) and what is left
    as ``kept``. All occurrences go, the first included. Null texts are empty. A repeated row is an
    occurrence of its own, so texts of ``LENGTH`` bytes and more in repeated rows vanish. Rows that share
    an id but not a text are different documents.
    """
    def start():
        def work(columns: dict[str, list]) -> dict:
            out: dict[str, list] = {"n_bytes": [], "from": [], "to": [], "kept": []}
            for text, starts, windows in zip(columns["text"], columns["starts"], columns["windows"]):
                data = text.encode()
                removed = repeated_bytes(len(data), starts, windows)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8)))
                out["n_bytes"].append(len(data))
                out["from"].append(edges[::2])
                out["to"].append(edges[1::2])
                out["kept"].append(np.frombuffer(data, np.uint8)[~removed].tobytes())
            return out

        return work

    rows = _with_repeats(docs).select("key", F.col("doc.doc_id").alias("doc_id"), "text", "starts", "windows")
    return map_slices(rows, start, "key long, doc_id long, n_bytes long, from array<int>, to array<int>, kept binary")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Put what ``cut_repeats`` leaves in place of ``text``; characters cut in part go. Other columns stay.

    Texts travel once: the other columns go along with them.
    """
    def start():
        def work(columns: dict[str, list]) -> dict:
            out = []
            for text, starts, windows in zip(columns["text"], columns["starts"], columns["windows"]):
                if len(starts):
                    data = np.frombuffer(text.encode(), np.uint8)
                    text = data[~repeated_bytes(len(data), starts, windows)].tobytes().decode(errors="ignore")
                out.append(text)
            return {"text": out}

        return work

    rows = _with_repeats(docs).select("doc", "text", "starts", "windows")
    left = map_slices(rows, start, StructType(rows.schema.fields[:2]))
    return left.select(*(F.col("text") if name == "text" else F.col(f"doc.`{name}`") for name in docs.columns))


def remove_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that repeat."""
    cut = cut_repeats(corpus_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("from").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
