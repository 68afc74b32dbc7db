"""Vectors compressed to one small code for each of their parts, exactly as plain k-means would.

Each part of a vector is replaced by the number of its nearest entry in that part's codebook.
Codebooks are refined by Lloyd's rounds. In a round, tasks grow one tree over the parts of their
vectors and one over the entries, and go down both together: a pair of nodes goes as soon as its
distance bounds show that another entry is nearer, a node with a single entry left is assigned as
a whole by its stored sums, and only what stays open at the leaves is compared part by part. All of
it is done in integers, so results don't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.llm.tables import corpus_table, stored
from vaultframe.session import ship_package

PARTS, ENTRIES, ROUNDS = 16, 64, 2

#: A component x counts as floor(SCALE * x), within LARGEST on both sides.
SCALE, LARGEST = 256, 1 << 24

#: Parts that a leaf holds at least, unless there are fewer, and vectors whose parts share a tree.
LEAF, TOGETHER = 8, 1 << 15


class Tree(NamedTuple):
    """Balanced trees, one for each part position, over points of the same number.

    ``order`` sorts each position's points; level k has 2**k nodes a position, which begin at
    ``starts[k]``. Boxes and sums of all positions' nodes follow one another, with a row for each
    component.
    """

    order: np.ndarray
    starts: list[np.ndarray]
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: list[np.ndarray]


def grow(points: np.ndarray, leaf: int) -> Tree:
    """Trees over ``points`` (width, positions, points), sorted along a curve that keeps neighbours close."""
    width, parts, n = points.shape
    bits, used = max(1, min(10, 60 // width)), min(width, 60)
    least = points.min(axis=2, keepdims=True)
    cells = (points - least << bits) // (points.max(axis=2, keepdims=True) - least + 1)
    curve = np.zeros((parts, n), np.int64)
    for bit in range(bits - 1, -1, -1):
        for place in range(used):
            curve = curve << 1 | cells[place] >> bit & 1
    order = np.argsort(curve, axis=1, kind="stable")
    points = np.take_along_axis(points, order[None], 2)
    depth = max(0, (n // leaf).bit_length() - 1)
    starts = [np.arange(1 << depth) * n >> depth]
    found = [[how.reduceat(points, starts[0], axis=2).reshape(width, -1)] for how in (np.minimum, np.maximum, np.add)]
    for _ in range(depth):
        starts.insert(0, starts[0][::2])
        for levels, how in zip(found, (np.minimum, np.maximum, np.add)):
            levels.insert(0, how(levels[0][:, ::2], levels[0][:, 1::2]))
    return Tree(order, starts, *found)


def _within_bounds(node: np.ndarray, low: np.ndarray, high: np.ndarray, entry: np.ndarray, entry_low: np.ndarray,
                   entry_high: np.ndarray) -> np.ndarray:
    """Pairs of nodes, sorted by the first one, that may hold a nearest entry, by their boxes' distances."""
    nearest, farthest = np.zeros(len(node), np.int64), np.zeros(len(node), np.int64)
    for a, b, c, d in zip(low, high, entry_low, entry_high):
        over, under = a[node] - d[entry], c[entry] - b[node]
        nearest += np.maximum(np.maximum(over, under), 0) ** 2
        farthest += np.minimum(over, under) ** 2
    first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    return nearest <= np.repeat(np.minimum.reduceat(farthest, first), np.diff(np.append(first, len(node))))


def _not_beaten(node: np.ndarray, low: np.ndarray, high: np.ndarray, entry: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Pairs of a node and a single entry that is somewhere in the node's box as near as the middle's nearest entry."""
    middle = np.zeros(len(node), np.int64)
    for a, b, c in zip(low, high, place):
        middle += ((a + b)[node] - 2 * c[entry]) ** 2
    first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    sizes = np.diff(np.append(first, len(node)))
    best = np.flatnonzero(middle == np.repeat(np.minimum.reduceat(middle, first), sizes))
    rival = np.repeat(entry[best[np.searchsorted(best, first)]], sizes)
    ahead = np.zeros(len(node), np.int64)  # by how much the rival is nearer, at the corner where that is least
    for a, b, c in zip(low, high, place):
        mine, other = c[entry], c[rival]
        corner = np.where(other > mine, a[node], b[node])
        ahead += (mine - other) * (mine + other - 2 * corner)
    return ahead <= 0


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def assign(points: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point, the lower one of equally near ones, and each entry's sums and counts.

    ``points`` is (width, positions, points) and ``books`` (width, positions, entries), as are the sums;
    codes are (positions, points).
    """
    width, parts, n = points.shape
    m = books.shape[2]
    full = np.minimum(np.arange(1 << (m - 1).bit_length()), m - 1)  # the last entry fills the tree up
    tree, entries = grow(points, LEAF), grow(books[:, :, full], 1)
    number = np.take(full, entries.order).ravel() + np.repeat(np.arange(parts) * m, len(full))
    flat = books.reshape(width, -1)
    codes = np.full(parts * n, -1, np.int64)
    sums, counts = np.zeros((width, parts * m)), np.zeros(parts * m, np.int64)

    def settle(winner: np.ndarray, times: np.ndarray, totals: np.ndarray) -> None:
        """Add whole nodes or single points to their entries, in integers below 2**53."""
        counts[:] += np.bincount(winner, times, parts * m).astype(np.int64)
        for total, more in zip(sums, totals):
            total += np.bincount(winner, more, parts * m)

    node = entry = np.arange(parts)
    depth, height = len(tree.starts) - 1, len(entries.starts) - 1
    for step in range(max(depth, height) + 1):
        level, below = min(step, depth), min(step, height)
        if 0 < step <= height:
            node, entry = np.repeat(node, 2), np.column_stack([2 * entry, 2 * entry + 1]).ravel()
        if 0 < step <= depth:
            node, entry = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([entry, entry])
            order = np.argsort(node, kind="stable")
            node, entry = node[order], entry[order]
        if below < height:
            left = _within_bounds(node, tree.low[level], tree.high[level], entry, entries.low[below], entries.high[below])
            node, entry = node[left], entry[left]
            continue
        if step == height:  # from here on, entries go by their own numbers, each once
            pairs = np.unique(node * (parts * m) + number[entry])
            node, entry = np.divmod(pairs, parts * m)
        left = _not_beaten(node, tree.low[level], tree.high[level], entry, flat)
        node, entry = node[left], entry[left]
        alone = np.bincount(node, minlength=parts << level)[node] == 1
        whole, winner = node[alone], entry[alone]
        position, place = np.divmod(whole, 1 << level)
        sizes = np.diff(np.append(tree.starts[level], n))[place]
        settle(winner, sizes, tree.sums[level][:, whole])
        codes[_ranges(position * n + tree.starts[level][place], sizes)] = np.repeat(winner, sizes)
        node, entry = node[~alone], entry[~alone]

    # What is open at the leaves is compared point by point.
    position, place = np.divmod(node, len(tree.starts[-1]))
    sizes = np.diff(np.append(tree.starts[-1], n))[place]
    at, entry = _ranges(position * n + tree.starts[-1][place], sizes), np.repeat(entry, sizes)
    ordered = np.take_along_axis(points, tree.order[None], 2).reshape(width, -1)
    distance = np.zeros(len(at), np.int64)
    for values, places in zip(ordered, flat):
        distance += (values[at] - places[entry]) ** 2
    best = np.full(parts * n, np.iinfo(np.int64).max)
    np.minimum.at(best, at, distance * m + entry % m)
    single = np.flatnonzero(codes < 0)
    codes[single] = best[single] % m + single // n * m
    settle(codes[single], np.ones(len(single)), ordered[:, single])
    found = np.empty((parts, n), np.int64)
    np.put_along_axis(found, tree.order, codes.reshape(parts, n) - np.arange(parts)[:, None] * m, 1)
    return found, sums.astype(np.int64).reshape(width, parts, m), counts.reshape(parts, m)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & fine)


def _points(column: pa.Array, length: int, parts: int) -> np.ndarray:
    """Integer parts of a column of vectors (width of a part, positions, vectors); zeros fill the last part."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    whole = np.clip(values, -LARGEST, LARGEST).astype(np.int64).reshape(-1, length)
    whole = np.pad(whole, ((0, 0), (0, -length % parts)))
    return np.ascontiguousarray(whole.reshape(len(whole), parts, -1).transpose(2, 1, 0))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``TOGETHER``, since larger trees have tighter nodes."""
    waiting: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if waiting and (batch is None or sum(map(len, waiting)) >= TOGETHER):
            yield pa.concat_batches(waiting)
            waiting = []
        if batch is not None and batch.num_rows:
            waiting.append(batch)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> tuple[np.ndarray, int]:
    """Codebooks (width of a part, parts, entries) for ``vec_id`` and ``embedding``, and the vectors' length.

    They start as the parts of the ``entries`` vectors of least ``vec_id``. Every round reads all
    vectors; the driver only gets each entry's sum and count. Entries that are nobody's nearest stay.
    Null and empty vectors and those with null or infinite components are left out, as are vectors
    whose length differs from the first one's. An empty table has empty codebooks.
    """
    first = _usable(vectors).orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
    row = first.select(F.size("embedding")).first()
    if not row:
        return np.zeros((0, parts, 0), np.int64), 0
    length = row[0]
    rows = _usable(vectors).where(F.size("embedding") == length)
    start = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    books = _points(start["embedding"].combine_chunks(), length, parts)
    ship_package(vectors.sparkSession)
    for _ in range(rounds):
        def total(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            found = np.zeros((len(books) + 1, *books.shape[1:]), np.int64)
            for block in _blocks(batches):
                _, sums, counts = assign(_points(block.column(0), length, parts), books)
                found += np.concatenate([sums, counts[None]])
            places = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found.ravel()[places])], ["place", "total"])

        sums = (rows.select("embedding").mapInArrow(total, "place long, total long")
                .groupBy("place").agg(F.sum("total").alias("total")).toPandas())
        found = np.zeros((len(books) + 1, *books.shape[1:]), np.int64)
        found.ravel()[sums["place"]] = sums["total"]
        books = np.where(found[-1] > 0, found[:-1] // np.maximum(found[-1], 1), books)
    return books, length


def encode_vectors(vectors: DataFrame, books: np.ndarray, length: int) -> DataFrame:
    """``vec_id``, ``label``, a byte for each part as ``codes``, and the squared ``error`` of every vector.

    Rows that ``fit_codebooks`` leaves out are left out here too; repeated rows repeat. A byte numbers
    at most 256 entries.
    """
    rows = _usable(vectors).where(F.size("embedding") == length)
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    ship_package(vectors.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            points = _points(block.column(2), length, books.shape[1])
            codes, _, _ = assign(points, books)
            error = ((points - np.take_along_axis(books, codes[None], 2)) ** 2).sum(axis=(0, 1))
            data = pa.py_buffer(codes.T.astype(np.uint8).tobytes())
            packed = pa.Array.from_buffers(pa.binary(len(codes)), len(error), [None, data]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), packed, pa.array(error)],
                                             ["vec_id", "label", "codes", "error"])

    return rows.mapInArrow(encode, "vec_id long, label long, codes binary, error long")


def decode_codes(coded: DataFrame, books: np.ndarray, length: int) -> DataFrame:
    """``vec_id`` and the vector that its ``codes`` stand for, each component in the middle of its step."""
    ship_package(coded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.arange(books.shape[1])
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, len(parts))
            values = books[:, parts, codes].transpose(1, 2, 0).reshape(len(codes), -1)[:, :length]
            ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * length)
            vectors = pa.ListArray.from_arrays(ends, pa.array((values.ravel() + 0.5) / SCALE))
            yield pa.RecordBatch.from_arrays([batch.column(0), vectors], ["vec_id", "embedding"])

    return coded.select("vec_id", "codes").mapInArrow(decode, "vec_id long, embedding array<double>")


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, with each label's total error."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    books, length = fit_codebooks(vectors)
    coded = stored(encode_vectors(vectors, books, length), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, books.transpose(1, 2, 0).ravel().tolist()))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
