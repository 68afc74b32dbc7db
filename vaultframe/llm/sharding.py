"""Dealing texts to shards of nearly equal size, equal texts together, by best-fit decreasing."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.llm.numbering import number_rows
from vaultframe.llm.tables import corpus_table, stored

#: Most items that are packed: groups above 1/ITEMS of all bytes are items of their own,
#: the rest is gathered into as many crates.
ITEMS = 8192


class FreeSpace:
    """Bins ordered by free space in a balanced tree (a treap), to find the tightest fit."""

    def __init__(self, seed: int = 7):
        self._draw = random.Random(seed).random
        self._root = None

    def add(self, space: int, bin_: int) -> None:
        low, high = _split(self._root, (space, bin_))
        self._root = _join(_join(low, ((space, bin_), self._draw(), None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free space of at least ``size``."""
        low, high = _split(self._root, (size, -1))
        if high is None:
            return None
        first = high
        while first[2]:
            first = first[2]
        found, rest = _split(high, (first[0][0], first[0][1] + 1))
        self._root = _join(low, rest)
        return found[0]


def _split(node, key):
    """Two trees: keys below ``key``, and the others."""
    if node is None:
        return None, None
    own, rank, left, right = node
    if own < key:
        low, high = _split(right, key)
        return (own, rank, left, low), high
    low, high = _split(left, key)
    return low, (own, rank, high, right)


def _join(low, high):
    if low is None or high is None:
        return low or high
    if low[1] > high[1]:
        return low[0], low[1], low[2], _join(low[3], high)
    return high[0], high[1], _join(low, high[2]), high[3]


def best_fit(sizes: list[int], capacity: int, most: int) -> list[int] | None:
    """A bin for each of ``sizes``, given largest first; None if ``most`` bins can't hold them."""
    free, opened, placed = FreeSpace(), 0, []
    for size in sizes:
        space, bin_ = free.take_tightest(size) or (capacity, opened)
        if bin_ == opened:
            if opened == most or size > capacity:
                return None
            opened += 1
        placed.append(bin_)
        free.add(space - size, bin_)
    return placed


def least_capacity(sizes: list[int], bins: int) -> list[int]:
    """Bins for ``sizes``, largest first, at about the least capacity that ``bins`` bins need."""
    low, high = max([-(-sum(sizes) // bins), *sizes[:1]]), sum(sizes)
    if (placed := best_fit(sizes, low, bins)) is not None:
        return placed
    placed, step = [0] * len(sizes), max(1, low // 2000)
    while high - low > step:
        middle = (low + high) // 2
        if (found := best_fit(sizes, middle, bins)) is None:
            low = middle
        else:
            placed, high = found, middle
    return placed


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Deal rows to ``shards`` shards whose bytes are nearly equal; equal texts share a shard.

    A row's size is the UTF-8 length of its text plus 1; null texts count as empty ones. Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, the row's place in its shard. Shards differ by more than about a thousandth
    only if a group of equal texts is larger than an even share. Small groups are gathered in
    crates by a hash; crates differ widely in size, so that small ones fill the last gaps.
    """
    spread = (F.pmod("key", F.lit(1 << 40)) / F.lit(float(1 << 40)))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("key")), "sizes")
    groups = (rows.groupBy("key").agg(F.sum("size").alias("bytes"))
              .withColumn("crate", F.floor(spread * spread * ITEMS).cast("int")))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    own = F.col("bytes") * ITEMS > total
    large = [(row.key, row.bytes) for row in groups.where(own).collect()]
    crates = [(row.crate, row.bytes) for row in
              groups.where(~own).groupBy("crate").agg(F.sum("bytes").alias("bytes")).collect()]
    items = sorted([(size, 0, key) for key, size in large] + [(size, 1, crate) for crate, size in crates],
                   reverse=True)
    shard = [(kind, key, bin_) for (_, kind, key), bin_ in
             zip(items, least_capacity([size for size, _, _ in items], shards))]
    spark = docs.sparkSession
    of_group = spark.createDataFrame([x[1:] for x in shard if x[0] == 0], "key long, group_shard int")
    of_crate = spark.createDataFrame([x[1:] for x in shard if x[0] == 1], "crate int, crate_shard int")
    dealt = (rows.withColumn("crate", F.floor(spread * spread * ITEMS).cast("int"))
             .join(F.broadcast(of_group), "key", "left").join(F.broadcast(of_crate), "crate", "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("group_shard", "crate_shard").alias("shard")))
    return number_rows(dealt, "shard", ["doc_id", "text_crc32", "size"], "slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return assign_shards(corpus_table(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
