"""People registered as several customers: who they are, and their rows under one customer id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.functions.columns import casefold_key
from vaultframe.session import checkpoint_dir

#: Columns that no two people share.
PERSONAL = ("email", "phone")


def smallest_of_each_group(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id it is linked to over any number of links, for all but the smallest itself.

    ``links`` has pairs of ids, ``a`` greater than ``b``. Each round first links every id's greater
    neighbours to its smallest one, then all its smaller neighbours. A chain so halves again and
    again, and no group is ever gathered in one task. The rounds end when the links stay as they are.
    """
    checkpoint_dir(links.sparkSession)

    def to_smallest(pairs: DataFrame) -> DataFrame:
        smallest = pairs.groupBy("a").agg(F.min("b").alias("smallest"))
        return pairs.join(smallest, "a")

    def content(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = links.distinct().checkpoint()
    before, now = None, content(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        greater = (to_smallest(both).where("b > a")
                   .select(F.col("b").alias("a"), F.least("a", "smallest").alias("b")).distinct())
        near = to_smallest(greater)
        links = (near.select("a", F.col("smallest").alias("b"))
                 .unionByName(near.where("b > smallest").select(F.col("b").alias("a"), F.col("smallest").alias("b")))
                 .distinct().checkpoint())
        before, now = now, content(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("smallest"))


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers who share an e-mail or a phone with another, over any chain, with the smallest id of the person.

    Text compares ignoring case and accents; blank text is shared by nobody.
    """
    links = []
    for column in PERSONAL:
        held = customers.where(F.col(column).rlike(r"(?U)\S")).select(
            F.col("customer_id").alias("a"), casefold_key(column).alias("value"))
        first = held.groupBy("value").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
        links.append(held.join(first, "value").where("a > b").select("a", "b"))
    others = smallest_of_each_group(reduce(DataFrame.unionByName, links))
    sizes = others.groupBy("smallest").agg((F.count("*") + 1).alias("group_size"))
    return (others.unionByName(sizes.select(F.col("smallest").alias("id"), "smallest")).join(sizes, "smallest")
            .select(F.col("id").alias("customer_id"), F.col("smallest").alias("kept_customer_id"), "group_size"))


def under_kept_ids(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """A table that names customers, with each person's kept id in place of their other ones."""
    moved = duplicates.where("customer_id <> kept_customer_id").select("customer_id", "kept_customer_id")
    return (rows.join(moved, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id")).select(*rows.columns))
