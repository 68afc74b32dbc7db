"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, passages that repeat
across documents are cut, personal identifiers are masked, and the rest is packed. Each
stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.llm.byte_pairs import rank_file
from vaultframe.llm.identifiers import mask_identifiers
from vaultframe.llm.near_copies import keep_one_of_each
from vaultframe.llm.packing import pack_texts
from vaultframe.llm.repeats import drop_repeats
from vaultframe.llm.tables import corpus_table, stored
from vaultframe.llm.toxicity import keep_clean


def _counted(docs: DataFrame) -> DataFrame:
    """Bring the number of characters, where there is one, in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the labelled ones show to be toxic."""
    return keep_clean(docs, corpus_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that repeat anywhere. Documents stay, if need be with an empty text."""
    return _counted(drop_repeats(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal identifiers by their kind."""
    return _counted(mask_identifiers(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts into sequences of 2048 tokens."""
    return pack_texts(docs, rank_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's result is written and read again."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
