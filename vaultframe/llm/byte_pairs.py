"""Byte-level BPE encoding and decoding of texts with a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.llm.tables import corpus_table, map_slices, texts_of

#: The split pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A match of the split pattern always ends before a lone space between two other characters.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


def rank_file(name: str, folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, without special tokens; one per process."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                             special_tokens={})


def safe_parts(text: str, size: int = 1 << 16) -> Iterator[str]:
    """Cut a long text into parts of about ``size`` characters that encode as the whole does.

    Text without a safe place to cut stays whole.
    """
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text; null and empty texts have no ids.

    Every row is encoded on its own, so repeated rows repeat and other columns are ignored.
    """
    def start():
        encode = encoding(ranks).encode_ordinary

        def work(columns: dict[str, list]) -> dict:
            rows = [np.concatenate([np.array(encode(part), np.int32) for part in safe_parts(text)])
                    for text in columns["text"]]
            return {"ids": rows}

        return work

    return map_slices(texts_of(docs), start, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add the decoded bytes as ``decoded`` to rows of ``doc_id`` and ``ids``.

    Ids are decoded to raw bytes, since an id may end within a character. Null ids decode to nothing.
    """
    def start():
        decode = encoding(ranks).decode_bytes
        return lambda columns: {"decoded": [decode(ids.tolist()) for ids in columns["ids"]]}

    return map_slices(encoded.select("doc_id", "ids"), start, "doc_id long, ids array<int>, decoded binary")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: token counts and digests of ids and bytes."""
    ranks = rank_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    decoded = decode_ids(encode_texts(corpus_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
