"""Packing tokenized texts into sequences of fixed length, as few as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.llm.byte_pairs import encoding, rank_file, safe_parts
from vaultframe.llm.numbering import number_rows
from vaultframe.llm.tables import corpus_table, map_slices, stored, texts_of

#: Words whose ids a worker remembers before it starts anew.
KNOWN_WORDS = 300_000


class WordIds(dict):
    """Packed ids of words that follow a space; words with white space at an end are refused."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("a word's ids depend on its neighbours")
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = self[word] = np.array(self._encode(" " + word), "<u4").tobytes()
        return ids


def packed_ids(text: str, encode, words: WordIds) -> bytes:
    """Ids of a text as little-endian 32-bit numbers.

    Where single spaces stand between words, tokens never cross them, so words are
    looked up one by one.
    """
    first, *others = text.split(" ")
    if first and not first[-1].isspace():
        try:
            return np.array(encode(first), "<u4").tobytes() + b"".join(map(words.__getitem__, others))
        except ValueError:
            pass
    return b"".join(np.array(encode(part), "<u4").tobytes() for part in safe_parts(text))


def cut_pieces(docs: DataFrame, ranks: str, length: int, end: int = 0) -> DataFrame:
    """Tokenize whole texts, close each with the id ``end`` and cut those over ``length`` into pieces.

    All pieces of a text but the first have the full length. Null and empty texts hold the
    closing id alone; repeated rows repeat.
    """
    def start():
        encode = encoding(ranks).encode_ordinary
        words, close = WordIds(encode), np.array([end], "<u4").tobytes()

        def work(columns: dict[str, list]) -> dict:
            out = defaultdict(list)
            for text in columns["text"]:
                ids = packed_ids(text, encode, words) + close
                total = len(ids) // 4
                starts = [0, *range(total % length or length, total, length)]
                out["starts"].append(starts)
                out["crcs"].append([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, [*starts[1:], total])])
                out["total"].append(total)
            return out

        return work

    cut = map_slices(texts_of(docs), start, "doc_id long, total long, starts array<long>, crcs array<long>")
    end_of = F.coalesce(F.get("starts", F.col("piece") + 1), "total")
    return (cut.select("*", F.posexplode("starts").alias("piece", "start"))
            .select("doc_id", "piece", "start", (end_of - F.col("start")).alias("length"),
                    F.get("crcs", "piece").alias("ids_crc32")))


class Layout:
    """Where pieces go, by length: runs of equal pieces fill runs of sequences at one offset."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, {k: n for k, n in counts.items() if n}
        self.taken: dict[int, int] = defaultdict(int)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first piece, pieces, first sequence, offset

    def place(self, length: int, n: int, sequence: int, offset: int) -> None:
        """Put the next ``n`` pieces of ``length`` into ``n`` sequences from ``sequence`` on."""
        self.runs.append((length, self.taken[length], n, sequence, offset))
        self.taken[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n


def reduce_by_dominance(layout: Layout) -> None:
    """Fix sets of pieces that no other filling of a sequence can beat.

    With the longest piece of a sequence goes nothing if nothing fits; a piece that fills it
    exactly; or, if no two others fit beside it, the longest that fits. What remains is
    smaller and no harder to pack.
    """
    for length in sorted(layout.left, reverse=True):
        while n := layout.left.get(length, 0):
            space = layout.capacity - length
            lengths = sorted(layout.left)
            least = lengths[0] if lengths[0] != length or n > 1 else (lengths + [space + 1])[1]
            if least > space:
                layout.place(length, n, layout.open(n), 0)
                continue
            best = lengths[bisect_left(lengths, space + 1) - 1]
            if best == length and n == 1:
                best = lengths[max(0, lengths.index(length) - 1)]
            if best != space and 2 * least <= space:
                break
            if best == length:
                pairs = n // 2
                first = layout.open(pairs)
                layout.place(length, pairs, first, 0)
                layout.place(length, pairs, first, length)
                continue
            pairs = min(n, layout.left[best])
            first = layout.open(pairs)
            layout.place(length, pairs, first, 0)
            layout.place(best, pairs, first, length)


def best_fit_decreasing(layout: Layout) -> None:
    """Place the remaining pieces, longest first, each into the fullest sequence that has room."""
    spaces: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free space: first sequence, number

    def keep(space: int, first: int, n: int) -> None:
        if n and space:
            if not runs[space]:
                insort(spaces, space)
            runs[space].append((first, n))

    for length in sorted(layout.left, reverse=True):
        while n := layout.left.get(length, 0):
            at = bisect_left(spaces, length)
            if at == len(spaces):
                each = min(layout.capacity // length, n)
                space, first, free = layout.capacity, None, n // each
                first = layout.open(free)
            else:
                space = spaces[at]
                first, free = runs[space].pop()
                if not runs[space]:
                    spaces.pop(at)
                each = min(space // length, n)
            used = min(free, n // each)
            for k in range(each):
                layout.place(length, used, first, layout.capacity - space + k * length)
            keep(space - each * length, first, used)
            keep(space, first + used, free - used)


def lay_out(counts: dict[int, int], capacity: int) -> Layout:
    """Places for ``counts`` pieces of each length in sequences of ``capacity``."""
    layout = Layout(counts, capacity)
    reduce_by_dominance(layout)
    best_fit_decreasing(layout)
    return layout


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Only the number of pieces of each length reaches the driver, ``capacity`` numbers at
    most. Pieces are numbered within their length, and the number tells the place.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(lay_out(counts, capacity).runs) or [(0, 0, 0, 0, 0)], np.int64)
    numbered = number_rows(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number")
    names = pieces.columns

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        firsts = runs[:, 0] << 44 | runs[:, 1]
        for rows in batches:
            number = rows["number"].to_numpy()
            run = runs[np.searchsorted(firsts, rows["length"].to_numpy() << 44 | number, "right") - 1]
            yield rows[names].assign(sequence_id=run[:, 3] + number - run[:, 1], offset=run[:, 4])

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return numbered.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_texts(docs: DataFrame, ranks: str, length: int = 2048) -> DataFrame:
    """Pack all texts into sequences of at most ``length`` tokens: one row per piece with its place.

    See ``cut_pieces`` for null, empty, long and repeated texts. An empty table gives no rows.
    """
    return pack_pieces(stored(cut_pieces(docs, ranks, length), "pieces"), length)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_texts(corpus_table(spark, data_dir, "documents"), rank_file("byte_bpe_50k.tiktoken", tokenizer_dir))
