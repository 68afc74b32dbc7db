"""Texts rearranged so that a model learns to fill in their middle, and put back in order.

A document is a table of pieces: places in buffers that never change, which are the text and the
sentinels. Cutting a text splits pieces, an arrangement reorders them, and its inverse restores
the text. Characters are only read when a table is written out or hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.llm.tables import corpus_table, map_slices, texts_of

PREFIX, SUFFIX, MIDDLE = SENTINELS = ("<P>", "<S>", "<M>")

#: For each form, the sentinels in the order written, each with the part that follows it: 0 is the
#: prefix, 1 the middle and 2 the suffix.
ARRANGEMENTS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}

#: Characters that are written out or hashed at a time.
STRIP = 1 << 20


class Piece(NamedTuple):
    """Characters ``start`` to ``end`` of a buffer."""

    buffer: str
    start: int
    end: int


def cut(pieces: Sequence[Piece], places: Sequence[int]) -> list[list[Piece]]:
    """Split a table at ascending character places; one table more than there are places."""
    parts: list[list[Piece]] = [[]]
    waiting, passed = list(places), 0
    for piece in pieces:
        start = piece.start
        while waiting and waiting[0] <= passed + piece.end - piece.start:
            end = piece.start + waiting.pop(0) - passed
            parts[-1].append(Piece(piece.buffer, start, end))
            parts.append([])
            start = end
        parts[-1].append(Piece(piece.buffer, start, piece.end))
        passed += piece.end - piece.start
    return parts


def arrange(parts: Sequence[list[Piece]], form: str) -> list[Piece]:
    """Put prefix, middle and suffix in the order of a form, each behind its sentinel."""
    return [piece for sentinel, part in ARRANGEMENTS[form]
            for piece in (Piece(sentinel, 0, len(sentinel)), *parts[part])]


def restore(output: str, form: str) -> list[Piece]:
    """The pieces of a rearranged text in their first order, found by its sentinels alone."""
    if form == "plain":
        return [Piece(output, 0, len(output))]
    starts, place = [], 0
    for sentinel, _ in ARRANGEMENTS[form]:
        place = output.index(sentinel, place) + len(sentinel)
        starts.append(place)
    ends = [start - len(sentinel) for start, (sentinel, _) in zip(starts[1:], ARRANGEMENTS[form][1:])]
    found = zip(ARRANGEMENTS[form], starts, [*ends, len(output)])
    return [piece for _, piece in sorted((part, Piece(output, start, end)) for (_, part), start, end in found)]


def strips(pieces: Sequence[Piece]) -> Iterator[str]:
    """The characters of a table, a bounded strip at a time."""
    for buffer, start, end in pieces:
        for first in range(start, end, STRIP):
            yield buffer[first:min(first + STRIP, end)]


def digest(pieces: Sequence[Piece]) -> str:
    """SHA-256 of a table's characters in UTF-8."""
    found = hashlib.sha256()
    for strip in strips(pieces):
        found.update(strip.encode())
    return found.hexdigest()


def unit_starts(text: str) -> np.ndarray:
    """Where units start: runs of A-Z and a-z, and every other character on its own."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter = (codes | np.uint32(32)) - np.uint32(97) < 26
    return np.flatnonzero(np.append(True, ~(letter[1:] & letter[:-1]))[:len(codes)])


def rearrange_texts(docs: DataFrame, share: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Cut every whole text at two units drawn by its ``doc_id`` and write it out with its middle last.

    ``share`` percent of the texts are rearranged, of these ``suffix_first`` percent with the suffix
    first (``form`` ``spm``, else ``psm``). The others, empty and null texts, and texts that hold a
    sentinel stay as they are (``plain``, with null ``prefix_chars`` and ``middle_chars``). Draws depend
    on ``seed`` and ``doc_id`` alone, so repeated rows repeat; rows without an id share one draw.
    Returns ``doc_id``, ``n`` units, ``form``, both lengths, the ``output`` and its ``output_sha256``.
    """
    def start():
        def one(doc_id: int | None, text: str) -> tuple:
            starts = unit_starts(text)
            drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
            first, second, chance, kind = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
            whole, n = [Piece(text, 0, len(text))], len(starts)
            if not text or chance % 100 >= share or any(sentinel in text for sentinel in SENTINELS):
                return n, "plain", None, None, text, digest(whole)
            form = "spm" if kind % 100 < suffix_first else "psm"
            begin, end = (int(starts[unit]) if unit < n else len(text)
                          for unit in sorted((first % (n + 1), second % (n + 1))))
            pieces = arrange(cut(whole, [begin, end]), form)
            return n, form, begin, end - begin, "".join(strips(pieces)), digest(pieces)

        names = ("n", "form", "prefix_chars", "middle_chars", "output", "output_sha256")
        return lambda columns: dict(zip(names, zip(*map(one, columns["doc_id"], columns["text"]))))

    return map_slices(texts_of(docs), start, "doc_id long, n long, form string, prefix_chars long, "
                                             "middle_chars long, output string, output_sha256 string")


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """Rebuild each ``text`` from ``output`` and ``form``, and hash it as ``restored_sha256``; both columns go."""
    def start():
        def work(columns: dict[str, list]) -> dict:
            tables = list(map(restore, columns["output"], columns["form"]))
            return {"text": ["".join(strips(pieces)) for pieces in tables], "restored_sha256": list(map(digest, tables))}

        return work

    return map_slices(rearranged.select("doc_id", "form", "output"), start,
                      "doc_id long, text string, restored_sha256 string")


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents and check that every text can be rebuilt from what was written."""
    def start():
        return lambda columns: {"restored_sha256": [digest(restore(output, form))
                                                    for output, form in zip(columns["output"], columns["form"])]}

    return map_slices(rearrange_texts(corpus_table(spark, data_dir, "documents")), start,
                      "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                      "output_sha256 string, restored_sha256 string")
