"""Fill-in-the-middle texts against plain slicing. All texts are made up."""

from __future__ import annotations

import hashlib
import re

import pytest

from vaultframe.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, output string, form string"


def plainly(doc_id: int | None, text: str) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_drawn_and_restored(spark):
    texts = ["two words", "", None, "é\U0001f600x y\n\r\n<P", "has <M> in it", "<S", "ab" * 700_000 + " end", " ", "a\x00b"]
    rows = [(i, texts[i % len(texts)], None, "x") for i in range(300)] + [(None, "no id", None, None), (1, "", None, None), (1, "", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    made = fim.rearrange_texts(docs)
    found = sorted(((r.doc_id, (r.n, r.form, r.prefix_chars, r.middle_chars, r.output), r.output_sha256) for r in made.collect()), key=str)
    expected = [(i, plainly(i, text or "")) for i, text, _, _ in rows]
    assert sorted(((i, row) for i, row, _ in found), key=str) == sorted(expected, key=str)
    assert {row[1] for _, row, _ in found} == {"psm", "spm", "plain"}
    assert all(sha == hashlib.sha256(row[4].encode()).hexdigest() for _, row, sha in found)
    restored = sorted((str(r.doc_id), r.text, r.restored_sha256) for r in fim.restore_texts(made).collect())
    assert restored == sorted((str(i), text or "", hashlib.sha256((text or "").encode()).hexdigest()) for i, text, _, _ in rows)
    assert fim.rearrange_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("places", [(0, 0), (0, 5), (3, 7), (5, 5), (10, 10), (2, 10)])
def test_cutting_splits_pieces_anywhere(places):
    pieces = [fim.Piece("abcdefgh", 1, 6), fim.Piece("12345", 0, 5)]
    written = ["".join(fim.strips(part)) for part in fim.cut(pieces, places)]
    whole = "bcdef12345"
    assert written == [whole[:places[0]], whole[places[0]:places[1]], whole[places[1]:]]
