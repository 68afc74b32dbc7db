"""Languages by span, on invented languages and against Viterbi word by word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vaultframe.llm import language_spans

SCHEMA = "doc_id long, text string, lang string, score double"

#: Syllables of three invented languages; the last one has letters of its own.
SYLLABLES = {"aa": ["the", "ing", "sha", "ed"], "bb": ["lich", "the", "ung", "ver"], "cc": ["ста", "но", "при", "ла"]}


def prose(lang: str, n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(lang, 40, i), lang, 1.0) for i, lang in enumerate([*SYLLABLES] * 30)]
    return language_spans.fit_languages(spark.createDataFrame([*rows, (None, None, "aa", None), (None, "x", None, None)], SCHEMA))


def test_mixed_text_is_cut_into_spans(spark, model):
    parts = [("bb", prose("bb", 12, 901)), ("aa", prose("aa", 15, 902)), ("cc", prose("cc", 3, 903))]
    text = ". ".join(part for _, part in parts) + " 12."
    row = language_spans.label_languages(spark.createDataFrame([(1, text, None, None)], SCHEMA), model).first()
    assert [(lang, text[a:b]) for lang, a, b in zip(row.languages, row.starts, row.ends)] == parts
    assert row.lang_pred == "aa" and 0 < row.score < 0.7


def test_unseen_texts_and_odd_rows(spark, model):
    rows = [(i, prose(lang, 5, 500 + i), lang, None) for i, lang in enumerate([*SYLLABLES] * 20)]
    odd = [(100, None), (101, ""), (102, "12 ½ ² _ ??"), (103, "the" * 100_000), (None, "ста"), (105, "中文"), (105, "中文")]
    table = spark.createDataFrame(rows + [(i, text, None, None) for i, text in odd], SCHEMA)
    found = language_spans.label_languages(table, model).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= row.score <= 1 for row in found)
    by_id = {row.doc_id: row for row in found}
    assert sum(by_id[i].lang_pred == lang for i, _, lang, _ in rows) >= 57
    assert all(by_id[i].lang_pred == "und" and by_id[i].starts == [] for i in (100, 101, 102))
    assert by_id[103].lang_pred == "aa" and by_id[103].ends == [300_000] and by_id[None].lang_pred == "cc"
    assert by_id[105].lang_pred in SYLLABLES
    nothing = table.limit(0)
    assert language_spans.label_languages(nothing, model).count() == 0
    unknown = language_spans.label_languages(table, language_spans.fit_languages(nothing))
    assert {row.lang_pred for row in unknown.collect()} == {"und"}


@pytest.mark.parametrize("seed", range(12))
def test_stretches_find_the_best_sequence(seed):
    draw = np.random.default_rng(seed)
    n, languages = int(draw.integers(1, 200)), int(draw.integers(1, 5))
    scores, first = draw.normal(0, 3, (n, languages)), draw.random(n) < 0.05
    first[0] = True
    value, back = np.zeros(languages), []
    for row, new in zip(scores, first):
        moved = value.max() - (0 if new else 4.0)
        back.append(np.where(moved > value, value.argmax(), np.arange(languages)))
        value = np.maximum(value, moved) + row
    path = [int(value.argmax())]
    for step in back[:0:-1]:
        path.append(int(step[path[-1]]))
    assert language_spans.likely_languages(scores, first, 4.0).tolist() == path[::-1]
