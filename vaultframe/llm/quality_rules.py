"""Quality rules over whole texts, run as a cascade that stops at the first rejection."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.llm.tables import corpus_table, map_slices, texts_of

_SYMBOLS = b"#*$%&|<>"
_OTHERS = bytes(set(range(256)) - set(_SYMBOLS))
_CONTINUATION = bytes(range(0x80, 0xC0))

#: Texts from which the order of the rules is learnt, and the longest text used for it.
SAMPLE_TEXTS = 1000
SAMPLE_CHARS = 100_000


def measure(text: str) -> dict:
    """Base measures of a text: words are runs of bytes other than space, tab to carriage return."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return {
        "words": words,
        "lines": lines,
        "n_words": len(words),
        "word_chars": len(b"".join(words).translate(None, _CONTINUATION)),
        "n_symbols": len(data.translate(None, _OTHERS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
    }


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found more than once in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = reach = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, reach)
            reach = i + 3
    return covered


def base_failed(m: dict) -> bool:
    """Fewer than 50 words, or more than half of them repeated."""
    return m["n_words"] < 50 or 100 * m["n_repeat_words"] > 50 * m["n_words"]


def _word_length(m: dict) -> bool:
    return not 2 * m["n_words"] <= m["word_chars"] <= 15 * m["n_words"]


def _symbols(m: dict) -> bool:
    return 10 * m["n_symbols"] > m["n_words"]


def _repeated_lines(m: dict) -> bool:
    return 2 * m["n_dup_lines"] > len(m["lines"])


def _shouting(m: dict) -> bool:
    return 2 * sum(map(bytes.isupper, m["words"])) > m["n_words"]


def _few_letters(m: dict) -> bool:
    return 5 * sum(word.translate(None, b"0123456789.,:;!?#*$%&|<>()[]{}=+-_/\\\"'") != b"" for word in m["words"]) \
        < 4 * m["n_words"]


def _exclamation(m: dict) -> bool:
    return 3 * sum(word.endswith(b"!") for word in m["words"]) > m["n_words"]


def _monotony(m: dict) -> bool:
    return 10 * len(set(m["words"])) < m["n_words"] ** 0.9


#: Each rule names what it rejects.
RULES: dict[str, Callable[[dict], bool]] = {
    "word_length": _word_length,
    "symbols": _symbols,
    "repeated_lines": _repeated_lines,
    "shouting": _shouting,
    "few_letters": _few_letters,
    "exclamation": _exclamation,
    "monotony": _monotony,
}


def rule_order(texts: list[str]) -> list[str]:
    """Names of the rules by texts rejected per second, from sample texts that pass the base check."""
    measures = [m for m in map(measure, texts) if not base_failed(m)]
    gain = {}
    for name, rejects in RULES.items():
        began = time.perf_counter()
        rejected = sum(map(rejects, measures))
        gain[name] = rejected / (time.perf_counter() - began + 1e-9)
    return sorted(RULES, key=gain.get, reverse=True)


def sample_texts(docs: DataFrame) -> list[str]:
    """Up to ``SAMPLE_TEXTS`` texts of up to ``SAMPLE_CHARS`` characters, drawn by a hash of their id."""
    rows = texts_of(docs).where(F.length("text") <= SAMPLE_CHARS).withColumn("draw", F.xxhash64("doc_id"))
    return [row.text for row in rows.where(F.col("draw") % 20 == 0).limit(SAMPLE_TEXTS).collect()]


def apply_rules(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    ``rejected_by`` names what rejected the text: ``base``, or the first rule of the
    cascade that did; rules after it do not run. ``kept`` does not depend on the order,
    which is learnt from a sample unless given. Null and empty texts have no words and
    fail the base check; repeated rows repeat.
    """
    order = order or rule_order(sample_texts(docs))

    def start():
        rules = [(name, RULES[name]) for name in order]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

        def work(columns: dict[str, list]) -> dict:
            out: dict[str, list] = {name: [] for name in [*names, "rejected_by"]}
            for text in columns["text"]:
                m = measure(text)
                for name in names:
                    out[name].append(m[name])
                out["rejected_by"].append(
                    "base" if base_failed(m) else next((name for name, rejects in rules if rejects(m)), None))
            return out

        return work

    measured = map_slices(texts_of(docs), start, "doc_id long, n_words long, word_chars long, n_symbols long, "
                                                 "n_dup_lines long, n_repeat_words long, rejected_by string")
    failed = F.coalesce(F.col("rejected_by") == "base", F.lit(False))
    return measured.withColumn("base_failed", failed).withColumn("kept", F.col("rejected_by").isNull())


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return apply_rules(corpus_table(spark, data_dir, "documents"))
