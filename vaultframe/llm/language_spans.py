"""Languages of texts, span by span.

The script of a word narrows the languages it can belong to. Each word then has a score for every
language left, from the frequencies of its short character sequences, and the Viterbi algorithm
finds the most likely languages of a text's words, where every change of language has a price.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.llm.rolling import mix
from vaultframe.llm.tables import corpus_table, map_slices, texts_of

#: Texts of each language that a model is fitted on, in expectation. They are drawn by a hash of their id.
TRAINING_TEXTS = 2000

#: Lengths of the character sequences that are counted, and the number of counters they share by their hash.
SEQUENCES, COUNTERS = (1, 2, 3, 4, 5), 1 << 17

#: First and last code point of the letters of each script.
SCRIPTS = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFEFC)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x3FFFF)],
}

#: A language writes in a script if that has this share of its letters.
SCRIPT_SHARE = 0.01

#: What a change of language costs, and a word in a language that doesn't use its script (natural logarithms).
CHANGE, WRONG_SCRIPT = 12.0, 50.0

#: Letters that count as one word at most; longer runs are several.
_WORD = re.compile(r"[^\W\d_]{1,40}")

#: Different words whose scores a task keeps.
_KEPT_WORDS = 400_000


class Model(NamedTuple):
    """What is known of each language: scores of character sequences, and which scripts it uses."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of lower-case words, each with a blank on both sides, and the word each stands in."""
    padded = [f" {word.lower()} " for word in words]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.uint64)
    return codes, np.repeat(np.arange(len(words)), list(map(len, padded)))


def _sequences(codes: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counter of every character sequence, and the word it stands in."""
    hashes, counters, owners = np.zeros(len(codes), np.uint64), [], []
    for size in range(1, max(SEQUENCES) + 1):
        n = max(len(codes) - size + 1, 0)
        hashes = mix(hashes[:n] + codes[size - 1:], size)
        if size in SEQUENCES:
            within = word[:n] == word[size - 1:]
            counters.append((hashes[within] % np.uint64(COUNTERS)).astype(np.int64))
            owners.append(word[:n][within])
    return np.concatenate(counters), np.concatenate(owners)


def _scripts(codes: np.ndarray) -> np.ndarray:
    """The script of every code point; the last number stands for none."""
    ranges = sorted((first, last, number) for number, parts in enumerate(SCRIPTS.values()) for first, last in parts)
    firsts, lasts, numbers = map(np.array, zip(*ranges))
    place = np.maximum(np.searchsorted(firsts, codes, "right") - 1, 0)
    return np.where((codes >= firsts[place]) & (codes <= lasts[place]) & (codes != 32), numbers[place], len(SCRIPTS))


def fit_languages(docs: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """Learn from ``text`` and ``lang`` of about ``texts`` rows of each language, drawn by their id.

    Rows without a text or language are left out. Executors count; the driver gets the counters. Without
    any row, the model knows no language.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    rows = known.groupBy("lang").count().orderBy("lang").collect()
    if not rows:
        return Model([], np.zeros((COUNTERS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    languages = [row["lang"] for row in rows]
    share = F.create_map(*(F.lit(x) for row in rows for x in (row["lang"], min(1.0, texts / row["count"]))))
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def start():
        def work(columns: dict[str, list]) -> dict:
            out: dict[str, list] = {"lang": [], "counter": [], "n": []}
            for lang in set(columns["lang"]):
                words = Counter(word for text, of in zip(columns["text"], columns["lang"]) if of == lang
                                for word in _WORD.findall(text))
                codes, owner = _codes(list(words))
                times = np.array(list(words.values()), np.float64)
                counter, of_word = _sequences(codes, owner)
                scripts = np.bincount(_scripts(codes), times[owner], len(SCRIPTS) + 1)
                counts = np.append(np.bincount(counter, times[of_word], COUNTERS), scripts)
                found = np.flatnonzero(counts)
                out["lang"] += [lang] * len(found)
                out["counter"] += found.tolist()
                out["n"] += counts[found].astype(np.int64).tolist()
            return out

        return work

    counted = map_slices(known.where(draw < share[F.col("lang")]).drop("doc_id"), start, "lang string, counter int, n long")
    totals = counted.groupBy("lang", "counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((COUNTERS + len(SCRIPTS) + 1, len(languages)))
    counts[totals["counter"], totals["lang"].map({lang: i for i, lang in enumerate(languages)})] = totals["n"]
    sequences, letters = counts[:COUNTERS], counts[COUNTERS:]
    letters[-1] = 0
    seen = sequences.any(axis=1, keepdims=True)
    scores = np.where(seen, np.log((sequences + 0.5) / (sequences.sum(axis=0) + 0.5 * seen.sum())), 0) / len(SEQUENCES)
    return Model(languages, scores.astype(np.float32), letters > SCRIPT_SHARE * letters.sum(axis=0))


def score_words(words: list[str], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Scores of words (words, languages), above which none is likelier by its script, and their numbers of letters."""
    codes, owner = _codes(words)
    counter, of = _sequences(codes, owner)
    scores = np.column_stack([np.bincount(of, column[counter], len(words)) for column in model.scores.T])
    script = _scripts(codes)
    foreign = np.column_stack([np.bincount(owner, (script < len(SCRIPTS)) & ~uses[script], len(words)) for uses in model.uses.T])
    scores -= WRONG_SCRIPT * (foreign > foreign.min(axis=1, keepdims=True))
    return scores - scores.max(axis=1, keepdims=True), np.array([sum(map(str.isalpha, word)) for word in words])


def likely_languages(scores: np.ndarray, first: np.ndarray, change: float = CHANGE) -> np.ndarray:
    """The most likely sequence of languages for words with ``scores`` (words, languages), by Viterbi.

    ``first`` marks the first word of each text, where a change costs nothing. The words are cut into
    stretches that are worked on side by side: first the best way through each stretch from every
    language to every other is found, which links the stretches, then the ways are followed back.
    """
    n, languages = scores.shape
    size = max(1, int(n ** 0.5))
    stretches = -(-n // size)
    score, price = np.zeros((stretches * size, languages)), np.full(stretches * size, change)
    score[:n], price[:n][first] = scores, 0
    # Word in its stretch, language, stretch: what runs side by side lies side by side.
    score = np.ascontiguousarray(score.reshape(stretches, size, languages).transpose(1, 2, 0))
    price = np.ascontiguousarray(price.reshape(stretches, size).T)

    through = np.where(np.eye(languages, dtype=bool), 0.0, -1e18)[:, :, None] * np.ones(stretches)
    for i in range(size):
        moved = through.max(axis=1, keepdims=True) - price[i]
        through = np.maximum(through, moved) + score[i]
    enter, now = np.empty((languages, stretches)), np.zeros(languages)
    for i in range(stretches):
        enter[:, i] = now
        now = (now[:, None] + through[:, :, i]).max(axis=0)
        now -= now.max()

    before, value, own = np.empty(score.shape, np.int16), enter, np.arange(languages)[:, None]
    for i in range(size):
        moved = value.max(axis=0) - price[i]
        before[i] = np.where(moved > value, value.argmax(axis=0), own)
        value = np.maximum(value, moved) + score[i]
    path, at = np.empty(score.shape, np.int16), np.repeat(own, stretches, axis=1)
    for i in range(size - 1, -1, -1):
        path[i] = at
        at = np.take_along_axis(before[i], at, 0)
    end, found = int(now.argmax()), np.empty((stretches, size), np.int64)
    for i in range(stretches - 1, -1, -1):
        found[i] = path[:, end, i]
        end = at[end, i]
    return found.ravel()[:n]


def label_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The languages of every whole text.

    ``lang_pred`` is the language of most letters and ``score`` the share of the letters in it, times the
    probability that those words are in that language and no other. Spans of one language are in
    ``starts``, ``ends`` (characters, end exclusive) and ``languages``. Texts that are null or have no letter are ``und``
    with a score of 0 and no spans, as are all texts if the model knows no language. Repeated rows repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        known: dict[str, int] = {}
        scores, letters = np.zeros((0, len(model.languages))), np.zeros(0, np.int64)

        def numbers(words: list[str]) -> np.ndarray:
            """Rows of the words' scores; words not met before are scored together."""
            nonlocal scores, letters
            if len(known) > _KEPT_WORDS:
                known.clear()
                scores, letters = scores[:0], letters[:0]
            if new := list(set(words).difference(known)):
                known.update(zip(new, range(len(known), len(known) + len(new))))
                more, sizes = score_words(new, model)
                scores, letters = np.concatenate([scores, more]), np.append(letters, sizes)
            return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

        def work(columns: dict[str, list]) -> dict:
            texts = [_WORD.findall(text) if model.languages else [] for text in columns["text"]]
            sizes = np.array(list(map(len, texts)))
            text = np.repeat(np.arange(len(texts)), sizes)
            number = numbers([word for words in texts for word in words])
            n, languages = len(texts), len(model.languages)
            out = {"lang_pred": np.full(n, "und", object), "score": np.zeros(n), "starts": [], "ends": [], "languages": []}
            if len(number):
                score, size = scores[number], letters[number]
                first = np.append(True, text[1:] != text[:-1])
                label = likely_languages(score, first)
                share = np.bincount(text * languages + label, size, n * languages).reshape(n, languages)
                best, total = share.argmax(axis=1), share.sum(axis=1)
                mine = label == best[text]
                sums = np.column_stack([np.bincount(text[mine], score[mine, i], n) for i in range(languages)])
                sure = 1 / np.exp(np.clip(sums - sums[np.arange(n), best][:, None], None, 700)).sum(axis=1)
                some = total > 0
                out["lang_pred"][some] = names[best[some]]
                out["score"][some] = (share.max(axis=1) / np.maximum(total, 1) * sure)[some]
                new = np.flatnonzero(first | np.append(True, label[1:] != label[:-1]))
            ends = np.cumsum(sizes)
            for i, words in enumerate(columns["text"]):
                cuts = new[np.searchsorted(new, ends[i] - sizes[i]):np.searchsorted(new, ends[i])] if sizes[i] and out["score"][i] else []
                places = _places(words, cuts - (ends[i] - sizes[i])) if len(cuts) else ([], [])
                out["starts"].append(np.array(places[0], np.int32))
                out["ends"].append(np.array(places[1], np.int32))
                out["languages"].append(names[label[cuts]] if len(cuts) else names[:0])
            return out

        return work

    return map_slices(texts_of(docs), start, "doc_id long, lang_pred string, score double, starts array<int>, "
                                             "ends array<int>, languages array<string>")


def _places(text: str, cuts: np.ndarray) -> tuple[list[int], list[int]]:
    """Start and end of the spans that begin with the words of these numbers."""
    if len(cuts) == 1:  # no need to go through all words
        last = len(text) - 1
        while not _WORD.match(text[last]):
            last -= 1
        return [_WORD.search(text).start()], [last + 1]
    starts, ends, chosen, end = [], [], set(cuts.tolist()), 0
    for number, word in enumerate(_WORD.finditer(text)):
        if number in chosen:
            starts.append(word.start())
            ends.append(end)
        end = word.end()
    return starts, [*ends[1:], end]


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fourth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def label_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages outside the held-out fourth, then label all documents."""
    docs = corpus_table(spark, data_dir, "documents")
    labelled = label_languages(docs, fit_languages(docs.where(~held_out())))
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "starts", "ends", "languages")
