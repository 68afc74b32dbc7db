"""Toxic texts found by their sentences, learnt from labels of whole texts alone."""

from __future__ import annotations

import re
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.llm.tables import corpus_table, map_slices, row_key, texts_of

#: Toxic and clean texts that a model is fitted on at most, and characters of each kind's texts together.
TRAINING_TEXTS = 2500
TRAINING_CHARS = 20_000_000

#: How much worse a missed toxic text is than a clean one called toxic.
MISSED = 12.0

#: Words and stems share this many weights by their hash.
WEIGHTS = 1 << 18

#: Lengths of the beginnings of a word that count as its stems.
STEMS = (4, 5, 6)

_SENTENCE_END = re.compile(r"[.!?\n]+\s*")
_EDGES = ".,;:!?\"'()[]{}*#$%&|<>"


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence; an empty text has one empty sentence."""
    cuts = [0, *(m.end() for m in _SENTENCE_END.finditer(text)), len(text)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b] or [(0, 0)]


def word_features(word: str) -> list[int]:
    """The weights that a word uses: its own and those of its stems, so that inflected forms share."""
    bare = word.strip(_EDGES)
    return [crc32(bare[:n].encode() + b"-" * (n < len(bare))) % WEIGHTS
            for n in {len(bare), *(k for k in STEMS if k < len(bare))} if n]


def sentence_features(sentence: str) -> list[int]:
    """The weights that a sentence uses, each once."""
    return list({number for word in set(sentence.lower().split()) for number in word_features(word)})


def fit_weights(words: np.ndarray, sizes: np.ndarray, lines: np.ndarray, toxic: np.ndarray, missed: float = MISSED,
                steps: int = 150, rate: float = 0.3, decay: float = 2e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a sentence's score, from labels of texts.

    ``words`` holds the features of all sentences one after the other, ``sizes`` their number in each
    sentence, and ``lines`` the number of sentences in each text. A text is toxic if one of its sentences
    is: its probability is the noisy-or of theirs. Gradients thus reach the sentences that explain a label
    most. Any one sentence of a long text is less likely to be the toxic one, so the logarithm of their
    number is taken off each score. All toxic texts together count ``missed`` times as much as the clean ones.
    Adam, full batch.
    """
    if not len(lines) or toxic.min() == toxic.max():
        return np.zeros(WEIGHTS), -6.0 if not len(toxic) or not toxic.max() else 6.0
    texts, starts = len(lines), np.cumsum(sizes) - sizes
    text, some = np.repeat(np.arange(texts), lines), np.flatnonzero(sizes)
    seen, ends = np.zeros(WEIGHTS, np.int32), np.cumsum(np.add.reduceat(sizes, np.cumsum(lines) - lines))
    for first, last in zip(np.append(0, ends), ends):
        seen[np.unique(words[first:last])] += 1
    used = np.flatnonzero(seen)
    place = np.zeros(WEIGHTS, np.int32)
    place[used] = np.arange(len(used))
    words, rare = place[words], seen[used] < 3  # a word of one or two texts says nothing of others
    length, weight = np.log(lines)[text], missed * (~toxic).sum() / toxic.sum()
    value = np.zeros(len(used) + 1)
    value[-1] = -1.0
    mean, power = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        score = value[-1] - length
        if len(some):
            score[some] += np.add.reduceat(value[words], starts[some])
        toxic_line = 1 / (1 + np.exp(-score))
        log_clean = np.bincount(text, np.log1p(-np.minimum(toxic_line, 1 - 1e-12)), texts)
        toxic_text = np.maximum(-np.expm1(log_clean), 1e-12)
        pull = np.where(toxic, -weight * (1 - toxic_text) / toxic_text, 1.0)[text] * toxic_line
        slope = np.append(np.bincount(words, np.repeat(pull, sizes), len(used)), pull.sum()) / texts
        slope[:-1] += decay * value[:-1]
        mean = 0.9 * mean + 0.1 * slope
        power = 0.99 * power + 0.01 * slope ** 2
        value -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-4)
        value[:-1][rare] = 0
    weights = np.zeros(WEIGHTS)
    weights[used] = value[:-1]
    return weights, float(value[-1])


def draw_texts(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, chars: int = TRAINING_CHARS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``texts`` texts of each label, with at most ``chars`` characters together.

    They are drawn by a hash of their id among the labels alone, so that only drawn texts are sent. A text of any
    length can be drawn.
    """
    known = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
             .agg((F.max("toxic") > 0).alias("toxic")).withColumn("draw", F.xxhash64("doc_id")))
    drawn = known.where("toxic").orderBy("draw", "doc_id").limit(texts).unionAll(
        known.where("not toxic").orderBy("draw", "doc_id").limit(texts))
    rows = texts_of(docs)
    sizes = (rows.select("doc_id", F.length("text").alias("size")).join(F.broadcast(drawn), "doc_id")
             .groupBy("toxic", "draw", "doc_id").agg(F.sum("size").alias("size")).toPandas())
    sizes = sizes.sort_values(["draw", "doc_id"])
    chosen = sizes[sizes.groupby("toxic")["size"].cumsum() <= chars][["doc_id", "toxic"]]
    ids = docs.sparkSession.createDataFrame(list(chosen.itertuples(index=False, name=None)), "doc_id long, toxic boolean")
    return rows.join(F.broadcast(ids), "doc_id").select("text", "toxic")


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on the texts that ``draw_texts`` draws. Executors turn them into features."""
    def start():
        def work(columns: dict[str, list]) -> dict:
            numbers = [[sentence_features(text[a:b]) for a, b in sentences(text)] for text in columns["text"]]
            return {"words": [list(chain.from_iterable(text)) for text in numbers], "sizes": [list(map(len, text)) for text in numbers]}

        return work

    rows = map_slices(draw_texts(docs, labels), start, "toxic boolean, words array<int>, sizes array<int>").toArrow()
    words, sizes = rows["words"].combine_chunks(), rows["sizes"].combine_chunks()
    return fit_weights(words.flatten().to_numpy(), sizes.flatten().to_numpy(), sizes.value_lengths().to_numpy(),
                       rows["toxic"].to_numpy())


def score_texts(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """The probability that each whole text is toxic, and its most toxic sentence.

    ``start`` and ``end`` are that sentence's place in the text. Null and empty texts score as a
    sentence without words; repeated rows repeat.
    """
    weights, bias = model
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def start():
        values = {int(k): float(shared.value[k]) for k in np.flatnonzero(shared.value)}
        known = Known(values)

        def work(columns: dict[str, list]) -> dict:
            out: dict[str, list] = {"score": [], "start": [], "end": []}
            for text in columns["text"]:
                places = sentences(text)
                scores = np.array([sum(map(known.__getitem__, set(text[a:b].lower().split()))) for a, b in places])
                chance = 1 / (1 + np.exp(-np.clip(scores + bias - np.log(len(places)), -30, 30)))
                worst = int(chance.argmax())
                out["score"].append(float(-np.expm1(np.log1p(-np.minimum(chance, 1 - 1e-12)).sum())))
                out["start"].append(places[worst][0])
                out["end"].append(places[worst][1])
            return out

        return work

    return map_slices(texts_of(docs), start, "doc_id long, score double, start int, end int")


class Known(dict):
    """Scores of the words met so far; starts anew after a million."""

    def __init__(self, values: dict[int, float]):
        super().__init__()
        self._values = values

    def __missing__(self, word: str) -> float:
        if len(self) >= 1_000_000:
            self.clear()
        value = self[word] = sum(self._values.get(number, 0.0) for number in word_features(word))
        return value


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns; learnt as in ``score_documents``."""
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    toxic = score_texts(keyed, fit_on_labels(docs, labels.where(~held_out()))).where("score >= 0.5")
    rows = docs.select(row_key(docs).alias("_key"), F.struct("*").alias("_doc"))
    return (rows.join(toxic.select(F.col("doc_id").alias("_key")), "_key", "left_anti")
            .select(*(F.col(f"_doc.`{name}`") for name in docs.columns)))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on labels outside the held-out fifth, then score all documents."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    scores = score_texts(docs, fit_on_labels(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "start", "end")
