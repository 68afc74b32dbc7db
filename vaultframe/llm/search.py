"""Exact best matches of texts among all texts by BM25, for many queries at a time."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultframe.llm.rolling import Substrings
from vaultframe.llm.tables import corpus_table, stored, texts_of
from vaultframe.session import ship_package

#: BM25: saturation of repeated words and weight of a text's length.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

#: A shard's most texts and about its most bytes; texts in a block; one shard in so many is searched first.
SHARD_TEXTS, SHARD_BYTES, BLOCK_TEXTS, FIRST_SHARDS = 1 << 15, 16 << 20, 64, 8

#: Queries in a block and about their most terms; queries whose scores are held at a time.
QUERY_BLOCK, QUERY_TERMS, TOGETHER = 8000, 2 << 20, 128

#: A term is common in a shard if one text in so many has it; most bytes of the table of common terms.
COMMON, COMMON_BYTES = 16, 64 << 20

_SPACES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def count_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in order, their texts and times in them, and the words of each text.

    Terms are hashes of lower-case words; words are runs of letters, digits and non-ASCII characters.
    """
    part = np.cumsum([len(text) for text in texts]) >> 20  # hash about a megabyte at a time
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    found = [_terms(texts[a:b], a) for a, b in zip(cuts, cuts[1:]) if a < b]
    terms, text = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64), np.empty(0, np.int64))
    order = np.lexsort((text, terms))
    terms, text_of = terms[order], text[order]
    first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (text_of[1:] != text_of[:-1]))[:len(terms)])
    return (terms[first], text_of[first], np.diff(np.append(first, len(terms))),
            np.bincount(text, minlength=len(texts)))


def _terms(texts: list[str], first: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, the texts numbered from ``first``."""
    data = [text.lower().encode().translate(_SPACES) + b" " for text in texts]
    joined = np.frombuffer(b" " + b"".join(data), np.uint8)
    edges = np.flatnonzero(np.diff((joined != 32).astype(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    text = np.searchsorted(np.cumsum([len(x) for x in data]), starts - 1, "right") + first
    return Substrings(joined).hashes(starts, ends), text


def build_index(docs: DataFrame) -> DataFrame:
    """An inverted index of each shard: texts that are read together, terms and their postings."""
    ship_package(docs.sparkSession)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[int] = []
        texts: list[str] = []
        size = 0
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if len(ids) == SHARD_TEXTS or size > SHARD_BYTES:
                    yield shard(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield shard(ids, texts)

    def shard(ids: list[int], texts: list[str]) -> pd.DataFrame:
        terms, text, times, words = count_terms(texts)
        first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[:len(terms)])
        return pd.DataFrame({
            "terms": [terms[first].view(np.int64)], "texts": [np.diff(np.append(first, len(terms))).astype(np.int32)],
            "postings": [text.astype("<u2").tobytes()], "times": [times.astype("<u4").tobytes()],
            "ids": [np.array(ids, np.int64)], "words": [words.astype(np.int64)]})

    return texts_of(docs.where("doc_id is not null")).mapInPandas(
        index, "terms array<long>, texts array<int>, postings binary, times binary, ids array<long>, words array<long>")


class Queries:
    """Queries as flat arrays: the terms of all in order, and each query's terms by their place in these, with weights."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["query_id"].to_numpy(np.int64)
        self.starts = np.cumsum([0, *map(len, rows["term"])])
        terms = np.concatenate([np.empty(0, np.int64), *rows["term"]]).view(np.uint64)
        self.terms, place = np.unique(terms, return_inverse=True)
        self.place = place.astype(np.int32)
        self.weights = np.concatenate([np.empty(0), *rows["weight"]])


class Shard:
    """A shard's index with the score that each posting gives.

    The scores of common terms also stand in a table of terms by texts, with the highest of each block of texts.
    """

    def __init__(self, row, mean_words: float):
        self.terms = np.asarray(row.terms, np.int64).view(np.uint64)
        self.ids, words = np.asarray(row.ids), np.asarray(row.words)
        self._text = np.frombuffer(row.postings, "<u2").astype(np.int64)
        times = np.frombuffer(row.times, "<u4").astype(np.float64)
        longer = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * words / max(mean_words, 1e-9))
        self._score = times * (SATURATION + 1) / (times + longer[self._text])
        self._texts = np.asarray(row.texts, np.int64)
        self._starts = np.cumsum(self._texts) - self._texts
        by_text = np.argsort(np.frombuffer(row.postings, "<u2"), kind="stable")
        self._own_terms = np.repeat(np.arange(len(self._texts)), self._texts)[by_text]
        self._own_scores = self._score[by_text]
        self._own_ends = np.cumsum(np.bincount(self._text, minlength=len(self.ids)))

        blocks = -(-len(self.ids) // BLOCK_TEXTS)
        common = np.argsort(-self._texts, kind="stable")[:COMMON_BYTES // (4 * BLOCK_TEXTS * max(blocks, 1))]
        common = common[self._texts[common] * COMMON >= len(self.ids)]
        self._common = np.full(len(self._texts), -1)
        self._common[common] = np.arange(len(common))
        self._table = np.zeros((len(common), blocks * BLOCK_TEXTS), np.float32)
        for scores, start, texts in zip(self._table, self._starts[common], self._texts[common]):
            scores[self._text[start:start + texts]] = self._score[start:start + texts]
        self._best = self._table.reshape(len(common), blocks, BLOCK_TEXTS).max(axis=2)
        self._error = (len(common) + 8) * 2.0 ** -23  # of a sum of positive 32-bit numbers, as a part of it

    def search(self, queries: Queries, least: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the ``k`` best texts, lower ids first among equals.

        Texts that score less than the query's ``least`` are left out.
        """
        at = np.searchsorted(self.terms, queries.terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == queries.terms[known]
        rank_of = np.where(known, at, -1)
        for first in range(0, len(least), TOGETHER):
            terms = []
            for start, end in itertools.pairwise(queries.starts[first:first + TOGETHER + 1]):
                rank = rank_of[queries.place[start:end]]
                terms.append((rank[rank >= 0], queries.weights[start:end][rank >= 0]))
            for (rank, weight), low, scores in zip(terms, least[first:], self._estimate(terms, least[first:first + TOGETHER])):
                yield self._choose(rank, weight, scores, low, k)

    def _estimate(self, terms: list[tuple[np.ndarray, np.ndarray]], least: np.ndarray) -> np.ndarray:
        """Scores of all texts for several queries, right but for ``_error``.

        Rare terms are added up posting by posting. What common terms give at best in a block then bounds the
        scores of its texts; only queries with a block that can reach ``least`` have common terms added.
        """
        scores = np.zeros((len(terms), self._table.shape[1]), np.float32)
        weights = np.zeros((len(terms), len(self._table)), np.float32)
        for i, (rank, weight) in enumerate(terms):
            place = self._common[rank]
            weights[i, place[place >= 0]] = weight[place >= 0]
            scores[i] = self._add_up(rank[place < 0], weight[place < 0])
        bound = scores.reshape(len(terms), -1, BLOCK_TEXTS).max(axis=2) + weights @ self._best
        reach = (bound >= least[:, None] * (1 - self._error)).any(axis=1)
        scores[reach] += weights[reach] @ self._table
        scores[~reach] = 0
        return scores

    def _choose(self, rank: np.ndarray, weight: np.ndarray, estimate: np.ndarray, least: float,
                k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best texts, by the exact scores of those that their estimates leave in question."""
        near = np.flatnonzero((estimate > 0) & (estimate >= least * (1 - self._error)))
        if len(near) > k:
            near = near[estimate[near] >= np.partition(estimate[near], -k)[-k] * (1 - 2 * self._error)]
        # both ways sum in the order of the terms, so equal texts score alike in every shard
        scores = self._look_up(near, rank, weight) if len(near) <= 4 * k else self._add_up(rank, weight)[near]
        near, scores = near[scores >= least], scores[scores >= least]
        best = np.lexsort((self.ids[near], -scores))[:k]
        return self.ids[near[best]], scores[best]

    def _look_up(self, texts: np.ndarray, rank: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """What some terms add to the scores of some texts, each of which has one of the terms."""
        scores = np.zeros(len(texts))
        for i, text in enumerate(texts):
            own = slice(self._own_ends[text - 1] if text else 0, self._own_ends[text])
            terms = self._own_terms[own]
            at = np.minimum(np.searchsorted(terms, rank), len(terms) - 1)
            scores[i] = np.cumsum(np.where(terms[at] == rank, self._own_scores[own][at], 0) * weight)[-1]
        return scores

    def _add_up(self, rank: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """What some terms add to the scores of all texts."""
        texts = self._texts[rank]
        ends = np.cumsum(texts)
        posting = np.repeat(self._starts[rank] - ends + texts, texts) + np.arange(texts.sum())
        return np.bincount(self._text[posting], self._score[posting] * np.repeat(weight, texts), self._table.shape[1])


def search_texts(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best matches of every query's whole text: ``query_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has ``doc_id`` and ``text``. Some shards are searched first; the others, and later shards of
    a task, leave out what can't beat the best found so far. All score with the same counts over all texts,
    so their best merge exactly. Queries run in blocks, so that a task holds one
    shard and one block. Texts without an id are neither asked nor found; null and empty queries and
    queries without a known word find nothing.
    """
    index = stored(build_index(docs), "index")
    total, words = index.select(F.sum(F.size("ids")), F.sum(F.aggregate("words", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    found_in = (index.select(F.explode(F.arrays_zip("terms", "texts")).alias("x"))
                .groupBy(F.col("x.terms").alias("term")).agg(F.sum("x.texts").alias("n")))

    def terms_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            terms, text, times, _ = count_terms(list(rows["text"]))
            yield pd.DataFrame({"query_id": rows["doc_id"].to_numpy()[text], "term": terms.view(np.int64), "times": times})

    asked = texts_of(queries.where("doc_id is not null")).dropDuplicates(["doc_id"]).mapInPandas(
        terms_of, "query_id long, term long, times long")
    weight = F.col("times") * F.log(1 + (F.lit(total or 0) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = (asked.join(found_in, "term").groupBy("query_id")
                .agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms")))
    weighted = stored(weighted.select("query_id", "terms.term", "terms.weight"), "queries")
    many, terms = weighted.select(F.count("*"), F.coalesce(F.sum(F.size("term")), F.lit(0))).first()
    blocks = max(1, -(-many // QUERY_BLOCK), -(-terms // QUERY_TERMS))
    results = [_search_block(index, weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block), words / max(total, 1), k)
               for block in range(blocks)] if total else []
    if not results:
        results = [weighted.selectExpr("query_id", "query_id as doc_id", "0d as score").where("false")]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    matches = results[0]
    for more in results[1:]:
        matches = matches.unionAll(more)
    return (matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))


def _search_block(index: DataFrame, queries: DataFrame, mean_words: float, k: int) -> DataFrame:
    """The best matches of one block of queries: a few shards first, then the rest with the scores to beat."""
    asked = Queries(queries.toPandas())
    early = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(FIRST_SHARDS)) == 0
    first = _search_shards(index.where(early), asked, {}, mean_words, k)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    reached = first.withColumn("place", place).where(F.col("place") == k).select("query_id", "score").collect()
    return first.unionAll(_search_shards(index.where(~early), asked, dict(map(tuple, reached)), mean_words, k))


def _search_shards(index: DataFrame, queries: Queries, reached: dict[int, float], mean_words: float, k: int) -> DataFrame:
    """Each shard's best matches, without those below the score that a query has ``reached`` ``k`` times."""
    least = np.array([reached.get(query, 0.0) for query in queries.ids.tolist()])
    shared = index.sparkSession.sparkContext.broadcast((queries, least))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, least = shared.value
        tops = np.zeros((len(least), k))  # the best scores of this task's shards so far, lowest first
        for batch in batches:
            for row in batch.itertuples():
                found = list(Shard(row, mean_words).search(queries, np.maximum(least, tops[:, 0]), k))
                for top, (_, scores) in zip(tops, found):
                    if len(scores):
                        top[:] = np.sort(np.append(top, scores))[-k:]
                yield pd.DataFrame({"query_id": np.repeat(queries.ids, [len(ids) for ids, _ in found]),
                                    "doc_id": np.concatenate([np.empty(0, np.int64), *(ids for ids, _ in found)]),
                                    "score": np.concatenate([np.empty(0), *(scores for _, scores in found)])})

    matches = stored(index.mapInPandas(search, "query_id long, doc_id long, score double"), "matches")
    shared.destroy()
    return matches


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, among all documents, of every document whose id is divisible by 100."""
    docs = corpus_table(spark, data_dir, "documents")
    return search_texts(docs.where("doc_id % 100 = 0"), docs)
