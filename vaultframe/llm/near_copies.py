"""Groups of nearly equal texts, by weighted MinHash signatures and exact overlap of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.llm.rolling import Substrings, mix
from vaultframe.llm.tables import corpus_table, map_slices, row_key, stored
from vaultframe.session import ship_package

#: Words in a shingle, and the weighted Jaccard similarity from which texts are near copies.
WORDS = 5
SIMILARITY = 0.8

#: Bands of a signature and rows in a band. Texts at the similarity share no band in 3 of a million cases.
BANDS, ROWS = 24, 4

#: Shingles are counted by so many values of their hash, to tell rare ones from frequent ones.
COUNTERS = 1 << 18

#: Texts and shingles in a block of texts that are compared together, and rows of a shingle joined together.
BLOCK_TEXTS, BLOCK_SHINGLES, JOINED_ROWS = 1000, 1 << 20, 1000

#: Characters in a block of a crowd of texts, and one in how many of a block's texts all blocks of the crowd get.
CROWD_CHARACTERS, CROWD_SHARED = 8 << 20, 10


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct five-word shingles of a text and how often each occurs.

    Words stand between white space. A shorter text is one shingle, an empty one has none.
    """
    data = b" ".join(text.encode().split())
    if not data:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
    n = max(1, len(starts) - WORDS + 1)
    return np.unique(Substrings(data).hashes(starts[:n], ends[-n:]), return_counts=True)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """BagMinHash signatures: two agree in a place with the weighted Jaccard similarity of their sets.

    A shingle of weight w throws points at random times, one unit of weight one per unit of
    time, each on a random place of the signature; the first point on a place names it.
    Weights are cut at powers of two, and each interval has its own points, so shingles of
    different weight share those below both. In an interval that a weight fills in part,
    a point counts if its height lies below the weight. Points come in order of time, so
    only the first few of most shingles are ever made.
    """
    size = BANDS * ROWS
    out = np.zeros((len(sets), size), np.uint64)
    todo = np.array([i for i, (values, _) in enumerate(sets) if len(values)], np.int64)
    patience = np.log(size) + 4
    while len(todo):
        value = np.concatenate([sets[i][0] for i in todo])
        weight = np.concatenate([sets[i][1] for i in todo])
        row = np.repeat(np.arange(len(todo)), [len(sets[i][0]) for i in todo])
        until = size * patience / np.bincount(row, weight)
        low, points = 0, []
        while len(value):
            width = max(1, low)
            points += _points(value, weight, row, until, low, width)
            low += width
            more = weight > low
            value, weight, row = value[more], weight[more], row[more]
        time, place, name = (np.concatenate(x) for x in zip(*points))
        last = np.argsort(-time)  # the earliest point is written last
        found = np.zeros(len(todo) * size, np.uint64)
        found[place[last]] = name[last]
        found = found.reshape(len(todo), size)
        full = (found != 0).all(axis=1)
        out[todo[full]] = found[full]
        todo, patience = todo[~full], patience * 2
    return out


def _points(value, weight, row, until, low: int, width: int) -> list[tuple[np.ndarray, ...]]:
    """Points of one interval of weight: time, place in all signatures, and name."""
    size, out = BANDS * ROWS, []
    state, time = mix(value, low + 1), np.zeros(len(value))
    while len(state):
        state = mix(state, 1)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)) / width
        early = time < until[row]
        state, time, weight, row = state[early], time[early], weight[early], row[early]
        draw = mix(state, 2)
        height = low + width * ((draw >> np.uint64(32)).astype(np.float64) / (1 << 32))
        below = height < weight
        place = row * size + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
        out.append((time[below], place[below], state[below] | np.uint64(1)))
    return out


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: shared weight over all weight."""
    _, a, b = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(one[1][a], other[1][b]).sum())
    return shared / max(1, int(one[1].sum() + other[1].sum()) - shared)


def sign_texts(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, a ``digest`` of the text and a hash for each band of every document."""
    rows = docs.select(row_key(docs).alias("key"), "doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))

    def start():
        def work(columns: dict[str, list]) -> dict:
            signed = signatures([shingles(text) for text in columns["text"]]).reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signed.shape[:2])
            for row in range(ROWS):
                bands = mix(bands ^ signed[:, :, row], row)
            not_signed = (signed == 0).all(axis=(1, 2))
            return {"bands": [x[:0] if empty else x for x, empty in zip(bands.view(np.int64), not_signed)]}

        return work

    return map_slices(rows.withColumn("digest", F.md5("text")), start, "key long, doc_id long, digest string, bands array<long>")


def verify_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of pairs ``a``, ``b`` those whose texts reach ``SIMILARITY``; ``texts`` has ``key`` and ``text``."""
    both = (pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a"))

    def start():
        def work(columns: dict[str, list]) -> dict:
            sets: dict[int, tuple] = {}
            for name in "ab":
                for key, text in zip(columns[name], columns[f"text_{name}"]):
                    if key not in sets:
                        sets[key] = shingles(text)
            return {"alike": [similarity(sets[a], sets[b]) >= SIMILARITY
                              for a, b in zip(columns["a"], columns["b"])]}

        return work

    return map_slices(both, start, "a long, b long, alike boolean").where("alike").select("a", "b")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``key`` has one ``root`` and no root is a key itself."""
    ends = edges.select("key").unionAll(edges.select(F.col("root").alias("key")).distinct())
    return ends.groupBy("key").count().where("count > 1").isEmpty()


def connect(links: DataFrame) -> DataFrame:
    """The least ``root`` that each linked ``key`` reaches, by alternating large and small stars.

    Each step hangs neighbours on the least one among them, until only stars are left. Only sums per
    key are gathered, so a key may have any number of links.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("key"), F.least("a", "b").alias("root"))
                   .where("key != root").distinct(), "links")
    while not _are_stars(edges):
        edges = stored(_hang_on_least(edges), "links")
    return edges


def _hang_on_least(edges: DataFrame) -> DataFrame:
    """One step of ``connect``: a large star, then a small one."""
    both = edges.unionAll(edges.select(F.col("root").alias("key"), F.col("key").alias("root")))
    least = both.groupBy("key").agg(F.least(F.min("root"), "key").alias("least"))
    large = (both.where("root > key").join(least, "key").select(F.col("root").alias("key"), F.col("least").alias("root"))
             .where("key != root").distinct())
    down = large.groupBy("key").agg(F.min("root").alias("least"))
    small = large.join(down, "key")
    return down.select("key", F.col("least").alias("root")).unionAll(
        small.where("root != least").select(F.col("root").alias("key"), F.col("least").alias("root"))).distinct()


def _candidates(bands: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of each band's leader and the band's other texts.

    Each band draws its own leader. A band thus gives at most one pair per text, however many share it.
    """
    leaders = bands.groupBy("band").agg(F.min_by("key", F.xxhash64("band", "key")).alias("leader"))
    return (bands.join(leaders, "band").where("key != leader")
            .select(F.least("leader", "key").alias("a"), F.greatest("leader", "key").alias("b")).distinct())


def single_shingles(text: str) -> np.ndarray:
    """A hash for each occurrence of each shingle: texts share as many as the weight that they share."""
    values, times = shingles(text)
    occurrence = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return mix(np.repeat(values, times) ^ mix(occurrence.astype(np.uint64)))


def _count_shingles(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall to each of the ``COUNTERS``."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times = np.zeros(COUNTERS, np.int64)
        for rows in batches:
            for text in rows["text"]:
                np.add.at(times, single_shingles(text) % np.uint64(COUNTERS), 1)
        place = np.flatnonzero(times)
        yield pd.DataFrame({"place": place, "times": times[place]})

    found = texts.select("text").mapInPandas(count, "place int, times long").groupBy("place").agg(F.sum("times").alias("times"))
    rows, times = found.toPandas(), np.zeros(COUNTERS, np.int64)
    times[rows["place"]] = rows["times"]
    return times


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """The rarest shingles of every text, so many that near copies share one: ``key``, ``root``, ``size`` (all
    shingles of the text), ``shingle`` and its ``place`` in the order from rare to frequent."""
    shared = texts.sparkSession.sparkContext.broadcast(_count_shingles(texts))

    def start():
        def work(columns: dict[str, list]) -> dict:
            out: dict[str, list] = {"size": [], "rare": []}
            for text in columns["text"]:
                found = single_shingles(text)
                order = np.lexsort((found, shared.value[found % np.uint64(COUNTERS)]))
                least = int(np.ceil(SIMILARITY * len(found) - 1e-6))  # what a near copy shares at least
                out["size"].append(len(found))
                out["rare"].append(found[order[:len(found) - least + 1]].view(np.int64))
            return out

        return work

    rows = map_slices(texts.select("key", "root", "text"), start, "key long, root long, size long, rare array<long>")
    return rows.select("key", "root", "size", F.posexplode("rare").alias("place", "shingle"))


def _possible_pairs(rare: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups that share a rare shingle early enough to be near copies.

    Up to the first shingle that two texts share they have nothing in common, so they share at most
    what follows in either. The largest group of a shingle is only joined with the others, not with itself.
    """
    part = F.pmod(F.xxhash64("key"), F.ceil(F.col("texts") / JOINED_ROWS))
    one = (rare.where("root != main").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("texts") / JOINED_ROWS) - 1)))
           .select("shingle", "part", *(F.col(name).alias(f"{name}_a") for name in ("key", "root", "size", "place"))))
    other = rare.select("shingle", part.alias("part"), "main", "key", "root", "size", "place")
    most = F.least(F.col("size") - F.col("place"), F.col("size_a") - F.col("place_a"))
    least = (F.col("size") + F.col("size_a")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    return (one.join(other, ["shingle", "part"]).where("root != root_a and (root = main or key_a < key)").where(most >= least)
            .select(F.least("key_a", "key").alias("a"), F.greatest("key_a", "key").alias("b")).distinct())


def _blocks(rare: DataFrame) -> DataFrame:
    """A ``block`` for each text: texts with the same most frequent rare shingle, in parts of bounded size."""
    homes = rare.groupBy("key").agg(F.max_by("shingle", F.struct("texts", "shingle")).alias("home"), F.max("size").alias("size"))
    parts = homes.groupBy("home").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).alias("parts"))
    return homes.join(parts, "home").select("key", F.xxhash64("home", F.pmod(F.xxhash64("key"), "parts")).alias("block"))


def _verify_blocks(pairs: DataFrame, texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """As ``verify_pairs``, for many pairs of few texts: a text is sent once for each two blocks, not for each pair."""
    ship_package(texts.sparkSession)
    for name in "ab":
        pairs = pairs.join(blocks.select(F.col("key").alias(name), F.col("block").alias(f"block_{name}")), name)
    pairs = stored(pairs.select("a", "b", F.least("block_a", "block_b").alias("low"), F.greatest("block_a", "block_b").alias("high")), "pairs")
    asked = (pairs.select(F.col("low").alias("one"), F.col("high").alias("other"), F.explode(F.array("a", "b")).alias("key"))
             .distinct().join(texts.select("key", "text"), "key"))

    def compare(pairs: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        sets = [single_shingles(text) for text in texts["text"]]
        sizes = np.array([len(x) for x in sets], np.int64)
        starts = np.cumsum(sizes) - sizes
        _, names = np.unique(np.concatenate(sets), return_inverse=True)
        place = pd.Series(np.arange(len(texts)), texts["key"])
        pairs = pairs.sort_values("a")
        a, b = place[pairs["a"]].to_numpy(), place[pairs["b"]].to_numpy()
        has, shared = np.zeros(len(names), bool), np.empty(len(a), np.int64)
        cuts = np.flatnonzero(np.diff(a, prepend=-1, append=-1))
        for first, last in zip(cuts, cuts[1:]):
            own = names[starts[a[first]]:starts[a[first]] + sizes[a[first]]]
            has[own] = True
            shared[first:last] = [np.count_nonzero(has[names[starts[x]:starts[x] + sizes[x]]]) for x in b[first:last]]
            has[own] = False
        return pairs.loc[shared / (sizes[a] + sizes[b] - shared) >= SIMILARITY, ["a", "b"]]

    return pairs.groupBy("low", "high").cogroup(asked.groupBy("one", "other")).applyInPandas(compare, "a long, b long")


def _unsettled(texts: DataFrame, bands: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts whose bands still span several groups, with their ``root`` and ``crowds``, the two bands with most texts."""
    known = bands.join(roots, "key", "left").select("band", "key", F.coalesce("root", "key").alias("root"))
    wide = (known.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("texts"))
            .where("low != high").select("band", "texts"))
    crowds = known.join(wide, "band").groupBy("key", "root").agg(
        F.slice(F.sort_array(F.collect_set(F.struct("texts", "band")), asc=False), 1, 2)["band"].alias("crowds"))
    return stored(texts.join(crowds, "key"), "unsettled")


def _join_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Near copies ``a``, ``b`` that join all groups of a block which have any, one link for each two groups joined."""
    rows = rows.drop_duplicates("key", ignore_index=True)
    group = pd.factorize(rows["root"])[0]
    main, links = np.bincount(group).argmax(), []
    if (group != main).any():
        sets = [single_shingles(text) for text in rows["text"]]
        sizes = np.array([len(x) for x in sets], np.int64)
        starts = np.cumsum(sizes) - sizes
        _, names = np.unique(np.concatenate(sets), return_inverse=True)
        has = np.zeros(len(names), bool)
        for i in np.flatnonzero(group != main):
            if group[i] == main:  # joined since
                continue
            own = names[starts[i]:starts[i] + sizes[i]]
            has[own] = True
            shared = np.add.reduceat(has[names], starts, dtype=np.int64)
            has[own] = False
            alike = np.flatnonzero((shared / (sizes + sizes[i] - shared) >= SIMILARITY) & (group != group[i]))
            joined, first = np.unique(group[alike], return_index=True)
            links += [(i, j) for j in alike[first]]
            joined = np.append(joined, group[i])
            group[np.isin(group, joined)] = main if main in joined else group[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pd.DataFrame({"a": rows["key"].to_numpy()[a], "b": rows["key"].to_numpy()[b]})


def join_crowds(texts: DataFrame) -> DataFrame:
    """Near copies ``a``, ``b`` that join the groups of each crowd; ``texts`` has ``key``, ``root``, ``crowds`` and ``text``.

    A text takes part in two crowds, which joins families that lie in several. A large crowd is dealt to blocks. Some of its texts go to all of them, so that groups found in different
    blocks are joined too. Few links are left to find between groups, but some may be.
    """
    ship_package(texts.sparkSession)
    texts = texts.withColumn("crowd", F.explode("crowds"))
    parts = texts.groupBy("crowd").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum(F.length("text")) / CROWD_CHARACTERS)).alias("parts"))
    shared = F.pmod(F.xxhash64("key", F.lit("shared")), F.col("parts") * CROWD_SHARED) == 0
    part = F.when(shared, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("key"), "parts")))
    return (texts.join(parts, "crowd").select("crowd", F.explode(part).alias("part"), "key", "root", "text")
            .groupBy("crowd", "part").applyInPandas(_join_groups, "a long, b long"))


def find_other_links(texts: DataFrame) -> DataFrame:
    """All near copies ``a``, ``b`` of different groups among ``texts``: ``key``, ``root`` and ``text``."""
    rare = stored(_rare_shingles(texts), "shingles")
    groups = (rare.groupBy("shingle", "root").agg(F.count("*").alias("texts")).groupBy("shingle")
              .agg(F.max_by("root", "texts").alias("main"), F.sum("texts").alias("texts"), F.count("*").alias("groups")))
    rare = stored(rare.join(groups.where("groups > 1"), "shingle"), "shingles")
    return _verify_blocks(_possible_pairs(rare), texts, _blocks(rare))


def link_texts(texts: DataFrame, bands: DataFrame) -> DataFrame:
    """Groups of texts linked by near copies: ``key`` and ``root`` for texts with a link.

    Every band compares its texts with one leader, which links most near copies cheaply. Where bands still
    span several groups, crowds of texts join them block by block, so that a large family is one group before
    all texts of bands that even then span several groups are compared with all that can be near copies of them.
    """
    shared = bands.groupBy("band").count().where("count > 1").select("band")
    bands = stored(bands.join(shared, "band"), "bands")
    texts = stored(texts.join(bands.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]), "candidates")
    roots = connect(stored(verify_pairs(_candidates(bands), texts), "copies"))
    for find in (join_crowds, find_other_links):
        others = stored(find(_unsettled(texts, bands, roots)), "copies")
        roots = connect(roots.select(F.col("key").alias("a"), F.col("root").alias("b")).unionAll(others))
    return roots


def group_copies(docs: DataFrame) -> DataFrame:
    """The class of every document: ``key`` (see ``row_key``), ``doc_id`` and ``class_id``, the least key of its class.

    Equal texts share a class, as do texts linked by near copies. Only one of each set of
    equal texts is compared with others. Null texts are empty, and all empty texts are equal.
    Repeated rows repeat.
    """
    signed = stored(sign_texts(docs), "signatures")
    distinct = signed.groupBy("digest").agg(F.min("key").alias("first"), F.min_by("bands", "key").alias("bands"))
    texts = docs.select(row_key(docs).alias("key"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    bands = distinct.select(F.col("first").alias("key"), F.explode("bands").alias("band"))
    roots = link_texts(texts, bands)
    classes = (distinct.select("digest", "first").join(roots, F.col("first") == F.col("key"), "left")
               .select("digest", F.coalesce("root", "first").alias("class_id")))
    return signed.select("key", "doc_id", "digest").join(classes, "digest").select("key", "doc_id", "class_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The first document of every class; repeated rows stay once."""
    first = group_copies(docs).where("key = class_id").select(F.col("key").alias("_key")).distinct()
    rows = docs.select(row_key(docs).alias("_key"), F.struct("*").alias("_doc"))
    return (rows.join(first, "_key", "left_semi").dropDuplicates(["_key"])
            .select(*(F.col(f"_doc.`{name}`") for name in docs.columns)))


def group_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return group_copies(corpus_table(spark, data_dir, "documents")).select("doc_id", "class_id")
