"""Corpus operators against brute force, round trips and hand-made cases. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from vaultframe.llm import (byte_pairs, identifiers, near_copies, packing, quality_rules, repeats, search, sharding,
                            suffixes, toxicity, web_archive)
from vaultframe.llm.tables import row_key

SCHEMA = "doc_id long, text string, lang string, key string, score double"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, odd characters, nulls, repeated rows and clashing columns."""
    base, shared = words(300, 1), " ".join(words(60, 2))
    near = [*base[:150], "changed", *base[151:]]
    texts = [" ".join(base), " ".join(base), " ".join(near), shared + " " + " ".join(words(80, 3)),
             " ".join(words(90, 4)) + "\n" + shared, "", None, "é " * 400, "x" * 5000, "short", "a  b \n c  d",
             "<|endoftext|> it's 12345 fine", " ".join(words(4000, 5))]
    rows = [(i, text, None, "k", 1.0) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, "no id here", None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_codec_equals_library_and_decodes_to_the_text(docs, nothing):
    ranks = byte_pairs.rank_file("byte_bpe_multi_50k.tiktoken")
    encode = byte_pairs.encoding(ranks).encode_ordinary
    texts = Counter((row.doc_id, row.text or "") for row in docs.collect())
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert Counter((row.doc_id, bytes(row.decoded).decode()) for row in decoded) == texts
    assert all(row.ids == encode(bytes(row.decoded).decode()) for row in decoded)
    assert byte_pairs.encode_texts(nothing, ranks).count() == 0


def test_safe_parts_encode_as_the_whole():
    encode = byte_pairs.encoding(byte_pairs.rank_file("byte_bpe_50k.tiktoken")).encode_ordinary
    text = " ".join(words(500, 6)) + "  two   blanks \n\n it's done " * 20
    parts = list(byte_pairs.safe_parts(text, 50))
    assert len(parts) > 10 and "".join(parts) == text
    assert sum(map(encode, parts), []) == encode(text)


def test_pieces_hold_the_tokens_of_the_json_tokenizer(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encoding = byte_pairs.encoding(byte_pairs.rank_file("byte_bpe_50k.tiktoken"))
    known = packing.WordIds(encoding.encode_ordinary)
    for row in docs.collect():
        ids = np.frombuffer(packing.packed_ids(row.text or "", encoding.encode_ordinary, known), "<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids


def test_packed_sequences_have_no_gaps(docs, nothing):
    ranks = byte_pairs.rank_file("byte_bpe_50k.tiktoken")
    rows = packing.pack_texts(docs, ranks, 256).collect()
    by_sequence: dict[int, list] = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_texts(nothing, ranks, 256).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_layout_places_all_and_is_near_the_bound(seed):
    draw = random.Random(seed)
    counts = Counter(draw.randint(1, 100) for _ in range(draw.choice([3, 50, 2000])))
    layout = packing.lay_out(dict(counts), 100)
    placed, used = Counter(), Counter()
    for length, first, n, sequence, offset in layout.runs:
        assert first == placed[length]
        placed[length] += n
        for i in range(n):
            used[sequence + i] += length
    assert placed == counts and max(used.values()) <= 100 and len(used) == layout.sequences
    assert layout.sequences <= 1.25 * sum(k * n for k, n in counts.items()) / 100 + 2


def test_suffix_order_equals_sorting():
    draw = random.Random(3)
    for _ in range(300):
        symbols = [draw.randint(1, draw.choice([1, 2, 9])) for _ in range(draw.randint(0, 40))] + [0]
        assert suffixes.suffix_order(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_repeats_equal_brute_force(docs, nothing):
    texts = [(row.doc_id, (row.text or "").encode()) for row in docs.collect()]
    windows = Counter(text[i:i + 200] for _, text in texts for i in range(len(text) - 199))
    expected = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if windows[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        expected[doc_id, np.frombuffer(text, np.uint8)[~gone].tobytes()] += 1
    found = Counter((row.doc_id, bytes(row.kept)) for row in repeats.cut_repeats(docs).collect())
    assert found == expected
    assert repeats.cut_repeats(nothing).count() == 0
    assert repeats.drop_repeats(docs).columns == docs.columns


def test_common_line_is_compared_in_many_tasks(spark):
    """A line of 150 bytes between different texts, some of which share more than the line."""
    line, texts = " ".join(words(40, 9))[:150], []
    for i in range(60):
        texts.append(" ".join(words(60, 200 + i)) + line + " ".join(words(60, 300 + i // 2 if i < 20 else 300 + i)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = repeats._meet(repeats._announce(table.selectExpr("doc_id as key", "text"), 16), 10)
    left = runs.where("open and not crowded").groupBy("anchor").count().agg({"count": "max"}).first()[0]
    assert runs.where("crowded").count() > 10 and (left or 0) <= 10

    number = {row.key: row.doc_id for row in table.select("doc_id", row_key(table).alias("key")).collect()}

    def starts(crowd: int) -> set:
        return {(number[row.key], run.start + i) for row in repeats.find_repeats(table, crowd).collect()
                for run in row.runs for i in range(run.windows)}

    windows = Counter(text[i:i + 200] for text in texts for i in range(len(text) - 199))
    expected = {(key, i) for key, text in enumerate(texts) for i in range(len(text) - 199) if windows[text[i:i + 200]] > 1}
    assert expected and starts(10) == starts(1000) == expected


def test_near_copies_share_a_class(docs, nothing):
    classes = {row.doc_id: row.class_id for row in near_copies.group_copies(docs).collect()}
    assert classes[0] == classes[1] == classes[2] and classes[5] == classes[6]
    assert len({classes[i] for i in (0, 3, 4, 5, 7, 8, 9, 10, 11, 12)}) == 10
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(classes.values()))
    assert near_copies.group_copies(nothing).count() == 0


def test_near_copies_in_a_crowded_band_are_all_linked(spark):
    """Twenty pairs of near copies share one band; most texts resemble no leader."""
    texts = []
    for i in range(20):
        text = words(100, 100 + i)
        texts += [" ".join(text), " ".join([*text[:50], "changed", *text[51:]])]
    table = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    roots = near_copies.link_texts(table, table.selectExpr("key", "7L as band")).collect()
    assert {row.key: row.root for row in roots} == {i: i - 1 for i in range(1, 40, 2)}


def test_signatures_estimate_weighted_similarity():
    one = (np.arange(1, 300, dtype=np.uint64), np.tile([1, 5, 2], 100)[:299])
    other = (np.arange(60, 360, dtype=np.uint64), np.tile([3, 2, 2], 100))
    exact, found = near_copies.similarity(one, other), []
    for salt in range(60):
        a, b = near_copies.signatures([(near_copies.mix(x, salt), w) for x, w in (one, other)])
        found.append((a == b).mean())
    assert abs(np.mean(found) - exact) < 0.03


def test_linked_keys_reach_their_least_one_and_stars_stay(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(near_copies, "_hang_on_least", lambda edges, run=near_copies._hang_on_least: steps.append(1) or run(edges))
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(20)] + [(draw.randrange(100, 200), draw.randrange(100, 200)) for _ in range(60)]
    root = {key: key for link in links for key in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    stars = near_copies.connect(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, stars.collect())) == sorted((a, b) for a, b in root.items() if a != b)
    assert steps
    steps.clear()
    again = near_copies.connect(stars.selectExpr("key as a", "root as b"))
    assert sorted(again.collect()) == sorted(stars.collect()) and not steps


def test_search_equals_brute_force(docs, nothing):
    check_search(docs)
    assert search.search_texts(nothing, nothing).count() == 0


def test_search_of_many_shards_leaves_out_no_match(spark):
    """Few words in many texts: close scores, ties and copies in different shards."""
    vocabulary, draw = words(60, 6), random.Random(7)
    texts = [" ".join(draw.choices(vocabulary, range(60), k=draw.randint(1, 60))) for _ in range(250)]
    rows = [(i, text, None, None, None) for i, text in enumerate(texts + texts[:50])]
    check_search(spark.createDataFrame(rows, SCHEMA).repartition(12, "doc_id"))


def test_search_reads_each_shard_once_for_thousands_of_queries(spark, monkeypatch):
    """The index is searched in two parts, early and late shards, however many queries there are."""
    searched = []
    monkeypatch.setattr(search, "_search_shards", lambda index, *rest, run=search._search_shards: searched.append(1) or run(index, *rest))
    docs = spark.range(2500).selectExpr("id as doc_id", "concat('w', id % 50, ' x', id % 7) as text")
    assert search.search_texts(docs, docs, 1).count() == 2500
    assert len(searched) == 2


def check_search(docs):
    texts = {row.doc_id: Counter((row.text or "").lower().encode().translate(search._SPACES).split())
             for row in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()}
    docs = docs.dropDuplicates(["doc_id"])
    size = {i: sum(text.values()) for i, text in texts.items()}
    mean, has = sum(size.values()) / len(size), Counter(term for text in texts.values() for term in text)
    found: dict[int, list] = {}
    for row in search.search_texts(docs, docs, 3).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.doc_id, round(row.score, 6)))
    for query, terms in texts.items():
        scores = {i: sum(n * math.log(1 + (len(texts) - has[t] + 0.5) / (has[t] + 0.5)) * text[t] * 2.2
                         / (text[t] + 1.2 * (0.25 + 0.75 * size[i] / mean)) for t, n in terms.items() if t in text)
                  for i, text in texts.items()}
        best = sorted(((i, round(s, 6)) for i, s in scores.items() if s), key=lambda x: (-x[1], x[0]))[:3]
        assert found.get(query, []) == best


def test_quality_measures_and_cascade(docs):
    text = "a b c\nx y\na b c\n\n  \nx  y # é"
    m = quality_rules.measure(text)
    assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"]) == (12, 12, 1, 1)
    assert m["n_repeat_words"] == sum(any(
        Counter(zip(w, w[1:], w[2:]))[tuple(w[j:j + 3])] > 1 for j in range(max(0, i - 2), min(i, len(w) - 3) + 1))
        for w in [text.split()] for i in range(12))
    order = list(quality_rules.RULES)
    one, other = (quality_rules.apply_rules(docs, names).select("doc_id", "kept").orderBy("doc_id", "kept").collect()
                  for names in (order, order[::-1]))
    assert one == other


@pytest.fixture(scope="module")
def confusable(spark):
    """Rows that share an id but not a text, rows without an id or a text, and document 42. The address is invented."""
    long = " ".join(words(100, 77))
    texts = [(7, "write to ann@post.example"), (7, long), (7, None), (None, None), (None, ""), (42, "ask bob@post.example " + long), (None, long)]
    return spark.createDataFrame([(i, text, "de", "k", 1.0) for i, text in texts], SCHEMA)


def test_rows_are_not_confused_by_their_ids(confusable):
    cut = Counter((row.doc_id, bytes(row.kept).decode()) for row in repeats.cut_repeats(confusable).collect())
    assert cut == Counter([(7, "write to ann@post.example"), (7, ""), (7, ""), (None, ""), (None, ""), (42, "ask bob@post.example"), (None, "")]) or \
        cut[42, "ask bob@post.example "] == 1 and sum(cut.values()) == 7
    found = {(row.doc_id, row.spans) for row in identifiers.list_identifiers(confusable).collect()}
    assert found == {(7, "email:9:25"), (7, ""), (None, ""), (42, "email:4:20")}
    kept = near_copies.keep_one_of_each(confusable).collect()
    assert len(kept) == 3 and {row.text for row in kept} >= {"write to ann@post.example"}
    masked = Counter((row.doc_id, (row.text or "")[:14]) for row in identifiers.mask_identifiers(confusable).collect())
    assert masked[7, "write to [EMAI"] == masked[42, "ask [EMAIL] " + words(100, 77)[0][:2]] == 1 and sum(masked.values()) == 7


def test_toxic_sentence_is_learnt_from_labels_of_texts(spark):
    rows = [(i, ". ".join(" ".join(words(6, 10 * i + j)) for j in range(5)) + (". you vile grobnik" if i % 4 == 0 else ""),
             int(i % 4 == 0)) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_on_labels(table.select("doc_id", "text"), table.where("doc_id < 160").select("doc_id", "toxic"))
    scored = toxicity.score_texts(table, model).join(table, "doc_id").where("doc_id >= 160").collect()
    assert sum((row.score >= 0.5) == row.toxic for row in scored) >= 76
    assert all("grobnik" in row.text[row.start:row.end] for row in scored if row.toxic and row.score >= 0.5)

    clean = [row.text for row in table.where("toxic = 0").collect()]
    odd = spark.createDataFrame([(901, ". ".join(clean * 200)), (902, None), (903, ""), (904, "!!! . .")], "doc_id long, text string")
    assert all(row.score < 0.5 for row in toxicity.score_texts(odd, model).collect())
    kept = toxicity.keep_clean(table.select("doc_id", "text").unionAll(odd), table.select("doc_id", "toxic"))
    assert kept.where("doc_id > 900").count() == 4 and kept.count() < 200
    nothing = table.limit(0)
    assert toxicity.score_texts(nothing, toxicity.fit_on_labels(nothing, nothing)).count() == 0


def test_drawn_texts_are_bounded_by_number_and_characters(spark):
    rows = [(i, "x" * (1 + i % 3), i % 2) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    drawn = toxicity.draw_texts(table, table, 20, 25).collect()
    for toxic in (True, False):
        size = [len(row.text) for row in drawn if row.toxic == toxic]
        assert 20 < sum(size) <= 25 and len(size) <= 20


def test_shards_keep_equal_texts_together(docs, nothing):
    rows = sharding.assign_shards(docs, 4).collect()
    assert len(rows) == docs.count()
    slots: dict[int, list] = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len({row.shard for row in rows if row.doc_id in (0, 1)}) == 1
    assert len({row.shard for row in rows if row.size == 1}) == 1  # null and empty texts
    many = docs.sparkSession.createDataFrame([(i, "x" * (i * 37 % 997)) for i in range(2000)], "doc_id long, text string")
    sizes = Counter()
    for row in sharding.assign_shards(many, 8).collect():
        sizes[row.shard] += row.size
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 8
    assert sharding.assign_shards(nothing, 4).count() == 0


def test_identifiers_equal_plain_patterns(spark, nothing):
    # Invented addresses and numbers.
    texts = ["mail a.b@c-d.example.org. or x@y", "10.0.0.1.2.3.4.5 and 999.1.1.1", "4111 1111-1111 1111, 4111111111111112",
             "+1 (555) 010-9999 x", "1 2 " * 4000, "a." * 3000 + "@b" + ".c" * 3000, "p@q.r_s@t.u", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in identifiers.list_identifiers(table).collect()}
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for doc_id, text in enumerate(texts):
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if kind != "ip" or max(map(int, m[0].split("."))) < 256]
        if doc_id == 2:
            spans = [(0, 0, "card:0:19")]
        assert found[doc_id].base_sha256 == hashlib.sha256(",".join(x[2] for x in sorted(spans)).encode()).hexdigest()
    masked = {row.doc_id: row.text for row in identifiers.mask_identifiers(table).collect()}
    assert masked[3] == "[PHONE] x" and masked[7] is None and masked[8] == ""
    assert identifiers.list_identifiers(nothing).count() == 0


def test_archives_keep_payloads_once(spark, tmp_path):
    pages = [(1, "http://b.example/x", "same"), (2, "https://www.a.example/", "same"), (3, None, None), (4, "http://a.example/é", "é"),
             (None, "http://c.example", "same")]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"), "2024-05-01T00:00:00Z")
    rows = web_archive.capture_history(web_archive.index_archives(spark, str(tmp_path / "w"))).collect()
    found = {row.page_id: row for row in rows}
    assert len(rows) == 5 and found[1].refers_to == 2 and found[2].record_type == found[None].record_type == "response"
    assert found[3].payload_bytes == 0 and found[1].payload_digest == web_archive.payload_digest(b"same")
    assert [row.url_key for row in rows] == sorted(row.url_key for row in rows)


def test_merging_runs_equals_sorting():
    draw = random.Random(5)
    for n in range(9):
        runs = [sorted((draw.choice("abc"), "", i, str(run), 0) for i in range(draw.randint(0, 9))) for run in range(n)]
        assert list(web_archive.merge_runs([iter(run) for run in runs])) == sorted(sum(runs, []))
