"""Near copies, packing and archives against plain definitions over small rows. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import combinations

import pytest

from vaultframe.llm import near_copies, packing, web_archive


def shingles(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_classes_equal_links_of_all_pairs(spark):
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = ["", None, "one", "one", " one ", "one two three four", "a b " * 100, "a b " * 110]
    for _ in range(25):  # families with ever more changed words, so that many pairs lie near the threshold
        text = draw.choices(vocabulary, k=draw.randint(20, 200))
        for _ in range(6):
            texts.append(" ".join(text))
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
    sets = [shingles(text or "") for text in texts]
    group = list(range(len(texts)))

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    near = 0
    for a, b in combinations(range(len(texts)), 2):
        shared, total = (sets[a] & sets[b]).total(), (sets[a] | sets[b]).total()
        if (texts[a] or "") == (texts[b] or "") or total and shared >= 0.8 * total:
            near += 1
            group[root(a)] = root(b)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found: dict = {}
    for row in near_copies.group_copies(docs).collect():
        found.setdefault(row.class_id, set()).add(row.doc_id)
    want: dict = {}
    for i in range(len(texts)):
        want.setdefault(root(i), set()).add(i)
    assert near > 100 and sorted(map(sorted, found.values())) == sorted(map(sorted, want.values()))


def test_a_family_near_the_threshold_is_joined_before_its_pairs_are_compared(spark, monkeypatch):
    draw, compared, texts = random.Random(5), [], []
    for i in range(300):  # most pairs lie just below the threshold, but chains of links join all texts
        text = [f"w{i}" for i in range(200)]
        for place in draw.sample(range(40), 3):
            text[place * 5] = f"x{place}-{draw.randrange(4)}"
        texts.append((i, " ".join(text)))

    def verify(pairs, *more):
        compared.append(pairs.count())
        return verify_blocks(pairs, *more)

    verify_blocks = near_copies._verify_blocks
    monkeypatch.setattr(near_copies, "_verify_blocks", verify)
    table = spark.createDataFrame(texts, "key long, text string")
    roots = near_copies.link_texts(table, table.selectExpr("key", "7L as band")).collect()
    assert sorted(row.key for row in roots) == list(range(1, 300)) and {row.root for row in roots} == {0}
    assert sum(compared) < len(texts)


def least_sequences(lengths: tuple[int, ...], capacity: int) -> int:
    """Try every way to fill the sequence that holds the longest piece."""
    @cache
    def fewest(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        first, others, best = left[0], left[1:], len(left)
        for size in range(len(others) + 1):
            for chosen in set(combinations(others, size)):
                if first + sum(chosen) <= capacity:
                    best = min(best, 1 + fewest(tuple(sorted((Counter(others) - Counter(chosen)).elements(), reverse=True))))
        return best

    return fewest(tuple(sorted(lengths, reverse=True)))


def test_small_sets_take_the_fewest_sequences():
    draw, more = random.Random(3), 0
    for _ in range(300):
        lengths = tuple(draw.randint(1, 20) for _ in range(draw.randint(1, 9)))
        used, least = packing.lay_out(dict(Counter(lengths)), 20).sequences, least_sequences(lengths, 20)
        assert least <= used <= least + 1, lengths
        more += used > least
    assert more <= 3  # best fit is not exact, but seldom one sequence off


@pytest.mark.parametrize("rows", [0, 60])
def test_the_largest_id_responds_for_equal_payloads(spark, tmp_path, rows):
    draw = random.Random(2)
    pages = [(i, f"http://h{i % 7}.example/{i}", draw.choice([None, "", "é", "<p>a</p>", f"only {i}"])) for i in range(rows)]
    folder = str(tmp_path / "archives")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2024-05-01T00:00:00Z")
    found = {row.page_id: row for row in web_archive.capture_history(web_archive.index_archives(spark, folder)).collect()}
    last = {html or "": i for i, _, html in pages}
    assert len(found) == rows
    for i, _, html in pages:
        responds = last[html or ""]
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if responds == i else ("revisit", responds))
        assert found[i].payload_bytes == len((html or "").encode())
        assert found[i].payload_digest == web_archive.payload_digest((html or "").encode())
