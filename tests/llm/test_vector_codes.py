"""Vector codes against k-means that compares every part with every entry. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from vaultframe.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def nearest(points: np.ndarray, books: np.ndarray) -> np.ndarray:
    return ((points[:, :, :, None] - books[:, :, None]) ** 2).sum(axis=0).argmin(axis=2)


@pytest.mark.parametrize("n, m, width, spread", [(1, 1, 4, 50), (3, 2, 1, 3), (9, 3, 70, 9), (100, 5, 4, 1), (3000, 64, 4, 25), (700, 33, 3, 5)])
def test_trees_assign_as_comparing_all(n, m, width, spread):
    points = np.floor(np.random.default_rng(n).normal(0, spread, (width, 6, n))).astype(np.int64)
    points[:, :, n // 2:n // 2 + n // 4] = points[:, :, :1]  # a common vector
    books = points[:, :, :m].copy()
    codes, sums, counts = vector_codes.assign(points, books)
    expected = nearest(points, books)
    assert (codes == expected).all()
    for part in range(6):
        assert (counts[part] == np.bincount(expected[part], minlength=m)).all()
        assert all((sums[i, part] == np.bincount(expected[part], points[i, part], m)).all() for i in range(width))


def test_codes_equal_plain_rounds_whatever_the_partitions(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(0, 0.2, (150, 10)).astype(np.float32)
    vectors[100:] = vectors[0]
    rows = [(i * 3, vectors[i].tolist(), None if i % 3 else i % 2, "x") for i in range(150)]
    odd = [(1, None, 1, None), (2, [], 1, None), (4, [float("nan")] * 10, 1, None), (5, [None] * 10, 1, None),
           (7, [float("-inf")] * 10, 1, None), (8, [0.5] * 9, 1, None), rows[5], (None, [1e30] * 10, None, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    kept = [*rows[:6], rows[5], *rows[6:], odd[-1]]
    whole = np.clip(np.floor(np.array([row[1] for row in kept]) * 256), -(1 << 24), 1 << 24).astype(np.int64)
    points = np.pad(whole, ((0, 0), (0, 2))).reshape(-1, 4, 3).transpose(2, 1, 0)
    books = points[:, :, :8].copy()
    for _ in range(2):
        codes = nearest(points, books)
        for part, entry in np.ndindex(4, 8):
            mine = points[:, part, codes[part] == entry]
            if mine.size:
                books[:, part, entry] = mine.sum(axis=1) // mine.shape[1]
    codes = nearest(points, books)
    error = ((points - np.take_along_axis(books, codes[None], 2)) ** 2).sum(axis=(0, 1))
    expected = sorted((str(row[0]), row[2], bytes(code), int(e)) for row, code, e in zip(kept, codes.T.astype(np.uint8), error))
    for parts in (1, 7):
        found, length = vector_codes.fit_codebooks(table.repartition(parts), 4, 8)
        assert length == 10 and (found == books).all()
        coded = vector_codes.encode_vectors(table.repartition(parts), found, length)
        key = sorted((str(r.vec_id), r.label, bytes(r.codes), r.error) for r in coded.collect())
        assert sorted(map(str, key)) == sorted(map(str, expected))
    decoded = {r.vec_id: r.embedding for r in vector_codes.decode_codes(coded, found, length).collect()}
    assert len(decoded[0]) == 10 and abs(decoded[0][0] - vectors[0][0]) < 0.1


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    books, length = vector_codes.fit_codebooks(nothing)
    assert length == 0 and vector_codes.encode_vectors(nothing, books, length).count() == 0
