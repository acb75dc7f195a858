import hashlib

import numpy as np
import pytest

from tokenlake.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(vectors):
    """(codes, errors, codebooks) by comparing every part with every entry."""
    x = np.floor(np.array([vectors[i] for i in sorted(vectors)], np.float32).astype(float) * 256).astype(int)
    x = x.reshape(len(x), 16, -1)
    books = x[:64].copy()
    for turn in range(3):
        far = ((x[:, None] - books) ** 2).sum(-1)
        code = far.argmin(1)
        if turn < 2:
            for part in range(16):
                for entry in set(code[:, part]):
                    books[entry, part] = np.floor(x[code[:, part] == entry, part].sum(0) / (code[:, part] == entry).sum())
    return code, far.min(1).sum(1), books.swapaxes(0, 1)


@pytest.mark.parametrize("scale", [1, 40])
def test_nearest_entries_equals_full_search(scale):
    draw = np.random.default_rng(scale)
    x, book = draw.integers(-3 * scale, 3 * scale, (3000, 3)), draw.integers(-3 * scale, 3 * scale, (50, 3))
    far = ((x[:, None] - book) ** 2).sum(-1)
    for guess in (np.zeros(len(x), int), draw.integers(0, 50, len(x)), far.argmin(1)):
        best, distance = V.nearest_entries(x, book, guess)
        assert (best == far.argmin(1)).all() and (distance == far.min(1)).all()


@pytest.mark.parametrize("n", [500, 20])
def test_codes_equal_full_search(spark, tmp_path, n):
    draw = np.random.default_rng(5)
    vectors = {int(i): draw.normal(size=32).tolist() for i in draw.permutation(3 * n)[:n]}
    rows = [(i, v, i % 3 or None) for i, v in vectors.items()]
    # Made-up faulty vectors; all of them are left out.
    odd = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [1.0] * 16, [1e30] * 32]
    spark.createDataFrame(rows + [(-1 - i, v, 1) for i, v in enumerate(odd)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = V.compress_embeddings(spark, str(tmp_path)).orderBy("vec_id").collect()
    code, error, books = by_hand(vectors)
    ids = sorted(vectors)
    assert [r.vec_id for r in got] == ids
    assert [r.code for r in got] == [bytes(c.tolist()).hex() for c in code]
    assert [r.error for r in got] == error.tolist()
    totals = {label: sum(int(e) for i, e in zip(ids, error) if (i % 3 or None) == label) for label in (1, 2, None)}
    assert all(r.label_error == totals[r.vec_id % 3 or None] for r in got)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(i, [float(i)] * 16, "x", "y", 3) for i in [2, 2, 1, 1, 1]]
    got, books = V.compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>, v string, code string, error int"), ["vec_id"])
    assert books.shape == (16, 2, 1)
    assert sorted((r.vec_id, r.code[0], r.error) for r in got.collect()) == [(1, 0, 0)] * 3 + [(2, 1, 0)] * 2


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [], 1)]])
def test_nothing_to_encode(spark, rows):
    got, books = V.compress(spark.createDataFrame(rows, SCHEMA), ["vec_id", "label"])
    assert got.collect() == [] and books.size == 0


def test_uneven_parts_are_refused(spark):
    with pytest.raises(ValueError, match="17 components"):
        V.compress(spark.createDataFrame([(1, [0.5] * 17, 1)], SCHEMA), ["vec_id"])
