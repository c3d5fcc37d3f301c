"""Vector codes and whitening against brute force, on small made-up rows."""

import hashlib

import numpy as np
import pytest

from wrenchbay.llm.vector_codes import decode_vectors, encode_vectors, fit_codebooks, nearest_entries, vector_code_figures
from wrenchbay.llm.whitening import product_sums, whitened_components

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [None, [None] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31]


def _rows(n=400, width=32, seed=1):
    pick = np.random.default_rng(seed)
    x = pick.standard_normal((n, width)).astype(np.float32) * 0.2
    x[n // 2: n // 2 + 40] = x[3]  # copies
    x[:, 0] = np.round(x[:, 0], 1)
    rows = [(i * 3, v.tolist(), None if i % 7 == 0 else i % 5) for i, v in enumerate(x)]
    return x, rows + [(10_000 + i, v, 1) for i, v in enumerate(ODD)]


def _codes_one_by_one(x, labels, parts=16, entries=64, rounds=2):
    """The same coding with plain loops over whole distance tables."""
    x = np.floor(x.astype(np.float64) * 256).astype(np.int64)
    each = x.shape[1] // parts
    code, error, books = np.zeros((len(x), parts), dtype=int), np.zeros(len(x), dtype=int), []
    for p in range(parts):
        part = x[:, p * each: (p + 1) * each]
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            far = ((part[:, None, :] - book[None]) ** 2).sum(axis=2)
            near = far.argmin(axis=1)
            if turn < rounds:
                for e in range(len(book)):
                    if (near == e).any():
                        book[e] = part[near == e].sum(axis=0) // (near == e).sum()
        code[:, p], books = near, books + [book]
        error += far.min(axis=1)
    text = ",".join(str(v) for book in books for entry in book for v in entry)
    per_label = {k: sum(int(e) for e, own in zip(error, labels) if own == k) for k in set(labels)}
    return ["".join(f"{c:02x}" for c in row) for row in code], error, per_label, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n", [400, 20])
def test_codes_equal_brute_force(spark, n):
    x, rows = _rows(n)
    got = {r.vec_id: r for r in vector_code_figures(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    code, error, per_label, digest = _codes_one_by_one(x, [r[2] for r in rows[:n]])
    assert len(got) == n
    for i in range(n):
        label = rows[i][2]
        assert (got[i * 3].code, got[i * 3].error, got[i * 3].label_error, got[i * 3].codebooks_sha256) == (
            code[i], error[i], per_label[label], digest)


def test_large_branches_of_the_trie_are_walked_alike():
    pick = np.random.default_rng(2)
    leaves = np.unique(pick.integers(-4, 5, (60_000, 6)), axis=0)
    book = pick.integers(-4, 5, (64, 6))
    entry, distance = nearest_entries(leaves, book)
    far = ((leaves[:, None] - book[None]) ** 2).sum(axis=2)
    assert len(leaves) > 20_000 and (entry == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_vectors_of_other_lengths_repeated_ids_and_empty_tables(spark):
    rows = [(1, [0.5] * 5, 1), (1, [0.5] * 5, 1), (None, [0.25] * 5, 1), (2, [1.0] * 32, None), (3, [], 2), (4, [1e30] * 5, 2)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS code", "2 AS width", "3 AS error")
    books = fit_codebooks(table)
    coded = decode_vectors(encode_vectors(table.drop("code", "width", "error"), books), books).collect()
    assert sorted(map(len, (r.decoded for r in coded))) == [0, 5, 5, 5, 5, 32]
    assert all(r.error == 0 for r in coded) and [0.25] * 5 in [r.decoded for r in coded]
    assert vector_code_figures(table).count() == 6
    assert vector_code_figures(table.limit(0)).count() == 0
    assert whitened_components(table).count() == 4 * 5
    assert whitened_components(table.limit(0)).count() == 0


def test_product_sums_are_exact():
    x = np.random.default_rng(3).integers(-(1 << 24), 1 << 24, (999, 7))
    x[:, 2] = 5
    assert (product_sums(x) == x.T.astype(object) @ x.astype(object)).all()


def test_whitened_vectors_have_unit_variance_over_distinct_vectors(spark):
    x, rows = _rows()
    x = np.floor(x.astype(np.float64) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    got = whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == 4 * len(x)
    by_place = {(r.vec_id // 3, r.component): r for r in got}
    assert {r.n for r in got} == {n} and all(r.identity_error < 1e-9 for r in got)
    for i in range(len(x)):
        assert by_place[i, 1].deviation == int(((n * x[i] - sums) ** 2).sum())
    for k in range(4):
        assert by_place[0, k + 1].explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
    first = [int(np.flatnonzero((x == d).all(axis=1))[0]) for d in distinct]
    w = np.array([[by_place[i, k + 1].whitened for k in range(4)] for i in first])
    assert np.abs(w.T @ w / n - np.eye(4)).max() < 1e-9 and np.abs(w.mean(axis=0)).max() < 1e-9
