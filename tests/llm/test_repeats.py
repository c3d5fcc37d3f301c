"""Removal of repeated passages against brute force, on small made-up rows."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from wrenchbay.llm import repeats


def _one_by_one(rows, length=50):
    """(n_bytes, n_removed, n_spans, kept digest) per row, from a table of all windows."""
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first[data[i: i + length]] = min(first.get(data[i: i + length], doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for i in range(len(data) - length + 1):
            if first[data[i: i + length]] < doc_id:
                gone[i: i + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), int(gone.sum()), int((np.diff(np.r_[False, gone].astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def _rows(seed=1):
    pick = random.Random(seed)
    words = ["lorem", "ipsum", "été", "漢字", "the", "of", "a", "consectetur"]
    prose = lambda n: " ".join(pick.choice(words) + str(pick.randrange(50)) for _ in range(n))
    shared = [prose(30) for _ in range(4)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 51, "ab" * 300, "ba" * 200, "x" * 5_000]
    for i in range(150):
        text = prose(pick.randrange(5, 60))
        if i % 2:
            passage = pick.choice(shared)
            cut = pick.randrange(0, 60)
            text += passage[cut:] + prose(3) + passage[: 200 - cut]
        texts += [text] * (1 + (i % 50 == 0) * 5)
    order = list(range(len(texts)))
    pick.shuffle(order)
    return [(order[i] * 7, t) for i, t in enumerate(texts)]


def _figures(spark, rows, sizes=repeats.Sizes()):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS part", "3 AS mark").repartition(3)
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.repeat_figures(docs, sizes).collect())


def test_removed_bytes_equal_brute_force(spark):
    rows = _rows()
    assert _figures(spark, rows) == sorted(_one_by_one(rows))


def test_common_names_and_small_parts_change_nothing(spark):
    rows = _rows(2)
    assert _figures(spark, rows, repeats.Sizes(pack=4_000, slice=700, part=5_000, sampled=1, common=20)) == sorted(_one_by_one(rows))


def test_repeated_ids_missing_ids_and_empty_tables(spark):
    text, other = "made up " * 20, "another text " * 20
    rows = [(5, text), (5, text), (5, other), (7, other), (None, text), (None, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeats.repeat_figures(docs).collect())
    assert got == [(0, 5, 0), (0, 160, 160), (5, 160, 0), (5, 160, 0), (5, 260, 0), (7, 260, 260)]
    assert repeats.repeat_figures(docs.limit(0)).count() == 0


def test_texts_of_a_batch_are_copied_in_small_parts():
    batch = pa.RecordBatch.from_pydict({"text": [str(i) for i in range(1_000)]})
    parts = list(repeats._small_batches([batch, batch.slice(0, 0), batch.slice(0, 3)]))
    assert max(p.num_rows for p in parts) <= 256
    assert [t for p in parts for t in p.column(0).to_pylist()] == [str(i) for i in [*range(1_000), 0, 1, 2]]


@pytest.mark.parametrize("collide", [False, True])
def test_windows_that_share_a_hash_are_told_apart(monkeypatch, collide):
    if collide:
        monkeypatch.setattr(repeats, "_window_hashes", lambda text, at, length: np.zeros(len(at), dtype=np.uint64))
    data = np.random.default_rng(1).integers(0, 2, 4_000).astype(np.uint8)
    data[2_000: 2_900] = data[100: 1_000]
    text, at = np.r_[data, np.zeros(8, dtype=np.uint8)], np.arange(3_951)
    owner = at // 1_500
    got = repeats.earlier_matches(text, at, owner, np.r_[0, data[:3_950]])
    first = {}
    for i in at:
        first.setdefault(data[i: i + 50].tobytes(), owner[i])
    assert got.tolist() == [first[data[i: i + 50].tobytes()] < owner[i] for i in at]
