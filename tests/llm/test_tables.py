"""Web archive and embeddings against brute force, on small made-up rows."""

import base64
import hashlib

import numpy as np

from wrenchbay.llm.archive import read_records, record_figures, write_archive, write_warc_files
from wrenchbay.llm.near_text import merge_labels
from wrenchbay.llm.near_vectors import cell_rule, colliding_pairs, collision_rule, furthest_cells, near_vector_groups


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>a</p>", "<p>é\r\n\r\nWARC/1.1</p>", None, "", "<p>a</p>", "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    write_archive(pages, f"{tmp_path}/a")
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == 3
    records = read_records(spark, f"{tmp_path}/a")
    got = {r.page_id: r for r in record_figures(records).collect()}
    last = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if last[h or ""] == i else ("revisit", last[h or ""]))
    write_warc_files(records, f"{tmp_path}/warc")
    written = b"".join(p.read_bytes() for p in (tmp_path / "warc").glob("part-*"))
    assert written.count(b"WARC-Record-ID") == len(html)
    write_archive(pages.limit(0), f"{tmp_path}/none")
    assert read_records(spark, f"{tmp_path}/none").count() == 0


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    write_archive(pages, f"{tmp_path}/a", min_bytes=3)
    assert {r.record_type for r in record_figures(read_records(spark, f"{tmp_path}/a")).collect()} == {"response"}


def test_near_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(1)
    base = pick.standard_normal((300, 16))
    near = np.repeat(base[:20], 12, axis=0) + 0.05 * pick.standard_normal((240, 16))
    x = np.concatenate([base, near, base[:3], np.repeat(near[:2], 40, axis=0)])
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(len(x) + i, v) for i, v in enumerate(odd)] + [(None, x[0].tolist())]
    got = {r.vec_id: r for r in near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(x))
    merge_labels(label, *np.nonzero(linked))
    assert [got[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == label.tolist()
    assert all((got[len(x) + i].n_links, got[len(x) + i].kept) == (0, True) for i in range(len(odd)))
    assert (got[None].n_links, got[None].component_id) == (0, None)
    assert near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def _pairs_at(cosine, n, width=64, seed=2):
    """Two tables of unit vectors whose rows lie at this cosine."""
    pick = np.random.default_rng(seed)
    a, b = pick.standard_normal((2, n, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    return a, cosine * a + np.sqrt(1 - cosine**2) * b


def test_no_pair_at_the_threshold_is_lost_in_a_large_cell():
    n = 6_000
    found = set()
    for a, b in colliding_pairs(np.concatenate(_pairs_at(0.95, n)), *collision_rule(0.95)):
        low, high = np.minimum(a, b), np.maximum(a, b)
        found.update(low[high - low == n].tolist())
    assert len(found) == n


def test_pairs_share_a_cell_as_surely_in_large_tables():
    a, b = _pairs_at(0.95, 4_000)
    for total in (10_000, 100_000, 2_000_000):
        directions, each = cell_rule(total, 0.95, miss=0.01)
        axes = np.random.default_rng(3).standard_normal((64, directions)).astype(np.float32)
        lost = 0
        for i in range(0, len(a), 500):
            p, q = (furthest_cells(x[i: i + 500], axes, each) for x in (a, b))
            lost += sum(not set(m) & set(n) for m, n in zip(p.tolist(), q.tolist()))
        assert lost <= 0.01 * len(a), (total, lost)
    assert cell_rule(100_000_000, 0.95)[1] > cell_rule(100_000, 0.95)[1]


def test_near_vectors_of_every_length_are_linked(spark):
    pick = np.random.default_rng(4)
    x = [pick.standard_normal(width) for width in (8, 8, 8, 5, 12, 12)]
    rows = [(i, (v * times).tolist()) for i, (v, times) in enumerate([(v, t) for v in x for t in (1, 2)])]
    got = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (1, i - i % 2) for i in range(len(rows))}
