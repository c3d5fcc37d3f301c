"""Skew-safe operators agree with straightforward single-machine versions.

Inputs are built here, with a hot key holding most rows, ties, nulls and
repeated values."""

import datetime as dt
import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from wrenchbay.operators.graph import connected_components, star_edges
from wrenchbay.operators.ranking import top_k_per_group
from wrenchbay.operators.sequence import with_neighbour
from wrenchbay.operators.stats import exact_median


def _events(n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.5 else (None if rnd.random() < 0.05 else f"K{rnd.randint(1, 25)}")
        day = dt.date(2021, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        rows.append((f"E{i:05d}", key, day, rnd.randint(0, 5)))
    return rows


def _previous_by_brute_force(rows):
    out = {}
    by_key = {}
    for r in rows:
        if r[1] is not None:
            by_key.setdefault(r[1], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[2], r[0]))
        prev = None
        for r in items:
            out[r[0]] = (prev[2] if prev else None, prev[3] if prev else None)
            prev = r
    return out


def test_previous_row_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "id string, k string, d date, v int")
    got = with_neighbour(df, "k", F.col("d"), ["d", "id"], ["d", "v"], "previous").collect()
    expected = _previous_by_brute_force(rows)
    assert len(got) == len(rows)
    for r in got:
        if r.k is None:
            assert r.prev_d is None and r.prev_v is None
        else:
            assert (r.prev_d, r.prev_v) == expected[r.id]


def test_next_row_matches_brute_force(spark):
    rows = _events(seed=11)
    df = spark.createDataFrame(rows, "id string, k string, d date, v int")
    got = {r.id: (r.next_d, r.next_v) for r in
           with_neighbour(df, "k", F.col("d"), ["d", "id"], ["d", "v"], "next").collect()}
    reversed_rows = [(r[0], r[1], r[2], r[3]) for r in rows]
    by_key = {}
    for r in reversed_rows:
        if r[1] is not None:
            by_key.setdefault(r[1], []).append(r)
    for items in by_key.values():
        items.sort(key=lambda r: (r[2], r[0]))
        for a, b in zip(items, items[1:] + [None]):
            assert got[a[0]] == ((b[2], b[3]) if b else (None, None))


def test_top_k_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(f"B{i:05d}", "HOT" if i % 3 else f"C{i % 17}", Decimal(rnd.randint(1, 40)) / 4) for i in range(900)]
    df = spark.createDataFrame(rows, "id string, g string, amount decimal(7,2)")
    got = top_k_per_group(df, "g", [F.desc("amount"), F.asc("id")], 3, "id", "rank", splits=8).collect()
    expected = set()
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for items in groups.values():
        items.sort(key=lambda r: (-r[2], r[0]))
        for rank, r in enumerate(items[:3], start=1):
            expected.add((r[0], rank))
    assert {(r.id, r.rank) for r in got} == expected


def _components_by_brute_force(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"N{i:03d}" for i in range(300)]
    edges = [(f"N{i:03d}", f"N{i + 1:03d}") for i in range(100, 160)]  # a long chain
    edges += [("N000", f"N{i:03d}") for i in range(200, 260)]  # a hub
    edges += [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(40)]
    edges += [("N005", "N005"), ("N007", "X-unknown")]  # a self loop and an edge to no node
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: (r.group_id, r.group_size) for r in connected_components(node_df, edge_df).collect()}
    assert got == _components_by_brute_force(nodes, edges)


def test_star_edges_link_members_to_least(spark):
    df = spark.createDataFrame(
        [("p1", "C3"), ("p1", "C1"), ("p1", "C2"), ("p2", "C9"), (None, "C4")], "g string, n string"
    )
    assert sorted(tuple(r) for r in star_edges(df, "g", "n").collect()) == [
        ("C1", "C1"), ("C2", "C1"), ("C3", "C1"), ("C9", "C9")]


def test_exact_median_even_and_odd(spark):
    rnd = random.Random(9)
    rows = [("big", Decimal(rnd.randint(0, 2000)) / 100) for _ in range(501)]
    rows += [("even", Decimal(v)) for v in ("1.00", "2.00", "2.01", "7.50")]
    rows += [("one", Decimal("3.30")), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v decimal(7,2)")
    got = {r.g: r.median for r in exact_median(df, "g", "v").collect()}
    for g in ("big", "even", "one"):
        values = [v for k, v in rows if k == g and v is not None]
        assert Decimal(got[g]) == Decimal(statistics.median(values))


def test_neighbour_with_null_bucket(spark):
    rows = [("E1", "K", None, 1), ("E2", "K", dt.date(2021, 1, 2), 2), ("E3", "K", dt.date(2021, 1, 2), 3)]
    df = spark.createDataFrame(rows, "id string, k string, d date, v int")
    nxt = {r.id: r.next_v for r in with_neighbour(df, "k", F.col("d"), ["d", "id"], ["v"], "next").collect()}
    prev = {r.id: r.prev_v for r in with_neighbour(df, "k", F.col("d"), ["d", "id"], ["v"], "previous").collect()}
    assert nxt == {"E1": 2, "E2": 3, "E3": None}
    assert prev == {"E1": None, "E2": 1, "E3": 2}


def test_connected_components_with_hubs(spark):
    nodes = [f"N{i:03d}" for i in range(120)]
    edges = [("N050", f"N{i:03d}") for i in range(60, 110)] + [(f"N{i:03d}", f"N{i + 1:03d}") for i in range(10, 30)]
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: (r.group_id, r.group_size) for r in connected_components(node_df, edge_df).collect()}
    assert got == _components_by_brute_force(nodes, edges)
