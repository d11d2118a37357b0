from collections import defaultdict, deque

import numpy as np
import pytest

from tertulia.operators import graph, graph_algorithms
from tertulia.operators.graph import Graph
from tests.builders import post, posts_df


def _posts(spark, pairs):
    return posts_df(spark, [post(f"{i:024x}", author=s, rt_author=d, is_rt=True) for i, (s, d) in enumerate(pairs)])


def test_edges_weights_and_self_loops(spark):
    posts = _posts(spark, [("a", "b")] * 3 + [("b", "a")] + [("c", "c")] * 2 + [("d", None)])
    edges = {(r.src, r.dst): r.weight for r in graph.retweet_edges(posts).collect()}
    assert edges == {("a", "b"): 3, ("c", "c"): 2}
    g = Graph.from_edges(graph.retweet_edges(posts))
    assert sorted(r.id for r in g.vertices.collect()) == ["a", "b", "c"]
    assert {r.id: r.inDegree for r in g.in_degrees().collect()} == {"b": 1, "c": 1}
    assert {r.id: r.outDegree for r in g.out_degrees().collect()} == {"a": 1, "c": 1}
    assert g.summary().first().asDict() == {"nodes": 3, "edges": 2}
    strength = {r.id: (r.in_strength, r.out_strength) for r in graph.retweet_strength(g.edges).collect()}
    assert strength == {"a": (0, 3), "b": (3, 0), "c": (2, 2)}


def test_reciprocal_and_self(spark):
    posts = _posts(spark, [("a", "b"), ("a", "b"), ("b", "a"), ("c", "c"), ("c", "d")])
    rec = [r.asDict() for r in graph.reciprocal_retweets(posts).collect()]
    assert rec == [{"user_a": "a", "user_b": "b", "a_to_b": 2, "b_to_a": 1}]
    assert [tuple(r) for r in graph.self_retweets(posts).collect()] == [("c", 1)]


def _random_edges(seed, n=40, m=90):
    rng = np.random.default_rng(seed)
    names = [f"u{i:02d}" for i in range(n)]
    pairs = {(names[rng.integers(n)], names[rng.integers(n)]) for _ in range(m)}
    return sorted(pairs)


@pytest.mark.parametrize("seed", [1, 2])
def test_pagerank_matches_dense_solution(spark, seed):
    pairs = _random_edges(seed)
    edges = spark.createDataFrame([(s, d, 2) for s, d in pairs], "src string, dst string, weight long")
    got = {r.id: r.pagerank for r in graph_algorithms.pagerank(graph.graph_vertices(edges), edges).collect()}
    ids = sorted({v for p in pairs for v in p})
    idx = {v: i for i, v in enumerate(ids)}
    n, d = len(ids), 0.85
    out = defaultdict(list)
    for s, t in pairs:
        out[s].append(t)
    m = np.zeros((n, n))
    for s in ids:
        targets = out.get(s)
        if targets:
            for t in targets:
                m[idx[t], idx[s]] += 1 / len(targets)
        else:
            m[:, idx[s]] = 1 / n
    a = np.eye(n) - d * m
    exact = np.linalg.solve(a, np.full(n, (1 - d) / n))
    assert abs(sum(got.values()) - 1) < 1e-6
    for v in ids:
        assert abs(got[v] - exact[idx[v]]) / exact[idx[v]] < 1e-4


def test_components_and_hops_match_brute_force(spark):
    pairs = _random_edges(3, n=50, m=45) + [("z1", "z2"), ("z2", "z3")]
    edges = spark.createDataFrame([(s, d, 2) for s, d in pairs], "src string, dst string, weight long")
    comps = {r.id: (r.component, r.size) for r in graph_algorithms.connected_components(graph.graph_vertices(edges), edges).collect()}
    adj = defaultdict(set)
    for s, t in pairs:
        adj[s].add(t)
        adj[t].add(s)
    for v in adj:
        seen, todo = {v}, [v]
        while todo:
            for w in adj[todo.pop()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        assert comps[v] == (min(seen), len(seen))
    hub = graph_algorithms.top_in_degree_vertex(edges)
    indeg = defaultdict(int)
    for s, t in set(pairs):
        indeg[t] += 1
    assert hub == min(v for v in indeg if indeg[v] == max(indeg.values()))
    hops = {r.id: r.hops for r in graph_algorithms.hops_to(edges, hub).collect()}
    rev = defaultdict(set)
    for s, t in pairs:
        rev[t].add(s)
    dist, q = {hub: 0}, deque([hub])
    while q:
        v = q.popleft()
        for u in rev[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                q.append(u)
    assert hops == dist


def test_small_component_search_runs_in_few_tasks(spark, monkeypatch):
    settings = {"spark.sql.shuffle.partitions": "30", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    written = []
    keep = graph_algorithms._persisted
    monkeypatch.setattr(graph_algorithms, "_persisted", lambda df: written.append(keep(df)) or written[-1])
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = graph_algorithms.star_components(spark.range(1, 60).selectExpr("id AS src", "id - id % 7 AS dst"))
        assert {r.component for r in found.collect()} == set(range(0, 60, 7))
        assert not graph_algorithms.star_components(spark.createDataFrame([], "src long, dst long")).collect()
        assert not graph_algorithms.star_components(spark.range(0).selectExpr("id AS src", "id AS dst")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    rounds = [df.rdd.getNumPartitions() for df in written[1:] if df.count()]
    assert rounds and max(rounds) <= spark.sparkContext.defaultParallelism


def test_components_of_a_long_chain_in_an_awkward_order(spark):
    names = [f"{i:04d}" for i in [0, *range(1200, 0, -1)]]
    edges = spark.createDataFrame(list(zip(names, names[1:])) + [("x", "y"), ("y", "y")], "src string, dst string")
    vertices = spark.createDataFrame([(n,) for n in [*names, "x", "y", "z"]], "id string")
    got = {r.id: (r.component, r["size"]) for r in graph_algorithms.connected_components(vertices, edges).collect()}
    assert got == {**{n: ("0000", 1201) for n in names}, "x": ("x", 2), "y": ("x", 2), "z": ("z", 1)}


@pytest.mark.parametrize("job", ["pagerank", "hops"])
def test_rounds_pass_no_frame_through_the_driver(spark, monkeypatch, job):
    plans, stored = [], graph_algorithms._persisted

    def watched(df):
        out = stored(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(graph_algorithms, "_persisted", watched)
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")], "src string, dst string")
    if job == "pagerank":
        graph_algorithms.pagerank(graph.graph_vertices(edges), edges, tol=0.1)
    else:
        graph_algorithms.hops_to(edges, "a")
    assert "Join" in plans[-1] and "Broadcast" not in plans[-1].split("Initial Plan")[0], plans[-1]
