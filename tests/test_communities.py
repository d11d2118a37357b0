"""Communities and cores against definitions tried out one by one."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from tertulia.operators import communities, neighbourhoods
from tertulia.operators.graph import graph_vertices
from tertulia.plans import network
from tests.builders import post, posts_df
from tests.oracle import spark_rows


def _links(edges):
    links = defaultdict(Counter)
    for src, dst, weight in edges:
        if src != dst:
            links[src][dst] += weight
            links[dst][src] += weight
    return links


def _modularity(links, group):
    total = sum(sum(own.values()) for own in links.values()) / 2
    inside, strength = Counter(), Counter()
    for a, own in links.items():
        strength[group[a]] += sum(own.values())
        inside[group[a]] += sum(w for b, w in own.items() if group[b] == group[a]) / 2
    return sum(inside[g] / total - (strength[g] / (2 * total)) ** 2 for g in strength)


def _first_grouping(edges, ids):
    led = {dst for src, dst, _ in edges if src != dst}
    most = {}
    for src, dst, weight in sorted(edges, key=lambda e: (-e[2], e[1])):
        if src != dst:
            most.setdefault(src, dst)
    return {v: v if v in led else most.get(v, v) for v in ids}


def check_communities(rows, edges):
    ids, links = {v for e in edges for v in e[:2]}, _links(edges)
    group, members = {r.id: r.community for r in rows}, defaultdict(set)
    assert len(rows) == len(ids) and group.keys() == ids
    for v, g in group.items():
        members[g].add(v)
    for r in rows:
        assert (r.community, r["size"]) == (min(members[r.community]), len(members[r.community]))
    for own in members.values():
        seen, todo = set(), [min(own)]
        while todo:
            v = todo.pop()
            if v not in seen:
                seen.add(v)
                todo += own & links[v].keys()
        assert seen == own
    if not any(links.values()):
        return
    assert _modularity(links, group) >= _modularity(links, _first_grouping(edges, ids)) - 1e-9
    total = sum(sum(own.values()) for own in links.values()) / 2
    strength = Counter()
    for v in ids:
        strength[group[v]] += sum(links[v].values())
    for v in ids:
        k, to = sum(links[v].values()), Counter()
        for b, w in links[v].items():
            to[group[b]] += w
        value = lambda g: to[g] / total - k * (strength[g] - (k if g == group[v] else 0)) / (2 * total**2)
        assert max([0.0, *(value(g) for g in members if g != group[v])]) - value(group[v]) <= 1e-6


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_no_single_move_improves_the_communities(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    edges = [tuple(r) for r in network.retweet_edges(spark, data_dir).collect()]
    check_communities(network.retweet_communities(spark, data_dir).collect(), edges)


def test_small_networks(spark):
    def found(edges):
        frame = spark.createDataFrame(edges, "src string, dst string, weight long")
        return communities.communities(graph_vertices(frame), frame).collect()

    ring = [(f"{c}{i}", f"{c}{j}", 3) for c in "abc" for i in range(4) for j in range(i)] + [("a0", "b0", 2), ("b1", "c0", 2), ("z", "z", 9)]
    rows = found(ring)
    check_communities(rows, ring)
    assert {r.community for r in rows} == {"a0", "b0", "c0", "z"}
    check_communities(found([("z", "z", 2)]), [("z", "z", 2)])
    assert not found([])


def _peeled(links, ids):
    core, left, k = {}, {v: set(links[v]) for v in ids}, 0
    while left:
        low = [v for v, near in left.items() if len(near) <= k]
        if not low:
            k += 1
        for v in low:
            core[v] = k
            for b in left.pop(v):
                if b in left:
                    left[b].discard(v)
    return core


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cores_equal_peeling(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    edges = [tuple(r) for r in network.retweet_edges(spark, data_dir).collect()]
    got = {r.id: r.core for r in network.retweet_cores(spark, data_dir).collect()}
    assert got == _peeled(_links(edges), {v for e in edges for v in e[:2]})


def test_cores_and_triangles_of_small_networks(spark):
    edges = [("a", "b", 2), ("b", "a", 2), ("b", "c", 2), ("c", "a", 2), ("a", "d", 2), ("s", "s", 5)]
    frame = spark.createDataFrame(edges, "src string, dst string, weight long")
    assert dict(spark_rows(neighbourhoods.core_numbers(graph_vertices(frame), frame))[1]) == {"a": 2, "b": 2, "c": 2, "d": 1, "s": 0}
    rows = {r[0]: r[1:] for r in spark_rows(neighbourhoods.triangles(graph_vertices(frame), frame))[1]}
    assert rows == {"a": (3, 1, 1 / 3), "b": (2, 1, 1.0), "c": (2, 1, 1.0), "d": (1, 0, None), "s": (0, 0, None)}


def test_audiences_of_very_active_retweeters(spark):
    pairs = [(u, f"a{i:02d}") for u in ("u1", "u2", "u3") for i in range(30) if u != "u3" or i % 3 == 0] + [("a00", "a00"), ("a00", "a01"), ("u9", "a99")]
    posts = posts_df(spark, [post(f"{i:024x}", author=u, rt_author=a) for i, (u, a) in enumerate(pairs * 2)])
    audience = defaultdict(set)
    for u, a in pairs:
        audience[a] |= {u} - {a}
    expected = {(a, b): len(audience[a] & audience[b]) for a in audience for b in audience if a < b and len(audience[a] & audience[b]) > 1}
    for paired in (4, 200):
        rows = neighbourhoods.audience_overlap(posts, paired=paired).collect()
        assert {(r.author_a, r.author_b): r.shared for r in rows} == expected and len(rows) == len(expected)
        assert all((r.audience_a, r.audience_b) == (len(audience[r.author_a]), len(audience[r.author_b])) for r in rows)


def test_pairs_of_authors_are_counted_where_they_meet(spark):
    posts = posts_df(spark, [post(f"{i:024x}", author=f"u{i % 7}", rt_author=f"a{i % 5}") for i in range(70)])
    rows = neighbourhoods.audience_overlap(posts)
    after, _, _ = rows._jdf.queryExecution().executedPlan().toString().partition("FlatMapGroupsInArrow")
    assert "Exchange" not in after and "Join" not in after
    assert {(r.author_a, r.author_b, r.shared) for r in rows.collect()} == {(a, b, 7) for a, b in combinations([f"a{i}" for i in range(5)], 2)}


@pytest.mark.parametrize("meetings", [1, 40, 10**6])
def test_audiences_counted_in_steps(monkeypatch, meetings):
    monkeypatch.setattr(neighbourhoods, "COUNTED_MEETINGS", meetings)
    users = [[u for u in range(60) if u % (i + 1) == 0 and i != 7] for i in range(12)]
    for high in (0, 1):
        part = [i % 2 if high else 0 for i in range(12)]
        table = pa.table({"part": part, "low": [0] * 12, "high": [high] * 12, "users": pa.array(users, pa.list_(pa.int64()))})
        found = [x for step in neighbourhoods._shared_users(table, 3) for x in zip(*(c.tolist() for c in step))]
        shared = {(a, b): len({*users[a]} & {*users[b]}) for a, b in combinations(range(12), 2) if not high or part[a] != part[b]}
        assert sorted(found) == sorted((a, b, n) for (a, b), n in shared.items() if n >= 3)


def test_core_rounds_pass_no_frame_through_the_driver(spark, monkeypatch):
    plans, stored = [], neighbourhoods._persisted

    def watched(df):
        out = stored(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(neighbourhoods, "_persisted", watched)
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")], "src string, dst string")
    neighbourhoods.core_numbers(graph_vertices(edges), edges)
    assert "Join" in plans[-1] and "Broadcast" not in plans[-1].split("Initial Plan")[0], plans[-1]
