"""Retweet-network jobs: edges, vertices, degrees, profiles and whole-graph algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.operators import communities, graph, graph_algorithms, neighbourhoods, sampling
from tertulia.operators.graph import RETWEET_EDGES_SQL, RETWEET_VERTICES_SQL
from tertulia.session import new_run_dir
from tertulia.sources.tables import load


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.retweet_edges(load(spark, data_dir, "posts"), min_weight=2)


@dataclass(frozen=True)
class NetworkOutputs:
    edges: str
    vertices: str
    in_degrees: str
    out_degrees: str
    profiles: str
    summary: str


def run_retweet_graph(
    spark: SparkSession,
    posts: DataFrame,
    user_info: DataFrame,
    out_dir: str,
    fraction: float | None = 0.01,
    seed: int = 42,
    min_weight: int = 2,
) -> NetworkOutputs:
    """Build the graph from a seeded sample (or all posts when ``fraction`` is None) and store its parts.

    Edges are written first and every other table is computed from the
    stored edges, so the sample and the pair aggregation run once.
    """
    out = NetworkOutputs(*(f"{out_dir}/{name}" for name in NetworkOutputs.__dataclass_fields__))
    source = posts if fraction is None else sampling.uniform_sample(posts, fraction, seed)
    graph.retweet_edges(source, min_weight).write.parquet(out.edges)
    edges = spark.read.parquet(out.edges)
    graph.graph_vertices(edges).write.parquet(out.vertices)
    g = graph.Graph(spark.read.parquet(out.vertices), edges)
    g.in_degrees().write.parquet(out.in_degrees)
    g.out_degrees().write.parquet(out.out_degrees)
    graph.vertex_profiles(g.vertices, user_info).write.parquet(out.profiles)
    g.summary().write.parquet(out.summary)
    return out


def retweet_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network job on a 1% seeded sample; returns the stored edge list (may be empty)."""
    out = run_retweet_graph(
        spark, load(spark, data_dir, "posts"), load(spark, data_dir, "user_info"), new_run_dir(spark, "network")
    )
    return spark.read.parquet(out.edges)


def retweet_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted retweet edges over all posts with weight at least 2, heaviest first."""
    return graph.sorted_edges(_edges(spark, data_dir))


def retweet_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users at either end of a kept edge."""
    return graph.graph_vertices(_edges(spark, data_dir))


def out_degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked by distinct authors they retweet."""
    return graph.out_degree_centrality(_edges(spark, data_dir))


def in_degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked by distinct users who retweet them."""
    return graph.in_degree_centrality(_edges(spark, data_dir))


def vertex_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph vertices with their stored profiles, most followed first."""
    return graph.vertex_profiles(graph.graph_vertices(_edges(spark, data_dir)), load(spark, data_dir, "user_info"))


def unprofiled_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph vertices with no exactly matching stored profile."""
    return graph.unprofiled_vertices(graph.graph_vertices(_edges(spark, data_dir)), load(spark, data_dir, "user_info"))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts of the retweet graph."""
    return graph.Graph.from_edges(_edges(spark, data_dir)).summary()


def graph_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree of every vertex that has one."""
    return graph.Graph.from_edges(_edges(spark, data_dir)).in_degrees()


def graph_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree of every vertex that has one."""
    return graph.Graph.from_edges(_edges(spark, data_dir)).out_degrees()


def retweet_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed edge weight in and out of every vertex."""
    return graph.retweet_strength(_edges(spark, data_dir))


def self_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who retweet their own posts, with how often."""
    return graph.self_retweets(load(spark, data_dir, "posts"))


def reciprocal_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who retweet each other, with the count each way."""
    return graph.reciprocal_retweets(load(spark, data_dir, "posts"))


def _stored_edges(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Edges written once to the shared folder, so each algorithm round reads stored rows."""
    path = new_run_dir(spark, job) + "/edges"
    _edges(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def retweet_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every vertex of the retweet graph."""
    edges = _stored_edges(spark, data_dir, "pagerank")
    return graph_algorithms.pagerank(graph.graph_vertices(edges), edges)


def retweet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected component and its size for every vertex."""
    edges = _stored_edges(spark, data_dir, "components")
    return graph_algorithms.connected_components(graph.graph_vertices(edges), edges)


def hops_to_top_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest retweet hops from each user to the most retweeted hub."""
    edges = _stored_edges(spark, data_dir, "hops")
    hub = graph_algorithms.top_in_degree_vertex(edges)
    if hub is None:
        return spark.createDataFrame([], "id string, hops int")
    return graph_algorithms.hops_to(edges, hub)


def retweet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The camps of the retweet network: groups who retweet each other far more than outsiders."""
    edges = _stored_edges(spark, data_dir, "communities")
    return communities.communities(graph.graph_vertices(edges), edges)


def retweet_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours, triangles and clustering coefficient of every vertex."""
    edges = _stored_edges(spark, data_dir, "triangles")
    return neighbourhoods.triangles(graph.graph_vertices(edges), edges)


def retweet_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each user sits among users who are all well connected."""
    edges = _stored_edges(spark, data_dir, "cores")
    return neighbourhoods.core_numbers(graph.graph_vertices(edges), edges)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of authors whom the same users retweet."""
    return neighbourhoods.audience_overlap(load(spark, data_dir, "posts"))


def coordinated_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who retweet the same posts within a minute of each other."""
    return neighbourhoods.coordinated_retweets(load(spark, data_dir, "posts"))


# Breadth-first search from the hub over reversed edges, one frontier per step.
HOPS_TO_TOP_AUTHOR_SQL = f"""
WITH RECURSIVE e AS ({RETWEET_EDGES_SQL}),
indeg AS (SELECT dst, count(*) AS n FROM (SELECT DISTINCT src, dst FROM e) GROUP BY dst),
hub AS (SELECT dst AS id FROM indeg ORDER BY n DESC, dst LIMIT 1),
bfs(id, hops) USING KEY (id) AS (
  SELECT id, 0 FROM hub
  UNION
  SELECT e.src, min(bfs.hops) + 1 FROM bfs JOIN e ON e.dst = bfs.id
  WHERE e.src NOT IN (SELECT id FROM recurring.bfs)
  GROUP BY e.src)
SELECT id, CAST(hops AS INTEGER) AS hops FROM bfs
"""

# Every vertex paired with every vertex it reaches over undirected edges.
RETWEET_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({RETWEET_EDGES_SQL}),
und AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
v AS ({RETWEET_VERTICES_SQL}),
r(v, w) AS (SELECT id, id FROM v UNION SELECT r.v, und.b FROM r JOIN und ON und.a = r.w)
SELECT v AS id, min(w) AS component, count(*) AS size FROM r GROUP BY v
"""
