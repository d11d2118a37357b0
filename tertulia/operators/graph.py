"""The directed, weighted retweet graph: edges run from the retweeter to the original author.

A graph is a pair of DataFrames, ``vertices(id)`` and ``edges(src, dst, weight)``.
Every operator here is a join or aggregation on those two frames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tertulia.operators import author, retweeted_author


def retweet_pairs(posts: DataFrame) -> DataFrame:
    """(src, dst) of every row with both a retweeter and a known original author."""
    return posts.select(author().alias("src"), retweeted_author().alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def retweet_edges(posts: DataFrame, min_weight: int = 2) -> DataFrame:
    """Weighted edges with ``weight >= min_weight``; self-loops stay.

    The count is a partial aggregate on (src, dst): a hugely retweeted
    author is combined map-side before the shuffle.
    """
    return (
        retweet_pairs(posts)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
        .where(F.col("weight") >= min_weight)
    )


RETWEET_EDGES_SQL = """
SELECT "user".screen_name AS src, retweeted_status."user".screen_name AS dst, count(*) AS weight
FROM posts WHERE "user".screen_name IS NOT NULL AND retweeted_status."user".screen_name IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def reply_quote_edges(links: DataFrame, min_weight: int = 2) -> DataFrame:
    """Replies and quotes from one user to another, where both together reach ``min_weight``.

    A post that answers and quotes counts once as each; self-loops stay.
    """
    end = lambda name, replies, quotes: F.struct(
        name.alias("dst"), F.lit(replies).cast("long").alias("replies"), F.lit(quotes).cast("long").alias("quotes")
    )
    ends = F.array(end(F.col("in_reply_to_screen_name"), 1, 0), end(F.col("quoted_status.user.screen_name"), 0, 1))
    return (
        links.select(F.col("screen_name").alias("src"), F.explode(F.filter(ends, lambda e: e["dst"].isNotNull())).alias("e"))
        .where(F.col("src").isNotNull())
        .groupBy("src", F.col("e.dst").alias("dst"))
        .agg(F.sum("e.replies").alias("replies"), F.sum("e.quotes").alias("quotes"))
        .withColumn("weight", F.col("replies") + F.col("quotes"))
        .where(F.col("weight") >= min_weight)
    )


REPLY_QUOTE_NETWORK_SQL = """
SELECT src, dst, CAST(sum(r) AS BIGINT) AS replies, CAST(sum(q) AS BIGINT) AS quotes, CAST(sum(r + q) AS BIGINT) AS weight
FROM (SELECT screen_name AS src, in_reply_to_screen_name AS dst, 1 AS r, 0 AS q FROM post_links
      UNION ALL SELECT screen_name, quoted_status."user".screen_name, 0, 1 FROM post_links)
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst HAVING count(*) >= 2
"""


def sorted_edges(edges: DataFrame) -> DataFrame:
    return edges.orderBy(F.desc("weight"), "src", "dst")


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct names at either end of an edge."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.distinct()


RETWEET_VERTICES_SQL = f"""
SELECT DISTINCT id FROM (SELECT src AS id FROM ({RETWEET_EDGES_SQL}) UNION ALL SELECT dst FROM ({RETWEET_EDGES_SQL}))
"""


@dataclass(frozen=True)
class Graph:
    """A vertex frame and an edge frame that belong together."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        return cls(graph_vertices(edges), edges)

    def in_degrees(self) -> DataFrame:
        """``id, inDegree`` for vertices with at least one incoming edge; weight ignored."""
        return self.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("inDegree"))

    def out_degrees(self) -> DataFrame:
        """``id, outDegree`` for vertices with at least one outgoing edge; weight ignored."""
        return self.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outDegree"))

    def summary(self) -> DataFrame:
        """One row: vertex and edge counts, two one-row aggregates side by side."""
        nodes = self.vertices.agg(F.count(F.lit(1)).alias("nodes"))
        n_edges = self.edges.agg(F.count(F.lit(1)).alias("edges"))
        return nodes.crossJoin(n_edges)


GRAPH_IN_DEGREES_SQL = f"SELECT dst AS id, count(*) AS inDegree FROM ({RETWEET_EDGES_SQL}) GROUP BY dst"
GRAPH_OUT_DEGREES_SQL = f"SELECT src AS id, count(*) AS outDegree FROM ({RETWEET_EDGES_SQL}) GROUP BY src"
IN_DEGREE_CENTRALITY_SQL = f"SELECT dst AS screen_name, count(*) AS inDegree FROM ({RETWEET_EDGES_SQL}) GROUP BY dst"
OUT_DEGREE_CENTRALITY_SQL = f"SELECT src AS screen_name, count(*) AS outDegree FROM ({RETWEET_EDGES_SQL}) GROUP BY src"
GRAPH_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({RETWEET_VERTICES_SQL})) AS nodes, (SELECT count(*) FROM ({RETWEET_EDGES_SQL})) AS edges
"""


def in_degree_centrality(edges: DataFrame) -> DataFrame:
    """Users ranked by distinct retweeters (edges in)."""
    deg = Graph(graph_vertices(edges), edges).in_degrees()
    return deg.withColumnRenamed("id", "screen_name").orderBy(F.desc("inDegree"), "screen_name")


def out_degree_centrality(edges: DataFrame) -> DataFrame:
    """Users ranked by distinct authors they retweet (edges out)."""
    deg = Graph(graph_vertices(edges), edges).out_degrees()
    return deg.withColumnRenamed("id", "screen_name").orderBy(F.desc("outDegree"), "screen_name")


def retweet_strength(edges: DataFrame) -> DataFrame:
    """Summed weights in and out per vertex; zero when a vertex has no edge that way.

    Each edge is emitted twice (as an in and an out contribution) and summed
    per vertex in one aggregation, so no join is needed.
    """
    contributions = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("id"), F.col("weight").alias("in_w"), F.lit(0).cast("long").alias("out_w")),
                F.struct(F.col("src").alias("id"), F.lit(0).cast("long").alias("in_w"), F.col("weight").alias("out_w")),
            )
        ).alias("c")
    )
    return contributions.groupBy(F.col("c.id").alias("id")).agg(
        F.sum("c.in_w").alias("in_strength"), F.sum("c.out_w").alias("out_strength")
    )


RETWEET_STRENGTH_SQL = f"""
WITH e AS ({RETWEET_EDGES_SQL})
SELECT id, sum(i) AS in_strength, sum(o) AS out_strength FROM (
  SELECT dst AS id, weight AS i, 0 AS o FROM e UNION ALL SELECT src, 0, weight FROM e)
GROUP BY id
"""


def self_retweets(posts: DataFrame) -> DataFrame:
    """Users who retweet their own posts, with how many such rows."""
    return (
        retweet_pairs(posts)
        .where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("screen_name"))
        .agg(F.count(F.lit(1)).alias("times"))
        .orderBy(F.desc("times"), "screen_name")
    )


SELF_RETWEETS_SQL = """
SELECT "user".screen_name AS screen_name, count(*) AS times FROM posts
WHERE "user".screen_name = retweeted_status."user".screen_name GROUP BY 1
"""


def reciprocal_retweets(posts: DataFrame) -> DataFrame:
    """Pairs of distinct users who retweet each other, with the row count each way.

    Pair counts are aggregated first; the join then matches each directed
    pair with its reverse on the two-column key, one row per pair.
    """
    counts = (
        retweet_pairs(posts)
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    forward = counts.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("user_a"), F.col("dst").alias("user_b"), F.col("n").alias("a_to_b")
    )
    backward = counts.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("user_a"), F.col("src").alias("user_b"), F.col("n").alias("b_to_a")
    )
    return forward.join(backward, ["user_a", "user_b"], "inner")


RECIPROCAL_RETWEETS_SQL = """
WITH c AS (
  SELECT "user".screen_name AS src, retweeted_status."user".screen_name AS dst, count(*) AS n FROM posts
  WHERE "user".screen_name IS NOT NULL AND retweeted_status."user".screen_name IS NOT NULL
    AND "user".screen_name <> retweeted_status."user".screen_name GROUP BY 1, 2)
SELECT f.src AS user_a, f.dst AS user_b, f.n AS a_to_b, b.n AS b_to_a
FROM c f JOIN c b ON f.src = b.dst AND f.dst = b.src WHERE f.src < f.dst
"""


def vertex_profiles(vertices: DataFrame, user_info: DataFrame) -> DataFrame:
    """Vertices with their stored profiles (exact id match), most followed first.

    An id stored twice yields two rows.  Profiles grow with the data, so no
    broadcast is forced; adaptive execution picks the join at runtime.
    """
    return (
        user_info.join(vertices.select(F.col("id").alias("user_id")), F.col("id") == F.col("user_id"), "inner")
        .select("id", "lang", "followers", "user_id")
        .orderBy(F.desc("followers"), "id")
    )


VERTEX_PROFILES_SQL = f"""
SELECT u.id, u.lang, u.followers, v.id AS user_id FROM user_info u JOIN ({RETWEET_VERTICES_SQL}) v ON u.id = v.id
"""


def unprofiled_vertices(vertices: DataFrame, user_info: DataFrame) -> DataFrame:
    """Vertices with no exactly matching profile, flagged when a profile matches ignoring case."""
    missing = vertices.join(user_info.select("id").distinct(), "id", "left_anti")
    lowered = user_info.select(F.lower("id").alias("lid")).distinct()
    return (
        missing.join(lowered, F.lower(F.col("id")) == F.col("lid"), "left")
        .select("id", F.col("lid").isNotNull().alias("case_match"))
    )


UNPROFILED_VERTICES_SQL = f"""
SELECT v.id, EXISTS (SELECT 1 FROM user_info u WHERE lower(u.id) = lower(v.id)) AS case_match
FROM ({RETWEET_VERTICES_SQL}) v WHERE NOT EXISTS (SELECT 1 FROM user_info u WHERE u.id = v.id)
"""


RETWEET_GRAPH_SQL = """
SELECT "user".screen_name AS src, retweeted_status."user".screen_name AS dst, count(*) AS weight
FROM posts WHERE "user".screen_name IS NOT NULL AND retweeted_status."user".screen_name IS NOT NULL
  AND (('0x' || substr(md5('42:' || _id), 1, 8))::BIGINT / 4294967296.0) < 0.01
GROUP BY 1, 2 HAVING count(*) >= 2
"""
