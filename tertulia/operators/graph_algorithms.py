"""Iterative algorithms on the retweet graph, each round a join plus an aggregation.

Rounds run as ordinary Spark jobs over the vertex and edge frames.  The
working frame is checkpointed every round with ``DataFrame.checkpoint()``,
which writes it to the shared checkpoint folder: the plan stays one round
deep, and a lost executor costs one round, not the whole lineage.  Joins
inside rounds are sort-merge joins: a frame that just fits a broadcast would
pass through the driver again in every round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tertulia.session import ensure_checkpoint_dir

# Edges that a task of a component search takes at least, when there are more tasks than cores.
TASK_EDGES = 500_000


def _persisted(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all vertices.

    ``pr(v) = (1-d)/N + d * (sum_{u->v} pr(u)/outdeg(u) + sum_{w dangling} pr(w)/N)``.
    Each distinct (src, dst) edge counts once; self-loops are edges.  Power
    iteration stops when the largest change of any rank, relative to the
    rank, falls below ``tol``.  Errors shrink by about ``damping`` per round,
    so the distance left to the fixed point is a few times the last change:
    ``tol=1e-6`` leaves well under 1e-4 relative error.  Ranks sum to 1
    throughout.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.select("src", "dst").distinct()
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    # Edge list with the share each source passes along, pre-joined once.
    shares = _persisted(
        links.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("share"))
    )
    verts = _persisted(
        vertices.select("id").distinct().join(
            outdeg.select(F.col("src").alias("id"), F.lit(True).alias("has_out")), "id", "left"
        ).select("id", F.col("has_out").isNotNull().alias("has_out"))
    )
    sizes = verts.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("has_out")).alias("dangling")).first()
    n = sizes["n"]
    if n == 0:
        return spark.createDataFrame([], "id string, pagerank double")
    ranks = verts.select("id", "has_out", F.lit(1.0 / n).alias("pr"))
    dangling = sizes["dangling"] / n
    base = (1.0 - damping) / n
    while True:
        # Each vertex's own row and the shares it receives meet in one
        # aggregation by id: a single shuffle per round after the edge join.
        # The rank mass held by vertices without out-edges comes from the
        # previous round as a number, so it costs no extra job.
        received = shares.join(ranks.select(F.col("id").alias("src"), "pr").hint("merge"), "src").select(
            F.col("dst").alias("id"), F.lit(None).cast("boolean").alias("has_out"),
            F.lit(None).cast("double").alias("old"), (F.col("pr") * F.col("share")).alias("c"),
        )
        own = ranks.select("id", "has_out", F.col("pr").alias("old"), F.lit(0.0).alias("c"))
        step = (
            own.unionByName(received)
            .groupBy("id")
            .agg(F.max("has_out").alias("has_out"), F.max("old").alias("old"), F.sum("c").alias("inflow"))
            .select(
                "id", "has_out", "old",
                (F.lit(base) + F.lit(damping) * (F.col("inflow") + F.lit(dangling / n))).alias("pr"),
            )
        )
        # The largest relative change and the next dangling mass are observed
        # while the round is checkpointed, so each round costs one Spark job.
        change = Observation()
        step = step.observe(
            change,
            F.max(F.abs(F.col("pr") - F.col("old")) / F.col("pr")).alias("d"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("pr"))), F.lit(0.0)).alias("dangling"),
        )
        ranks = _persisted(step.select("id", "has_out", "pr"))
        metrics = change.get
        delta, dangling = metrics.get("d"), metrics.get("dangling", 0.0)
        if delta is None or delta < tol:
            break
    return ranks.select("id", F.col("pr").alias("pagerank"))


def star_components(edges: DataFrame) -> DataFrame:
    """Connected components of the vertices that ``src, dst`` edges join: ``id, component``.

    ``component`` is the smallest id in the component.  Each round links every
    vertex's larger neighbours to its smallest one, then every vertex and its
    smaller neighbours to the smallest of those (the alternating star
    contraction of Kiveris et al., 2014).  Long chains fold in a number of
    rounds that grows with the logarithm of their length, and rounds go on
    until the edges no longer change, when each component is a star around its
    smallest id.

    Every shuffle leaves files for each task that writes to it, however few the
    rows, so the tasks of a round are as many as its edges need.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    cores = edges.sparkSession.sparkContext.defaultParallelism
    # A round reads the edges several times over, so they are worked out once before the first.
    seen = Observation()
    stars = _persisted(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("to")
    ).distinct().observe(seen, F.count(F.lit(1)).alias("n")))
    before, now = None, (seen.get.get("n"), None)
    while True:
        tasks = max(cores, (now[0] or 0) // TASK_EDGES)
        stars = stars.coalesce(tasks)
        both = stars.union(stars.select("to", "id"))
        lowest = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("low"))
        large = both.where(F.col("to") > F.col("id")).join(lowest, "id").select(
            F.col("to").alias("id"), F.col("low").alias("to")
        ).coalesce(tasks)
        lowest = large.groupBy("id").agg(F.min("to").alias("low"))
        small = large.join(lowest, "id").select(
            F.explode(F.array(F.struct("id", F.col("low").alias("to")), F.struct(F.col("to").alias("id"), F.col("low").alias("to")))).alias("e")
        ).select("e.*").where(F.col("id") != F.col("to")).coalesce(tasks).distinct().coalesce(tasks)
        # The edges are counted and fingerprinted while the round is checkpointed: one job per round.
        seen = Observation()
        stars = _persisted(small.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id", "to")).alias("x")))
        now = (seen.get.get("n"), seen.get.get("x"))
        if now == before or not now[0]:
            break
        before = now
    return stars.union(stars.select("to", "to")).distinct().withColumnRenamed("to", "component")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components: ``id, component, size``.

    ``component`` is the smallest id (code-point order) in the component; a
    vertex without edges is its own.
    """
    found = star_components(edges)
    labels = vertices.select("id").distinct().join(found, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")


def hops_to(edges: DataFrame, target: str) -> DataFrame:
    """Fewest directed hops from each vertex that can reach ``target``; ``target`` itself has 0.

    Breadth-first search over reversed edges, one frontier per round; a
    vertex is settled the first round it is reached (left anti join with the
    settled set).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    reverse = _persisted(edges.select("src", "dst").distinct())
    settled = _persisted(spark.createDataFrame([(target, 0)], "id string, hops int"))
    frontier = settled
    for depth in count(1):
        reached = (
            reverse.join(frontier.select(F.col("id").alias("dst")).hint("merge"), "dst")
            .select(F.col("src").alias("id"))
            .distinct()
            .join(settled.select("id").hint("merge"), "id", "left_anti")
            .select("id", F.lit(depth).cast("int").alias("hops"))
        )
        # The new frontier is counted while it is checkpointed: one job per round.
        size = Observation()
        frontier = _persisted(reached.observe(size, F.count(F.lit(1)).alias("n")))
        if not size.get.get("n"):
            break
        settled = settled.union(frontier)
    return settled


def top_in_degree_vertex(edges: DataFrame) -> str | None:
    """The vertex with the most incoming edges (weight ignored), ties to the smallest id."""
    deg = edges.select("src", "dst").distinct().groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    row = deg.orderBy(F.desc("n"), F.asc("dst")).select("dst").first()
    return None if row is None else row["dst"]
