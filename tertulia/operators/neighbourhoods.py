"""How closely knit the retweet network is: shared audiences, triangles and cores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tertulia.operators.graph import RETWEET_EDGES_SQL, RETWEET_VERTICES_SQL, retweet_pairs
from tertulia.operators.graph_algorithms import _persisted
from tertulia.session import ensure_checkpoint_dir

# Links between authors and retweeters in one part of the audiences, about; each two parts are compared in a task of their own.
PAIRED_LINKS = 2_000_000
# Even a small network is dealt into so many parts, to keep many cores busy.
LEAST_PARTS = 8
# Meetings of two authors at one retweeter that a task counts at a time, about.
COUNTED_MEETINGS = 2_000_000


def audience_overlap(posts: DataFrame, min_shared: int = 2, paired: int = PAIRED_LINKS) -> DataFrame:
    """Pairs of authors whom at least ``min_shared`` users both retweeted, with the sizes and likeness of their audiences.

    An author's own retweets don't count.  Audiences are dealt into parts of
    about ``paired`` links, and each two parts are compared in one task.  Every
    pair of authors meets in one task only, so pairs are counted where they
    arise and no pair is shuffled, however active the retweeters are.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    links = _persisted(retweet_pairs(posts).where(F.col("src") != F.col("dst")).distinct())
    parts = max(-(-links.count() // paired), LEAST_PARTS)
    # Users who retweet one author are in no other audience: they count for its size, and get no number.
    several = links.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    users = _persisted(several.select("src", F.monotonically_increasing_id().alias("user")))
    audiences = links.join(users, "src", "left").groupBy("dst").agg(
        F.count(F.lit(1)).alias("audience"), F.collect_list("user").alias("users")
    ).where(F.size("users") >= min_shared)
    part = F.pmod(F.xxhash64("dst"), F.lit(parts)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("other")
    cells = audiences.withColumn("part", part).select("*", other).select(
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "dst", "audience", "users"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("dst").combine_chunks()
        names, sizes = table.column("dst"), table.column("audience").to_numpy()
        for a, b, shared in _shared_users(table, min_shared):
            yield from pa.table({
                "author_a": names.take(pa.array(a)), "author_b": names.take(pa.array(b)), "shared": shared,
                "audience_a": sizes[a], "audience_b": sizes[b], "jaccard": shared / (sizes[a] + sizes[b] - shared),
            }).combine_chunks().to_batches()

    return cells.groupBy("low", "high").applyInArrow(
        compare, "author_a string, author_b string, shared long, audience_a long, audience_b long, jaccard double"
    )


def _shared_users(table: pa.Table, min_shared: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows ``a < b`` of two parts of audiences, or of one part, with at least ``min_shared`` users in common, and how many."""
    lists = table.column("users").combine_chunks()
    rows = np.repeat(np.arange(table.num_rows), lists.value_lengths().to_numpy())
    users = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    part, low, high = (table.column(name).to_numpy() for name in ("part", "low", "high"))
    # The second part's authors, by user.
    second = np.flatnonzero((part == high)[rows])
    authors = rows[second[np.argsort(users[second], kind="stable")]]
    fans = np.bincount(users[second], minlength=len(users))
    begin = np.cumsum(fans) - fans
    first = np.flatnonzero((part == low)[rows])
    of, by = rows[first], users[first]
    met = np.cumsum(fans[by])
    done = 0
    while done < len(of):
        # Whole authors at a time, so that each pair is counted at once.
        last = min(int(np.searchsorted(met, (met[done - 1] if done else 0) + COUNTED_MEETINGS)), len(of) - 1)
        last = int(np.searchsorted(of, of[last], side="right"))
        n = fans[by[done:last]]
        at = np.arange(n.sum()) + np.repeat(begin[by[done:last]] - (np.cumsum(n) - n), n)
        a, b = np.repeat(of[done:last], n), authors[at]
        pairs = np.minimum(a, b) * table.num_rows + np.maximum(a, b)
        # Within one part each pair comes up in both orders, and each author meets itself.
        pairs, shared = np.unique(pairs[a < b] if low[0] == high[0] else pairs, return_counts=True)
        pairs, shared = pairs[shared >= min_shared], shared[shared >= min_shared]
        yield pairs // table.num_rows, pairs % table.num_rows, shared
        done = last


AUDIENCE_OVERLAP_SQL = """
WITH r AS (
  SELECT DISTINCT "user".screen_name AS u, retweeted_status."user".screen_name AS a FROM posts
  WHERE "user".screen_name <> retweeted_status."user".screen_name),
s AS (SELECT a, count(*) AS n FROM r GROUP BY a)
SELECT x.a AS author_a, y.a AS author_b, count(*) AS shared, any_value(p.n) AS audience_a, any_value(q.n) AS audience_b,
       count(*) / (any_value(p.n) + any_value(q.n) - count(*)) AS jaccard
FROM r x JOIN r y ON x.u = y.u AND x.a < y.a JOIN s p ON p.a = x.a JOIN s q ON q.a = y.a
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def neighbours(edges: DataFrame) -> DataFrame:
    """``a, b`` for every two different users joined by an edge either way, once in each order."""
    ends = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    both = edges.where(F.col("src") != F.col("dst")).select(F.explode(F.array(ends("src", "dst"), ends("dst", "src"))).alias("e"))
    return both.select("e.*").distinct()


def triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex: ``neighbours``, ``triangles`` among them, and the share of possible triangles that exist.

    Each edge points from the end with fewer neighbours to the other.  No vertex
    then has more outgoing edges than the square root of twice their number, so
    popular users make few pairs, and each triangle is found once.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    near = _persisted(neighbours(edges))
    degrees = near.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    ranked = near.join(degrees, "a").join(degrees.select(F.col("a").alias("b"), F.col("n").alias("n_b")), "b")
    outgoing = _persisted(ranked.where(F.struct("n", "a") < F.struct("n_b", "b")).select("a", "b"))
    wedges = outgoing.join(outgoing.select("a", F.col("b").alias("c")), "a").where(F.col("b") < F.col("c"))
    closed = wedges.join(near.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"])
    found = closed.select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    rows = vertices.join(degrees.select(F.col("a").alias("id"), "n"), "id", "left").join(found, "id", "left")
    n, t = F.coalesce("n", F.lit(0).cast("long")), F.coalesce("triangles", F.lit(0).cast("long"))
    return rows.select("id", n.alias("neighbours"), t.alias("triangles"), F.when(n > 1, t / (n * (n - 1) / 2)).alias("clustering"))


RETWEET_TRIANGLES_SQL = f"""
WITH e AS ({RETWEET_EDGES_SQL}),
n AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
d AS (SELECT a, count(*) AS n FROM n GROUP BY a),
t AS (SELECT x.a, count(*) AS t FROM n x JOIN n y ON x.a = y.a AND x.b < y.b JOIN n z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT v.id, coalesce(d.n, 0) AS neighbours, coalesce(t.t, 0) AS triangles,
       CASE WHEN d.n > 1 THEN coalesce(t.t, 0) / (d.n * (d.n - 1) / 2) END AS clustering
FROM ({RETWEET_VERTICES_SQL}) v LEFT JOIN d ON d.a = v.id LEFT JOIN t ON t.a = v.id
"""


def core_numbers(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex the largest ``core`` such that some group holds it and gives each member that many neighbours inside.

    Each vertex starts with its number of neighbours.  In every round it takes
    the largest ``h`` for which ``h`` neighbours have a number of at least
    ``h``; the numbers only fall, and stop at the core numbers.  A popular user's
    neighbours arrive as counts for each number, which are few.  Long chains of
    users need about half as many rounds as they have members.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    near = _persisted(neighbours(edges))
    cores, before = near.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("core")), None
    while True:
        counts = near.join(cores.select(F.col("id").alias("b"), "core").hint("merge"), "b").groupBy(F.col("a").alias("id"), "core").agg(F.count(F.lit(1)).alias("n"))
        falling = F.sort_array(F.collect_list(F.struct("core", "n")), asc=False)
        start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("h"))
        add = lambda at, x: F.struct(
            (at["seen"] + x["n"]).alias("seen"), F.greatest(at["h"], F.least(x["core"], at["seen"] + x["n"])).alias("h")
        )
        step = counts.groupBy("id").agg(falling.alias("falling")).select("id", F.aggregate("falling", start, add)["h"].alias("core"))
        seen = Observation()
        cores = _persisted(step.observe(seen, F.sum("core").alias("total")))
        if seen.get.get("total") == before:
            break
        before = seen.get.get("total")
    return vertices.join(cores, "id", "left").select("id", F.coalesce("core", F.lit(0).cast("long")).alias("core"))


def coordinated_retweets(posts: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Pairs of users who retweeted the same post at most ``max_gap_seconds`` apart, with how many posts and how closely.

    Retweets of a post are joined within slots as long as the gap and with the
    slot after, so a post retweeted for days is no single group; what is still
    large, Spark splits on both sides of the join.
    """
    gap = max_gap_seconds * 1_000_000
    retweets = posts.select(
        F.col("retweeted_status.id").alias("post"), F.col("user.screen_name").alias("user"), F.unix_micros("created_at").alias("at")
    ).where(F.col("post").isNotNull() & F.col("user").isNotNull()).distinct().withColumn("slot", F.floor(F.col("at") / gap))
    ahead = F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead")
    earlier = retweets.select("post", F.col("user").alias("a"), F.col("at").alias("at_a"), "slot", ahead).withColumn(
        "slot", F.col("slot") + F.col("ahead")
    )
    later = retweets.select("post", F.col("user").alias("b"), F.col("at").alias("at_b"), "slot")
    apart = F.abs(F.col("at_b") - F.col("at_a"))
    # Within one slot each pair comes up in both orders; between two slots it comes up once.
    met = earlier.join(later, ["post", "slot"]).where(
        (apart <= gap) & ((F.col("a") < F.col("b")) | ((F.col("ahead") == 1) & (F.col("a") > F.col("b"))))
    )
    by_post = met.groupBy(F.least("a", "b").alias("user_a"), F.greatest("a", "b").alias("user_b"), "post").agg(F.min(apart).alias("apart"))
    return by_post.groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("together"), (F.min("apart") / 1_000_000).alias("closest_seconds")
    )


COORDINATED_RETWEETS_SQL = """
WITH r AS (
  SELECT DISTINCT retweeted_status.id AS post, "user".screen_name AS u, epoch_us(created_at) AS t FROM posts
  WHERE retweeted_status.id IS NOT NULL AND "user".screen_name IS NOT NULL)
SELECT a.u AS user_a, b.u AS user_b, count(DISTINCT a.post) AS together, min(abs(a.t - b.t)) / 1e6 AS closest_seconds
FROM r a JOIN r b ON a.post = b.post AND a.u < b.u AND abs(a.t - b.t) <= 60000000
GROUP BY 1, 2
"""
