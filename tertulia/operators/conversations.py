"""Conversations: replies traced back to the post that started them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tertulia.session import ensure_checkpoint_dir


def trace_replies(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the root of every reply: ``(id, root_id, depth)``, and the ids of replies that have none.

    Each round, a reply that still points at another reply takes over what that
    one points at, so the distance covered doubles and a chain of a million
    replies needs about twenty rounds.  Depths along a chain leave no gap:
    when a round brings no reply to a root, those left over run into a loop.

    ``links.id`` must be unique; rows without ``in_reply_to_status_id`` are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    replies = links.where(F.col("in_reply_to_status_id").isNotNull()).select("id", F.col("in_reply_to_status_id").alias("at"))
    ids = replies.select(F.col("id").alias("at"), F.lit(True).alias("is_reply"))
    first = replies.join(ids, "at", "left").select("id", "at", F.lit(1).cast("long").alias("depth"), F.col("is_reply").isNull().alias("done"))
    steps = []
    while True:
        # Replies that reached a root are counted while the round is checkpointed: one job per round.
        seen = Observation()
        step = first if not steps else open_replies.join(known, "at").select(
            "id", F.col("next").alias("at"), (F.col("depth") + F.col("more")).alias("depth"), "done"
        )
        step = step.observe(seen, F.count_if("done").alias("done"), F.count_if(~F.col("done")).alias("open")).checkpoint()
        counts = seen.get
        steps.append(step.where("done").select("id", F.col("at").alias("root_id"), "depth"))
        open_replies = step.where(~F.col("done")).select("id", "at", "depth")
        if not counts.get("open") or not counts.get("done"):
            return reduce(DataFrame.union, steps), open_replies.select("id")
        settled = reduce(DataFrame.union, steps).withColumn("done", F.lit(True))
        known = settled.union(open_replies.withColumn("done", F.lit(False))).toDF("at", "next", "more", "done")


def conversation_summary(replies: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per conversation from ``replies(root_id, depth, screen_name, created_at)``.

    ``root_captured`` tells whether the post that started it is in ``posts``.
    """
    roots = replies.select(F.col("root_id").alias("id")).distinct()
    captured = posts.select("id").join(roots, "id", "left_semi").distinct()
    threads = replies.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_distinct("screen_name").alias("participants"),
        F.max("depth").alias("max_depth"),
        F.min("created_at").alias("first_reply_at"),
        F.max("created_at").alias("last_reply_at"),
    )
    return threads.join(captured, F.col("root_id") == F.col("id"), "left").select(
        *threads.columns, F.col("id").isNotNull().alias("root_captured")
    )


CONVERSATION_THREADS_SQL = """
WITH RECURSIVE r AS (
  SELECT id, in_reply_to_status_id AS parent, screen_name, created_at FROM post_links WHERE in_reply_to_status_id IS NOT NULL),
traced AS (
  SELECT id, parent AS root_id, 1 AS depth, screen_name, created_at FROM r WHERE parent NOT IN (SELECT id FROM r)
  UNION ALL
  SELECT r.id, root_id, depth + 1, r.screen_name, r.created_at FROM traced JOIN r ON r.parent = traced.id)
SELECT root_id, count(*) AS replies, count(DISTINCT screen_name) AS participants, max(depth) AS max_depth,
       min(created_at) AS first_reply_at, max(created_at) AS last_reply_at,
       root_id IN (SELECT id FROM posts) AS root_captured
FROM traced GROUP BY root_id
"""


def reply_responsiveness(links: DataFrame) -> DataFrame:
    """Per user who was written to: replies received from others, how many were answered, and the median wait.

    A reply counts as answered once, from the user's earliest answer to it; an
    answer dated before the reply gives a negative wait.  The median is exact:
    equal waits are counted first, and a user's counts are sorted, not gathered.
    """
    me, other = F.col("in_reply_to_screen_name"), F.col("screen_name")
    received = links.where(me != other).select("id", me.alias("user"), F.unix_micros("created_at").alias("at"))
    answers = links.where(F.col("in_reply_to_status_id").isNotNull()).groupBy(
        F.col("in_reply_to_status_id").alias("id"), other.alias("user")
    ).agg(F.min(F.unix_micros("created_at")).alias("answered_at"))
    waits = received.join(answers, ["id", "user"], "left").groupBy("user", (F.col("answered_at") - F.col("at")).alias("wait")).agg(
        F.count(F.lit(1)).alias("n")
    )
    upto = Window.partitionBy("user").orderBy(F.col("wait").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy("user")
    answered = F.when(F.col("wait").isNotNull(), F.col("n"))
    ranked = waits.withColumn("last", F.sum("n").over(upto)).withColumn("answered", F.coalesce(F.sum(answered).over(every), F.lit(0)))
    # The middle answers are number (answered + 1) div 2 and answered div 2 + 1, the same one when the number is odd.
    holds = lambda rank: (F.col("last") >= rank) & (F.col("last") - F.col("n") < rank) & F.col("wait").isNotNull()
    middle = lambda rank: F.max(F.when(holds(F.expr(rank)), F.col("wait")))
    return ranked.groupBy(F.col("user").alias("screen_name")).agg(
        F.sum("n").alias("received"), F.max("answered").alias("answered"), (F.max("answered") / F.sum("n")).alias("answered_share"),
        ((middle("(answered + 1) div 2") + middle("answered div 2 + 1")) / 2_000_000).alias("median_wait_seconds"),
    )


REPLY_RESPONSIVENESS_SQL = """
WITH r AS (
  SELECT id, in_reply_to_screen_name AS u, created_at FROM post_links WHERE in_reply_to_screen_name <> screen_name),
a AS (
  SELECT in_reply_to_status_id AS id, screen_name AS u, min(created_at) AS first FROM post_links
  WHERE in_reply_to_status_id IS NOT NULL GROUP BY 1, 2)
SELECT r.u AS screen_name, count(*) AS received, count(a.first) AS answered, count(a.first) / count(*) AS answered_share,
       median((epoch_us(a.first) - epoch_us(r.created_at)) / 1e6) AS median_wait_seconds
FROM r LEFT JOIN a ON a.id = r.id AND a.u = r.u GROUP BY 1
"""
