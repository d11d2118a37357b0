"""Running reports over posts as the capture streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tertulia.functions.text import folded_hashtags
from tertulia.functions.time import day_label, hour_in_zone
from tertulia.operators import retweeted_author
from tertulia.session import new_run_dir
from tertulia.sources.tables import stream
from tertulia.streaming.common import StreamTarget, current_result, update_changelog


def retweet_counts(posts: DataFrame) -> DataFrame:
    """Running retweets received per original author (rows, repeats included)."""
    return (
        posts.where(F.col("retweeted_status").isNotNull())
        .groupBy(retweeted_author().alias("screen_name"))
        .agg(F.count(F.lit(1)).alias("retweeted"))
    )


def hour_day_counts(posts: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Running posts per UTC hour window.

    Counting per one-hour event-time window lets the watermark retire a
    cell once no post can still arrive for it, so state stays bounded while
    posts up to ``lateness`` late are still counted in their own cell.
    """
    return (
        posts.withWatermark("created_at", lateness)
        .groupBy(F.window("created_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Running case-folded hashtag counts over original posts."""
    return (
        posts.where(F.col("retweeted_status").isNull())
        .select(F.explode(folded_hashtags(F.col("text"))).alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("num"))
    )


def start_retweet_counts(posts: DataFrame, target: StreamTarget, **trigger) -> StreamingQuery:
    return update_changelog(retweet_counts(posts), target, **trigger)


def start_hour_day_counts(posts: DataFrame, target: StreamTarget, **trigger) -> StreamingQuery:
    return update_changelog(hour_day_counts(posts), target, **trigger)


def start_hashtag_counts(posts: DataFrame, target: StreamTarget, **trigger) -> StreamingQuery:
    return update_changelog(hashtag_counts(posts), target, **trigger)


def retweet_counts_result(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return current_result(spark, target, ["screen_name"], "screen_name string, retweeted bigint")


def hour_day_counts_result(spark: SparkSession, target: StreamTarget) -> DataFrame:
    cells = current_result(spark, target, ["w"], "w struct<start:timestamp,end:timestamp>, count bigint")
    start = F.col("w.start")
    return cells.select(hour_in_zone(start).alias("hour"), day_label(start).alias("day"), "count")


def hashtag_counts_result(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return current_result(spark, target, ["hashtag"], "hashtag string, num bigint")


def stream_retweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the posts table as a stream and return the running retweet counts."""
    target = StreamTarget.under(new_run_dir(spark, "stream_retweet_counts"))
    start_retweet_counts(stream(spark, data_dir, "posts"), target)
    return retweet_counts_result(spark, target)


def stream_hour_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    target = StreamTarget.under(new_run_dir(spark, "stream_hour_day_counts"))
    start_hour_day_counts(stream(spark, data_dir, "posts"), target)
    return hour_day_counts_result(spark, target)


def stream_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    target = StreamTarget.under(new_run_dir(spark, "stream_hashtag_counts"))
    start_hashtag_counts(stream(spark, data_dir, "posts"), target)
    return hashtag_counts_result(spark, target)


SESSION_GAP_SECONDS = 30 * 60


def author_slots(posts: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS, watermark: str | None = None) -> DataFrame:
    """Running first and last time of each post, by author and slots as long as the gap that ends a session.

    Posts of one slot always share a session, so late posts only ever add to
    their slot.  Without ``watermark`` every post counts, however late; with
    one, posts that late are left out and state stays bounded.
    """
    if watermark:
        posts = posts.withWatermark("created_at", watermark)
    slot = F.floor(F.unix_micros("created_at") / (max_gap_seconds * 1_000_000))
    return posts.where(F.col("user.screen_name").isNotNull()).groupBy(
        F.col("user.screen_name").alias("screen_name"), slot.alias("slot"), "id"
    ).agg(F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"))


def start_author_sessions(posts: DataFrame, target: StreamTarget, **trigger) -> StreamingQuery:
    return update_changelog(author_slots(posts), target, **trigger)


def author_sessions_result(spark: SparkSession, target: StreamTarget, max_gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each author so far: slots whose posts lie no further apart than the gap, joined."""
    posts = current_result(
        spark, target, ["screen_name", "slot", "id"],
        "screen_name string, slot bigint, id bigint, started_at timestamp, ended_at timestamp",
    )
    span = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")]
    slots = posts.groupBy("screen_name", "slot").agg(*span, F.count(F.lit(1)).alias("posts"))
    in_order = Window.partitionBy("screen_name").orderBy("slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    starts = slots.withColumn("starts", F.coalesce(pause > max_gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = starts.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("screen_name", "session").agg(*span, F.sum("posts").alias("posts")).drop("session")


def author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the posts table as a stream and return when each author sat down to post."""
    target = StreamTarget.under(new_run_dir(spark, "author_sessions"))
    start_author_sessions(stream(spark, data_dir, "posts"), target)
    return author_sessions_result(spark, target)


AUTHOR_SESSIONS_SQL = """
WITH p AS (SELECT "user".screen_name AS screen_name, created_at, id FROM posts WHERE "user".screen_name IS NOT NULL),
s AS (
  SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE, true) AS starts FROM p
  WINDOW w AS (PARTITION BY screen_name ORDER BY created_at)),
n AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY screen_name ORDER BY created_at, starts DESC
                                                 ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT screen_name, min(created_at) AS started_at, max(created_at) AS ended_at, count(DISTINCT id) AS posts
FROM n GROUP BY screen_name, session
"""
