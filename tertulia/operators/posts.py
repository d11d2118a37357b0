"""Row selections and size reports over the captured posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tertulia.functions.capture import capture_time
from tertulia.functions.time import date_in_zone
from tertulia.operators import POST_COLUMNS


def geotagged_posts(posts: DataFrame) -> DataFrame:
    """Every row with a place; a place whose name is null still counts as geotagged."""
    return posts.where(F.col("place").isNotNull()).select(*POST_COLUMNS)


GEOTAGGED_POSTS_SQL = """
SELECT _id, id, created_at, lang, text, "user", retweeted_status, place
FROM posts WHERE place IS NOT NULL
"""


def original_posts(posts: DataFrame) -> DataFrame:
    """Id and text of rows that are not retweets (the whole retweeted_status struct is null)."""
    return posts.where(F.col("retweeted_status").isNull()).select("_id", "text")


ORIGINAL_POSTS_SQL = "SELECT _id, text FROM posts WHERE retweeted_status IS NULL"


def texts_in_language(posts: DataFrame, lang: str = "es") -> DataFrame:
    """Id and text of rows whose detected post language is exactly ``lang``."""
    return posts.where(F.col("lang") == lang).select("_id", "text")


SPANISH_TEXTS_SQL = "SELECT _id, text FROM posts WHERE lang = 'es'"


def post_count(posts: DataFrame) -> DataFrame:
    """One row: rows, distinct documents, distinct posts, originals, retweets, geotagged rows."""
    is_rt = F.col("retweeted_status").isNotNull()
    return posts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_id").alias("documents"),
        F.count_distinct("id").alias("posts"),
        F.count_if(~is_rt).alias("originals"),
        F.count_if(is_rt).alias("retweets"),
        F.count_if(F.col("place").isNotNull()).alias("geotagged"),
    )


POST_COUNT_SQL = """
SELECT count(*) AS rows, count(DISTINCT _id) AS documents, count(DISTINCT id) AS posts,
       count(*) FILTER (WHERE retweeted_status IS NULL) AS originals,
       count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS retweets,
       count(*) FILTER (WHERE place IS NOT NULL) AS geotagged
FROM posts
"""


def duplicate_posts(posts: DataFrame) -> DataFrame:
    """Post ids captured in more than one row, with row and document counts and capture span."""
    cap = capture_time(F.col("_id"))
    return (
        posts.select("id", "_id", cap.alias("capture"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_id").alias("documents"),
            F.min("capture").alias("first_capture"),
            F.max("capture").alias("last_capture"),
        )
        .where(F.col("rows") > 1)
    )


DUPLICATE_POSTS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT _id) AS documents,
       to_timestamp(min(('0x' || substr(_id, 1, 8))::BIGINT)) AS first_capture,
       to_timestamp(max(('0x' || substr(_id, 1, 8))::BIGINT)) AS last_capture
FROM posts GROUP BY id HAVING count(*) > 1
"""


def language_mix_daily(posts: DataFrame) -> DataFrame:
    """Posts per (UTC day, detected language) and the language's share of that day."""
    daily = (
        posts.select(date_in_zone(F.col("created_at")).alias("day"), "lang")
        .groupBy("day", "lang")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    # The window runs over already aggregated (day, lang) cells: a handful per day.
    day_total = F.sum("posts").over(Window.partitionBy("day"))
    return daily.withColumn("share", F.col("posts") / day_total).orderBy("day", F.desc("posts"), "lang")


LANGUAGE_MIX_DAILY_SQL = """
SELECT day, lang, posts, posts / sum(posts) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, lang, count(*) AS posts
      FROM posts GROUP BY 1, 2)
"""


def retweet_share_by_language(posts: DataFrame) -> DataFrame:
    """Per detected post language: rows, retweets among them and the retweet share."""
    is_rt = F.col("retweeted_status").isNotNull()
    return (
        posts.groupBy("lang")
        .agg(F.count(F.lit(1)).alias("posts"), F.count_if(is_rt).alias("retweets"))
        .withColumn("retweet_share", F.col("retweets") / F.col("posts"))
        .orderBy(F.desc("posts"), "lang")
    )


RETWEET_SHARE_BY_LANGUAGE_SQL = """
SELECT lang, count(*) AS posts, count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS retweets,
       (count(*) FILTER (WHERE retweeted_status IS NOT NULL))::DOUBLE / count(*) AS retweet_share
FROM posts GROUP BY lang
"""
