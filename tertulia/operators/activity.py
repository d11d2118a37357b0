"""When posts are published: hour and day profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tertulia.functions.sampling import keep
from tertulia.functions.time import date_in_zone, day_label, hour_in_zone


def post_times(posts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Hour of day and ``MM-dd-yy`` day of every post in zone ``tz``, oldest first."""
    ts = F.col("created_at")
    return posts.select("created_at", hour_in_zone(ts, tz).alias("hour"), day_label(ts, tz).alias("day")).orderBy(
        "created_at"
    )


POST_TIMES_SQL = """
SELECT created_at, CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       strftime(created_at AT TIME ZONE 'UTC', '%m-%d-%y') AS day
FROM posts
"""


def hour_day_counts(posts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows per (hour, day) cell that has any post, busiest first."""
    ts = F.col("created_at")
    return (
        posts.select(hour_in_zone(ts, tz).alias("hour"), day_label(ts, tz).alias("day"))
        .groupBy("hour", "day")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "day", "hour")
    )


HOUR_DAY_COUNTS_SQL = """
SELECT CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       strftime(created_at AT TIME ZONE 'UTC', '%m-%d-%y') AS day, count(*) AS count
FROM posts GROUP BY 1, 2
"""


def hourly_profile(posts: DataFrame, fraction: float = 0.01, seed: int = 42, tz: str = "UTC") -> DataFrame:
    """Mean posts per hour of day estimated from a seeded hash sample, scaled by ``1 / fraction``.

    The mean covers only the (hour, day) cells present in the sample, so
    quiet hours are overestimated; that matches the established report.
    """
    sample = posts.where(keep(seed, F.col("_id"), fraction))
    cells = hour_day_counts(sample, tz)
    return (
        cells.groupBy("hour")
        .agg((F.avg("count") * F.lit(1.0 / fraction)).alias("tweets"))
        .orderBy("hour")
    )


def hash_keep_sql(fraction: float, seed: int = 42, key: str = "_id") -> str:
    """DuckDB predicate for the seeded MD5 sample."""
    return (
        f"(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT / 4294967296.0) < {fraction!r}"
    )


HOURLY_PROFILE_SQL = f"""
SELECT hour, avg(count) * (1.0 / 0.01) AS tweets FROM (
  SELECT CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
         strftime(created_at AT TIME ZONE 'UTC', '%m-%d-%y') AS day, count(*) AS count
  FROM posts WHERE {hash_keep_sql(0.01)} GROUP BY 1, 2)
GROUP BY hour
"""


def hourly_profile_full(posts: DataFrame) -> DataFrame:
    """Mean posts per UTC hour over every day from the first to the last post day, all 24 hours.

    One aggregate counts each hour and notes its first and last day, so posts
    are read once; the window then spans no more than 24 rows.
    """
    ts = F.col("created_at")
    per_hour = posts.select(hour_in_zone(ts).alias("hour"), date_in_zone(ts).alias("day")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    hours = posts.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    every = Window.partitionBy()
    days = F.datediff(F.max("last").over(every), F.min("first").over(every)) + 1
    return (
        hours.join(per_hour, "hour", "left")
        .select("hour", (F.coalesce(F.col("n"), F.lit(0)) / days).alias("tweets"))
        .orderBy("hour")
    )


HOURLY_PROFILE_FULL_SQL = """
WITH h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
c AS (SELECT CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS n FROM posts GROUP BY 1),
d AS (SELECT date_diff('day', min(CAST(created_at AT TIME ZONE 'UTC' AS DATE)),
                       max(CAST(created_at AT TIME ZONE 'UTC' AS DATE))) + 1 AS days FROM posts)
SELECT h.hour, coalesce(c.n, 0)::DOUBLE / d.days AS tweets FROM h LEFT JOIN c ON h.hour = c.hour CROSS JOIN d
"""
