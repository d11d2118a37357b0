"""Stored summaries that merge: distinct authors for every total of a dashboard, followers for any span of days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tertulia.functions.time import date_in_zone

DIMENSIONS = ["day", "place", "lang"]
# 2**14 registers: the estimate of distinct authors has a standard error of 0.8%.
AUTHOR_SKETCH_SIZE = 14
# Ranks read from a sketch of this size are about 0.3 points off; merging adds nothing to that.
FOLLOWER_SKETCH_SIZE = 1000
PERCENTILES = (10, 25, 50, 75, 90, 99)


def activity_cells(posts: DataFrame) -> DataFrame:
    """Rows and a sketch of the authors for each day, place and language that occur together.

    A null place or language is a value of its own.
    """
    # The sketch passes over empty strings, so every name gets a letter in front.
    author = F.concat(F.lit("@"), F.col("user.screen_name"))
    cells = posts.select(date_in_zone(F.col("created_at")).alias("day"), F.col("place.name").alias("place"), "lang", author.alias("author"))
    return cells.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("posts"), F.hll_sketch_agg("author", AUTHOR_SKETCH_SIZE).alias("authors")
    )


def activity_cube(cells: DataFrame) -> DataFrame:
    """Posts and estimated distinct authors of every cell and of all totals over days, places and languages.

    Only the cells are repeated for the eight levels, never the posts.  A
    dimension that is totalled over is null and its ``all_`` flag is true.
    """
    totalled = [(F.grouping(name) == 1).alias(f"all_{name}s") for name in ("day", "place")] + [(F.grouping("lang") == 1).alias("all_langs")]
    return cells.cube(*DIMENSIONS).agg(
        *totalled, F.sum("posts").alias("posts"), F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("authors")
    )


def daily_followers(posts: DataFrame) -> DataFrame:
    """One row per UTC day: posts whose author's follower count is known, and a quantile sketch of those counts."""
    followers = F.col("user.followers_count")
    return posts.where(followers.isNotNull()).groupBy(date_in_zone(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.kll_sketch_agg_bigint(followers, FOLLOWER_SKETCH_SIZE).alias("sketch")
    )


def _percentiles(merged: DataFrame, keys: list[str], percentiles: tuple[int, ...]) -> DataFrame:
    read = lambda p: F.struct(
        F.lit(p).alias("percentile"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias("followers")
    )
    rows = merged.where(F.col("posts") > 0).select(*keys, "posts", F.explode(F.array(*[read(p) for p in percentiles])).alias("q"))
    return rows.select(*keys, "q.percentile", "posts", "q.followers")


def _merged() -> list[Column]:
    return [F.sum("posts").alias("posts"), F.kll_merge_agg_bigint("sketch").alias("sketch")]


def followers_between(daily: DataFrame, first: date, last: date, percentiles: tuple[int, ...] = PERCENTILES) -> DataFrame:
    """Percentiles of followers over the posts from ``first`` to ``last``, both included, from the stored days alone."""
    return _percentiles(daily.where(F.col("day").between(first, last)).agg(*_merged()), [], percentiles)


def rolling_followers(daily: DataFrame, days: int = 7, percentiles: tuple[int, ...] = PERCENTILES) -> DataFrame:
    """For each stored day, percentiles of followers over the ``days`` calendar days that end on it."""
    ends = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1)))
    spans = daily.select(ends.alias("end"), "posts", "sketch").join(daily.select(F.col("day").alias("end")), "end", "left_semi")
    merged = spans.groupBy(F.col("end").alias("day")).agg(*_merged())
    return _percentiles(merged, ["day"], percentiles)
