"""Geotagged activity per place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tertulia.functions.time import hour_in_zone
from tertulia.operators import author


def place_counts(posts: DataFrame, distinct: bool = True) -> DataFrame:
    """Geotagged posts per place name; a null name is its own group.

    ``distinct=True`` counts distinct document ids, ``distinct=False`` counts rows.
    """
    geo = posts.where(F.col("place").isNotNull())
    n = F.count_distinct("_id") if distinct else F.count(F.lit(1))
    return (
        geo.groupBy(F.col("place.name").alias("name"))
        .agg(n.alias("tweets"))
        .orderBy(F.desc("tweets"), F.asc_nulls_first("name"))
    )


PLACE_COUNTS_SQL = """
SELECT place.name AS name, count(DISTINCT _id) AS tweets FROM posts WHERE place IS NOT NULL GROUP BY 1
"""


def place_hour_activity(posts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Geotagged posts per (place name, hour of day)."""
    return (
        posts.where(F.col("place").isNotNull())
        .select(F.col("place.name").alias("name"), hour_in_zone(F.col("created_at"), tz).alias("hour"))
        .groupBy("name", "hour")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


PLACE_HOUR_ACTIVITY_SQL = """
SELECT place.name AS name, CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS posts
FROM posts WHERE place IS NOT NULL GROUP BY 1, 2
"""


def approx_distinct_authors_per_place(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per place with a HyperLogLog++ sketch per group.

    Sketches merge map-side, so a place holding a large share of the posts
    costs one fixed-size sketch per task instead of its full author set.
    """
    return (
        posts.where(F.col("place").isNotNull())
        .groupBy(F.col("place.name").alias("name"))
        .agg(F.approx_count_distinct(author(), rsd).cast("double").alias("authors"))
    )


def place_language_mix(posts: DataFrame) -> DataFrame:
    """Geotagged posts per (place name, detected language) and the language's share of the place.

    The share window runs over already aggregated (place, language) cells:
    one row per language at each place.
    """
    cells = (
        posts.where(F.col("place").isNotNull())
        .groupBy(F.col("place.name").alias("name"), "lang")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    return cells.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("name")))


PLACE_LANGUAGE_MIX_SQL = """
SELECT name, lang, posts, posts / sum(posts) OVER (PARTITION BY name) AS share
FROM (SELECT place.name AS name, lang, count(*) AS posts FROM posts WHERE place IS NOT NULL GROUP BY 1, 2)
"""
