"""Hashtag occurrence reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tertulia.functions.text import hashtag_tokens
from tertulia.functions.time import date_in_zone


def hashtag_counts(posts: DataFrame, mode: str) -> DataFrame:
    """Occurrences of each hashtag token; a tag twice in one post counts twice.

    Tokens are filtered inside the array before the explode, and the count
    is a partial aggregate, so only (tag, partial count) pairs are shuffled.
    """
    return (
        posts.select(F.explode(hashtag_tokens(F.col("text"), mode)).alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("num"))
        .orderBy(F.desc("num"), F.asc("hashtag"))
    )


def hashtags_original(posts: DataFrame) -> DataFrame:
    """Case-folded hashtags in original posts."""
    return hashtag_counts(posts.where(F.col("retweeted_status").isNull()), "folded")


def hashtags_geo(posts: DataFrame) -> DataFrame:
    """Case-kept hashtags in geotagged posts, retweets included."""
    return hashtag_counts(posts.where(F.col("place").isNotNull()), "delimited")


# Tokenizers written for DuckDB, the same rules as tertulia.functions.text.
FOLDED_TOKENS_SQL = (
    "list_transform(list_filter(regexp_split_to_array(coalesce(text, ''), "
    "'[\\t-\\r\\x{1c}-\\x{1f}\\x{85}\\p{Z}]+'), lambda t: starts_with(t, '#')), lambda t: upper(t))"
)
DELIMITED_TOKENS_SQL = (
    "list_filter(string_split(translate(replace(coalesce(text, ''), '#', ' #'), '@,:', '   '), ' '), "
    "lambda t: contains(t, '#'))"
)

HASHTAGS_ORIGINAL_SQL = f"""
SELECT hashtag, count(*) AS num
FROM (SELECT unnest({FOLDED_TOKENS_SQL}) AS hashtag FROM posts WHERE retweeted_status IS NULL)
GROUP BY hashtag
"""

HASHTAGS_GEO_SQL = f"""
SELECT hashtag, count(*) AS num
FROM (SELECT unnest({DELIMITED_TOKENS_SQL}) AS hashtag FROM posts WHERE place IS NOT NULL)
GROUP BY hashtag
"""


def hashtag_daily_trend(posts: DataFrame) -> DataFrame:
    """Case-folded hashtag occurrences per UTC day over all posts."""
    return (
        posts.select(
            date_in_zone(F.col("created_at")).alias("day"),
            F.explode(hashtag_tokens(F.col("text"), "folded")).alias("hashtag"),
        )
        .groupBy("day", "hashtag")
        .agg(F.count(F.lit(1)).alias("num"))
    )


HASHTAG_DAILY_TREND_SQL = f"""
SELECT day, hashtag, count(*) AS num
FROM (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, unnest({FOLDED_TOKENS_SQL}) AS hashtag FROM posts)
GROUP BY day, hashtag
"""


def hashtags_by_capital(posts: DataFrame, capitals: DataFrame) -> DataFrame:
    """Case-kept hashtag occurrences per district capital.

    ``capitals`` is a one-column frame of capital names (already size-checked
    and broadcast by the caller when small); the join keeps only posts placed
    exactly at a capital.
    """
    placed = posts.where(F.col("place").isNotNull()).select(F.col("place.name").alias("capital"), "text")
    return (
        placed.join(capitals, "capital", "left_semi")
        .select("capital", F.explode(hashtag_tokens(F.col("text"), "delimited")).alias("hashtag"))
        .groupBy("capital", "hashtag")
        .agg(F.count(F.lit(1)).alias("num"))
    )


HASHTAGS_BY_CAPITAL_SQL = f"""
SELECT capital, hashtag, count(*) AS num
FROM (SELECT place.name AS capital, unnest({DELIMITED_TOKENS_SQL}) AS hashtag
      FROM posts WHERE place IS NOT NULL AND place.name IN (SELECT capital FROM provinces))
GROUP BY capital, hashtag
"""


def approx_top_hashtags(posts: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent case-folded hashtags over all posts, estimated in one pass.

    Each task keeps a sketch of at most ``tracked`` hashtags, and only the
    sketches are merged, so nothing is shuffled by hashtag.  Counts are exact
    while there are no more hashtags than that.
    """
    tags = posts.select(F.explode(hashtag_tokens(F.col("text"), "folded")).alias("hashtag"))
    top = tags.agg(F.call_function("approx_top_k", F.col("hashtag"), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("hashtag"), F.col("t.count").cast("double").alias("num")
    ).orderBy(F.desc("num"), F.asc("hashtag"))


def place_top_hashtags(posts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most used case-kept hashtags at each place, ties by hashtag.

    Counts are aggregated per (place, tag) first; ``row_number() <= k``
    becomes a partial per-place limit before the shuffle by place, so a
    busy place never gathers all its tags into one task.
    """
    counts = (
        posts.where(F.col("place").isNotNull())
        .select(F.col("place.name").alias("name"), F.explode(hashtag_tokens(F.col("text"), "delimited")).alias("hashtag"))
        .groupBy("name", "hashtag")
        .agg(F.count(F.lit(1)).alias("num"))
    )
    w = Window.partitionBy("name").orderBy(F.desc("num"), F.asc("hashtag"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "name", "rank", "hashtag", "num"
    )


PLACE_TOP_HASHTAGS_SQL = f"""
SELECT name, rank, hashtag, num FROM (
  SELECT name, hashtag, num,
         CAST(row_number() OVER (PARTITION BY name ORDER BY num DESC, hashtag) AS INTEGER) AS rank
  FROM (SELECT name, hashtag, count(*) AS num
        FROM (SELECT place.name AS name, unnest({DELIMITED_TOKENS_SQL}) AS hashtag FROM posts WHERE place IS NOT NULL)
        GROUP BY name, hashtag))
WHERE rank <= 3
"""


def hashtag_adoption(posts: DataFrame) -> DataFrame:
    """Per case-folded hashtag and UTC day: distinct authors using it and days since it first appeared.

    Distinct authors are counted per (tag, day) first (a two-phase distinct
    aggregate, so a dominant tag is spread over tasks by author); the first
    day comes from a window over those per-day rows, at most one row per
    day for each tag.
    """
    uses = posts.select(
        date_in_zone(F.col("created_at")).alias("day"),
        F.col("user.screen_name").alias("author"),
        F.explode(hashtag_tokens(F.col("text"), "folded")).alias("hashtag"),
    )
    daily = uses.groupBy("hashtag", "day").agg(F.count_distinct("author").alias("authors"))
    first = F.min("day").over(Window.partitionBy("hashtag"))
    return daily.select("hashtag", "day", F.datediff(F.col("day"), first).alias("days_since_first"), "authors")


HASHTAG_ADOPTION_SQL = f"""
WITH d AS (
  SELECT hashtag, day, count(DISTINCT author) AS authors
  FROM (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, "user".screen_name AS author,
               unnest({FOLDED_TOKENS_SQL}) AS hashtag FROM posts)
  GROUP BY hashtag, day)
SELECT hashtag, day, CAST(date_diff('day', min(day) OVER (PARTITION BY hashtag), day) AS INTEGER) AS days_since_first,
       authors
FROM d
"""


def hashtag_representation(counts: DataFrame, sample_counts: DataFrame) -> DataFrame:
    """Each hashtag's share of all uses beside its share in a sample; above 1 the sample gives it more weight.

    Both inputs are ``hashtag, num``.  Hashtags that the sample lacks have 0
    there; when it has no hashtags at all, its shares are null.
    """
    total = lambda df, name: df.agg(F.sum("num").alias(name))
    both = counts.select("hashtag", F.col("num").alias("num_all")).join(
        sample_counts.select("hashtag", F.col("num").alias("num_sample")), "hashtag", "left"
    )
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    return (
        both.crossJoin(total(counts, "all_uses")).crossJoin(total(sample_counts, "sample_uses"))  # one row each
        .withColumn("num_sample", F.coalesce("num_sample", F.lit(0)))
        .withColumn("share_all", share("num_all", "all_uses"))
        .withColumn("share_sample", share("num_sample", "sample_uses"))
        .select(
            "hashtag", "num_all", "num_sample", "share_all", "share_sample",
            F.try_divide("share_sample", "share_all").alias("representation"),
        )
    )


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Case-folded hashtags that original posts carry together, and how much more often than chance (``lift``).

    Copies and recaptures of a post count as one post with all their hashtags.
    Pairs are made inside each post, so a hashtag in every post makes no large
    group; only counts are joined.
    """
    originals = posts.where(F.col("retweeted_status").isNull())
    carried = originals.select("id", F.explode(hashtag_tokens(F.col("text"), "folded")).alias("hashtag")).distinct()
    uses = carried.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    tags = carried.groupBy("id").agg(F.sort_array(F.collect_list("hashtag")).alias("tags")).where(F.size("tags") > 1)
    first = tags.select(F.posexplode("tags").alias("at", "hashtag_a"), "tags")
    pairs = first.select("hashtag_a", F.explode(F.expr("slice(tags, at + 2, size(tags))")).alias("hashtag_b"))
    together = pairs.groupBy("hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("together"))
    of = lambda side: uses.select(F.col("hashtag").alias(f"hashtag_{side}"), F.col("n").alias(f"posts_{side}"))
    total = originals.agg(F.count_distinct("id").alias("total"))
    return together.join(of("a"), "hashtag_a").join(of("b"), "hashtag_b").crossJoin(total).select(  # total is one row
        "hashtag_a", "hashtag_b", "together", "posts_a", "posts_b",
        (F.col("together").cast("double") * F.col("total") / (F.col("posts_a").cast("double") * F.col("posts_b"))).alias("lift"),
    )


HASHTAG_PAIRS_SQL = f"""
WITH o AS (SELECT id, text FROM posts WHERE retweeted_status IS NULL),
t AS (SELECT DISTINCT id, unnest({FOLDED_TOKENS_SQL}) AS h FROM o),
n AS (SELECT h, count(*) AS n FROM t GROUP BY h)
SELECT a.h AS hashtag_a, b.h AS hashtag_b, count(*) AS together, any_value(p.n) AS posts_a, any_value(q.n) AS posts_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT id) FROM o) / (any_value(p.n)::DOUBLE * any_value(q.n)) AS lift
FROM t a JOIN t b ON a.id = b.id AND a.h < b.h JOIN n p ON p.h = a.h JOIN n q ON q.h = b.h
GROUP BY 1, 2
"""
