"""Author activity, retweets received and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tertulia.functions.time import date_in_zone
from tertulia.operators import author, retweeted_author


def user_activity(posts: DataFrame, lang: str = "es", distinct: bool = True) -> DataFrame:
    """Per author whose profile language is exactly ``lang``: posts and peak friend/follower counts.

    ``distinct=True`` counts distinct document ids (repeated documents once);
    ``distinct=False`` counts rows with a non-null id.  The two peaks are
    independent maxima and may come from different posts.
    """
    rows = posts.where(F.col("user.lang") == lang)
    tweets = F.count_distinct("_id") if distinct else F.count("_id")
    return (
        rows.groupBy(author().alias("screen_name"))
        .agg(
            F.max("user.friends_count").alias("friends_count"),
            tweets.alias("tweets"),
            F.max("user.followers_count").alias("followers_count"),
        )
        .orderBy(F.desc("tweets"), F.asc("screen_name"))
    )


USER_ACTIVITY_SQL = """
SELECT "user".screen_name AS screen_name, max("user".friends_count) AS friends_count,
       count(DISTINCT _id) AS tweets, max("user".followers_count) AS followers_count
FROM posts WHERE "user".lang = 'es' GROUP BY 1
"""

USER_ACTIVITY_ROWS_SQL = """
SELECT "user".screen_name AS screen_name, max("user".friends_count) AS friends_count,
       count(_id) AS tweets, max("user".followers_count) AS followers_count
FROM posts WHERE "user".lang = 'es' GROUP BY 1
"""


def retweets_received(posts: DataFrame, distinct: bool = False) -> DataFrame:
    """Retweets received per original author, whatever the retweeter's language.

    Rows with a retweeted_status but no known author form one group with a
    null screen name.  ``distinct`` counts distinct document ids instead of rows.
    """
    rts = posts.where(F.col("retweeted_status").isNotNull())
    n = F.count_distinct("_id") if distinct else F.count("_id")
    return rts.groupBy(retweeted_author().alias("screen_name")).agg(n.alias("retweeted"))


def user_retweets(posts: DataFrame) -> DataFrame:
    return retweets_received(posts, distinct=False).orderBy(F.desc("retweeted"), F.asc("screen_name"))


USER_RETWEETS_SQL = """
SELECT retweeted_status."user".screen_name AS screen_name, count(_id) AS retweeted
FROM posts WHERE retweeted_status IS NOT NULL GROUP BY 1
"""


def user_influence(posts: DataFrame, lang: str = "es", distinct: bool = True) -> DataFrame:
    """Retweets received per post published, for authors with a ``lang`` profile.

    Both sides are aggregated to one row per author before the join, so a
    hugely retweeted account costs one row in the join, not millions.  Only
    authors who were retweeted at least once and posted with that profile
    language appear (inner match).
    """
    activity = user_activity(posts, lang, distinct)
    received = retweets_received(posts, distinct=distinct).where(F.col("screen_name").isNotNull())
    return (
        activity.join(received, "screen_name", "inner")
        .select(
            "screen_name", "friends_count", "followers_count", "tweets", "retweeted",
            F.try_divide(F.col("retweeted").cast("double"), F.col("tweets").cast("double")).alias("ratio_tweet_retweeted"),
        )
        .orderBy(F.desc("ratio_tweet_retweeted"), F.asc("screen_name"))
    )


USER_INFLUENCE_SQL = """
WITH a AS (
  SELECT "user".screen_name AS screen_name, max("user".friends_count) AS friends_count,
         count(DISTINCT _id) AS tweets, max("user".followers_count) AS followers_count
  FROM posts WHERE "user".lang = 'es' GROUP BY 1),
r AS (
  SELECT retweeted_status."user".screen_name AS screen_name, count(DISTINCT _id) AS retweeted
  FROM posts WHERE retweeted_status."user".screen_name IS NOT NULL GROUP BY 1)
SELECT a.screen_name, friends_count, followers_count, tweets, retweeted,
       retweeted::DOUBLE / tweets AS ratio_tweet_retweeted
FROM a JOIN r ON a.screen_name = r.screen_name
"""


USER_INFLUENCE_ROWS_SQL = """
WITH a AS (
  SELECT "user".screen_name AS screen_name, max("user".friends_count) AS friends_count,
         count(*) AS tweets, max("user".followers_count) AS followers_count
  FROM posts WHERE "user".lang = 'es' GROUP BY 1),
r AS (SELECT retweeted_status."user".screen_name AS screen_name, count(*) AS retweeted
      FROM posts WHERE retweeted_status IS NOT NULL GROUP BY 1)
SELECT a.screen_name, friends_count, followers_count, tweets, retweeted, retweeted::DOUBLE / tweets AS ratio_tweet_retweeted
FROM a JOIN r ON a.screen_name = r.screen_name
"""


def retweeted_authors_unranked(posts: DataFrame, lang: str = "es") -> DataFrame:
    """Retweeted authors without a post under a ``lang`` profile, whom the influence ranking leaves out."""
    received = retweets_received(posts, distinct=False).where(F.col("screen_name").isNotNull())
    own = posts.groupBy(author().alias("screen_name")).agg(
        F.count_distinct("_id").alias("own_posts"), F.coalesce(F.bool_or(F.col("user.lang") == lang), F.lit(False)).alias("ranked")
    )
    return (
        received.join(own, "screen_name", "left")
        .where(~F.coalesce("ranked", F.lit(False)))
        .select("screen_name", "retweeted", F.coalesce("own_posts", F.lit(0)).alias("own_posts"))
        .orderBy(F.desc("retweeted"), "screen_name")
    )


RETWEETED_AUTHORS_UNRANKED_SQL = """
SELECT r.screen_name, r.retweeted, coalesce(o.own_posts, 0) AS own_posts
FROM (SELECT retweeted_status."user".screen_name AS screen_name, count(*) AS retweeted
      FROM posts WHERE retweeted_status."user".screen_name IS NOT NULL GROUP BY 1) r
LEFT JOIN (SELECT "user".screen_name AS screen_name, count(DISTINCT _id) AS own_posts FROM posts GROUP BY 1) o
  ON o.screen_name = r.screen_name
WHERE r.screen_name NOT IN (SELECT "user".screen_name FROM posts WHERE "user".lang = 'es' AND "user".screen_name IS NOT NULL)
"""


def retweet_language_flow(posts: DataFrame, user_info: DataFrame) -> DataFrame:
    """Retweets by the retweeter's profile language and the original author's stored profile language.

    Retweets are counted for each author and language before the join, so a
    popular author is a few rows there.  Of several stored profiles the most
    followed counts, then the smallest language.
    """
    counts = posts.where(F.col("retweeted_status").isNotNull()).groupBy(
        retweeted_author().alias("id"), F.col("user.lang").alias("retweeter_lang")
    ).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("followers")).alias("f"), F.col("lang").isNull().alias("none"), "lang"))["lang"]
    profiles = user_info.groupBy("id").agg(best.alias("author_lang"))
    return counts.join(profiles, "id", "left").groupBy("retweeter_lang", "author_lang").agg(F.sum("n").alias("retweets"))


RETWEET_LANGUAGE_FLOW_SQL = """
SELECT p."user".lang AS retweeter_lang, u.lang AS author_lang, count(*) AS retweets
FROM posts p LEFT JOIN (
  SELECT id, lang FROM user_info
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY followers DESC, lang NULLS LAST) = 1) u
  ON u.id = p.retweeted_status."user".screen_name
WHERE p.retweeted_status IS NOT NULL GROUP BY ALL
"""


def influence_with_profiles(influence: DataFrame, user_info: DataFrame) -> DataFrame:
    """Influence rows with the largest stored follower count for the exact screen name.

    Profiles are reduced to one row per id first, so the left join cannot
    multiply influence rows and stays a join of two per-user tables.
    """
    profiles = user_info.groupBy(F.col("id").alias("screen_name")).agg(
        F.max("followers").alias("profile_followers"), F.count(F.lit(1)).alias("profile_rows")
    )
    return (
        influence.join(profiles, "screen_name", "left")
        .select(
            "screen_name", "friends_count", "followers_count", "tweets", "retweeted", "ratio_tweet_retweeted",
            "profile_followers", F.coalesce("profile_rows", F.lit(0)).alias("profile_rows"),
        )
        .orderBy(F.desc("ratio_tweet_retweeted"), F.asc("screen_name"))
    )


INFLUENCE_WITH_PROFILES_SQL = f"""
WITH i AS ({USER_INFLUENCE_SQL}),
p AS (SELECT id, max(followers) AS profile_followers, count(*) AS profile_rows FROM user_info GROUP BY id)
SELECT i.*, p.profile_followers, coalesce(p.profile_rows, 0) AS profile_rows
FROM i LEFT JOIN p ON p.id = i.screen_name
"""


def follower_growth(posts: DataFrame) -> DataFrame:
    """Followers on each author's earliest and latest post, and the gain between them.

    Ties at one instant go to the larger follower count.  ``min_by``/``max_by``
    over a (time, followers) key are partial aggregates, so prolific authors
    are combined map-side rather than gathered into one task.
    """
    followers = F.col("user.followers_count")
    never_first = F.lit(2**63 - 1)
    first_key = F.struct(F.col("created_at"), F.coalesce(-followers, never_first))
    last_key = F.struct(F.col("created_at"), followers)
    return (
        posts.groupBy(author().alias("screen_name"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.min_by(followers, first_key).alias("first_followers"),
            F.max_by(followers, last_key).alias("last_followers"),
        )
        .withColumn("gain", F.col("last_followers") - F.col("first_followers"))
    )


FOLLOWER_GROWTH_SQL = """
WITH r AS (
  SELECT "user".screen_name AS screen_name, "user".followers_count AS f,
         row_number() OVER (PARTITION BY "user".screen_name ORDER BY created_at, "user".followers_count DESC NULLS LAST) AS rf,
         row_number() OVER (PARTITION BY "user".screen_name ORDER BY created_at DESC, "user".followers_count DESC NULLS LAST) AS rl,
         count(*) OVER (PARTITION BY "user".screen_name) AS posts
  FROM posts)
SELECT screen_name, max(posts) AS posts, max(f) FILTER (WHERE rf = 1) AS first_followers,
       max(f) FILTER (WHERE rl = 1) AS last_followers,
       max(f) FILTER (WHERE rl = 1) - max(f) FILTER (WHERE rf = 1) AS gain
FROM r GROUP BY screen_name
"""


def top_retweeted_per_day(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most retweeted authors of each UTC day.

    Counts are aggregated per (day, author) first; the ``row_number() <= k``
    filter lets Spark insert a partial per-day limit before the shuffle by
    day, so each day's final ranking sees at most ``k`` rows per map task.
    """
    counts = (
        posts.where(retweeted_author().isNotNull())
        .select(date_in_zone(F.col("created_at")).alias("day"), retweeted_author().alias("screen_name"))
        .groupBy("day", "screen_name")
        .agg(F.count(F.lit(1)).alias("retweets"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("retweets"), F.asc("screen_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "screen_name", "retweets")
    )


TOP_RETWEETED_PER_DAY_SQL = """
SELECT day, rank, screen_name, retweets FROM (
  SELECT day, screen_name, retweets,
         CAST(row_number() OVER (PARTITION BY day ORDER BY retweets DESC, screen_name) AS INTEGER) AS rank
  FROM (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, retweeted_status."user".screen_name AS screen_name,
               count(*) AS retweets
        FROM posts WHERE retweeted_status."user".screen_name IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def author_language_drift(posts: DataFrame) -> DataFrame:
    """Per author: posts, posts whose detected language differs from the profile language, and that share.

    Only posts where both languages are known are compared; ``compared``
    counts them.  All counts are partial aggregates.
    """
    known = F.col("lang").isNotNull() & F.col("user.lang").isNotNull()
    differs = known & (F.col("lang") != F.col("user.lang"))
    return (
        posts.groupBy(author().alias("screen_name"))
        .agg(F.count(F.lit(1)).alias("posts"), F.count_if(known).alias("compared"), F.count_if(differs).alias("drifted"))
        .withColumn("drift_share", F.try_divide(F.col("drifted").cast("double"), F.col("compared").cast("double")))
    )


AUTHOR_LANGUAGE_DRIFT_SQL = """
SELECT "user".screen_name AS screen_name, count(*) AS posts,
       count(*) FILTER (WHERE lang IS NOT NULL AND "user".lang IS NOT NULL) AS compared,
       count(*) FILTER (WHERE lang IS NOT NULL AND "user".lang IS NOT NULL AND lang <> "user".lang) AS drifted,
       CASE WHEN count(*) FILTER (WHERE lang IS NOT NULL AND "user".lang IS NOT NULL) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE lang IS NOT NULL AND "user".lang IS NOT NULL AND lang <> "user".lang))::DOUBLE
                 / count(*) FILTER (WHERE lang IS NOT NULL AND "user".lang IS NOT NULL) END AS drift_share
FROM posts GROUP BY 1
"""


def retweet_decay(posts: DataFrame) -> DataFrame:
    """Retweets of each original post by whole days elapsed since it was published.

    ``days_after`` is the UTC calendar-day difference between the retweet
    and the original post.  A heavily retweeted post is combined map-side
    (partial count on (post, day)), so it never lands whole in one task.
    """
    rts = posts.where(F.col("retweeted_status.id").isNotNull() & F.col("retweeted_status.created_at").isNotNull())
    return (
        rts.select(
            F.col("retweeted_status.id").alias("original_id"),
            F.datediff(date_in_zone(F.col("created_at")), date_in_zone(F.col("retweeted_status.created_at"))).alias(
                "days_after"
            ),
        )
        .groupBy("original_id", "days_after")
        .agg(F.count(F.lit(1)).alias("retweets"))
    )


RETWEET_DECAY_SQL = """
SELECT retweeted_status.id AS original_id,
       CAST(date_diff('day', CAST(retweeted_status.created_at AT TIME ZONE 'UTC' AS DATE),
                      CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_after,
       count(*) AS retweets
FROM posts WHERE retweeted_status.id IS NOT NULL AND retweeted_status.created_at IS NOT NULL
GROUP BY 1, 2
"""


def retweet_reach(posts: DataFrame) -> DataFrame:
    """Per original post: its author, retweet rows, distinct retweeters, and first and last retweet time.

    The distinct count aggregates on (post, retweeter) first, so a viral post
    is spread over tasks by retweeter before its final count.
    """
    rts = posts.where(F.col("retweeted_status.id").isNotNull())
    return rts.groupBy(F.col("retweeted_status.id").alias("original_id")).agg(
        F.max(retweeted_author()).alias("original_author"),
        F.count(F.lit(1)).alias("retweets"),
        F.count_distinct(author()).alias("retweeters"),
        F.min("created_at").alias("first_retweet"),
        F.max("created_at").alias("last_retweet"),
    )


RETWEET_REACH_SQL = """
SELECT retweeted_status.id AS original_id, max(retweeted_status."user".screen_name) AS original_author,
       count(*) AS retweets, count(DISTINCT "user".screen_name) AS retweeters,
       min(created_at) AS first_retweet, max(created_at) AS last_retweet
FROM posts WHERE retweeted_status.id IS NOT NULL GROUP BY 1
"""


def author_cadence(posts: DataFrame) -> DataFrame:
    """Per author: posts, active UTC days, posts per active day, and the longest run of consecutive active days.

    Posts are first reduced to distinct (author, day) pairs; the run length
    uses the gaps-and-islands trick (day minus its rank is constant along a
    run) over one author's active days, at most one row per capture day.
    """
    daily = posts.groupBy(author().alias("screen_name"), date_in_zone(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rank = F.row_number().over(Window.partitionBy("screen_name").orderBy("day"))
    islands = daily.withColumn("island", F.date_sub(F.col("day"), rank))
    runs = islands.groupBy("screen_name", "island").agg(F.count(F.lit(1)).alias("run"), F.sum("n").alias("n"))
    return runs.groupBy("screen_name").agg(
        F.sum("n").alias("posts"),
        F.sum("run").alias("active_days"),
        (F.sum("n") / F.sum("run")).alias("posts_per_active_day"),
        F.max("run").alias("longest_streak"),
    )


AUTHOR_CADENCE_SQL = """
WITH d AS (
  SELECT "user".screen_name AS screen_name, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
  FROM posts GROUP BY 1, 2),
i AS (
  SELECT screen_name, n, day - CAST(row_number() OVER (PARTITION BY screen_name ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT screen_name, island, count(*) AS run, sum(n) AS n FROM i GROUP BY 1, 2)
SELECT screen_name, CAST(sum(n) AS BIGINT) AS posts, CAST(sum(run) AS BIGINT) AS active_days,
       sum(n)::DOUBLE / sum(run) AS posts_per_active_day, max(run) AS longest_streak
FROM r GROUP BY screen_name
"""
