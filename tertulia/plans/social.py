"""Post, author, place, hashtag and time reports over the captured posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.operators import activity, hashtags, places, posts as post_ops, sampling, summaries, users
from tertulia.operators.joins import checked_broadcast
from tertulia.session import new_run_dir
from tertulia.sources.tables import load


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "posts")


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spanish-profile authors: distinct posts and peak counts; registered as view ``user_agg``."""
    result = users.user_activity(_posts(spark, data_dir), "es", distinct=True)
    result.createOrReplaceTempView("user_agg")
    return result


def user_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spanish-profile authors with posts counted as rows, repeats included."""
    return users.user_activity(_posts(spark, data_dir), "es", distinct=False)


def user_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweets received per original author, any language, most first."""
    return users.user_retweets(_posts(spark, data_dir))


def user_influence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The influence ranking with repeated documents counted every time."""
    return users.user_influence(_posts(spark, data_dir), distinct=False)


def retweeted_authors_unranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweeted authors whom the influence ranking leaves out."""
    return users.retweeted_authors_unranked(_posts(spark, data_dir))


def retweet_language_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweets between the languages of retweeters and original authors."""
    return users.retweet_language_flow(_posts(spark, data_dir), load(spark, data_dir, "user_info"))


def influence_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The influence ranking with the largest stored follower count per exact screen name."""
    influence = users.user_influence(_posts(spark, data_dir))
    return users.influence_with_profiles(influence, load(spark, data_dir, "user_info"))


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers on each author's first and last post, and the gain between them."""
    return users.follower_growth(_posts(spark, data_dir))


def top_retweeted_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most retweeted authors of each UTC day."""
    return users.top_retweeted_per_day(_posts(spark, data_dir), k=10)


def place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct geotagged posts per place name, most first."""
    return places.place_counts(_posts(spark, data_dir), distinct=True)


def place_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotagged posts per place name and UTC hour."""
    return places.place_hour_activity(_posts(spark, data_dir))


def approx_distinct_authors_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per place (HyperLogLog++ within 1% standard error)."""
    return places.approx_distinct_authors_per_place(_posts(spark, data_dir))


def hashtags_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-folded hashtag occurrences in original posts."""
    return hashtags.hashtags_original(_posts(spark, data_dir))


def hashtags_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-kept hashtag occurrences in geotagged posts."""
    return hashtags.hashtags_geo(_posts(spark, data_dir))


def hashtag_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-folded hashtag occurrences per UTC day."""
    return hashtags.hashtag_daily_trend(_posts(spark, data_dir))


def hashtags_by_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-kept hashtag occurrences per district capital."""
    capitals, _ = checked_broadcast(load(spark, data_dir, "provinces").select("capital"))
    return hashtags.hashtags_by_capital(_posts(spark, data_dir), capitals)


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent case-folded hashtags."""
    return hashtags.approx_top_hashtags(_posts(spark, data_dir), k=20)


def post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and MM-dd-yy day of every post in UTC, oldest first."""
    return activity.post_times(_posts(spark, data_dir), tz="UTC")


def hour_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (hour, day) cell, busiest first."""
    return activity.hour_day_counts(_posts(spark, data_dir), tz="UTC")


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean posts per hour of day from a seeded 1% sample, scaled up."""
    return activity.hourly_profile(_posts(spark, data_dir), fraction=0.01, seed=42, tz="UTC")


def hourly_profile_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean posts per UTC hour over every day of the capture, all 24 hours."""
    return activity.hourly_profile_full(_posts(spark, data_dir))


def geotagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All geotagged post rows."""
    return post_ops.geotagged_posts(_posts(spark, data_dir))


def original_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and text of every original post."""
    return post_ops.original_posts(_posts(spark, data_dir))


def spanish_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and text of posts detected as Spanish."""
    return post_ops.texts_in_language(_posts(spark, data_dir), "es")


def post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, documents, posts, originals, retweets and geotagged rows of the capture."""
    return post_ops.post_count(_posts(spark, data_dir))


def duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids captured more than once, with row and document counts and capture span."""
    return post_ops.duplicate_posts(_posts(spark, data_dir))


def language_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and share of the day per detected language."""
    return post_ops.language_mix_daily(_posts(spark, data_dir))


def uniform_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 1% hash sample of the posts."""
    return sampling.uniform_sample(_posts(spark, data_dir), fraction=0.01, seed=42)


def region_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotagged posts per seat for each district capital, lowest first."""
    return sampling.region_ratio(_posts(spark, data_dir), load(spark, data_dir, "provinces"))


def region_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capital, the fraction that brings posts per seat down to the lowest ratio."""
    ratios = sampling.region_ratio(_posts(spark, data_dir), load(spark, data_dir, "provinces"))
    return sampling.region_fractions(ratios).orderBy(F.desc("fraction"), "capital")


def place_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most used case-kept hashtags at each place."""
    return hashtags.place_top_hashtags(_posts(spark, data_dir), k=3)


def retweet_share_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, retweets and retweet share per detected language."""
    return post_ops.retweet_share_by_language(_posts(spark, data_dir))


def author_language_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, how often the detected post language differs from the profile language."""
    return users.author_language_drift(_posts(spark, data_dir))


def retweet_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweets of each original post per day elapsed since publication."""
    return users.retweet_decay(_posts(spark, data_dir))


def retweet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per original post, retweet rows, distinct retweeters and the first and last retweet time."""
    return users.retweet_reach(_posts(spark, data_dir))


def hashtag_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case-folded hashtag and day, distinct authors and days since the tag first appeared."""
    return hashtags.hashtag_adoption(_posts(spark, data_dir))


def place_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotagged posts per place and detected language, with the language's share of the place."""
    return places.place_language_mix(_posts(spark, data_dir))


def author_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, posts per active day and the longest run of consecutive active days."""
    return users.author_cadence(_posts(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags used together in original posts, with how much more often than chance."""
    return hashtags.hashtag_pairs(_posts(spark, data_dir))


def _stored(summary: DataFrame, job: str) -> DataFrame:
    folder = new_run_dir(summary.sparkSession, job)
    summary.write.parquet(folder)
    return summary.sparkSession.read.parquet(folder)


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store posts and author sketches per day, place and language, then total them in all eight ways."""
    return summaries.activity_cube(_stored(summaries.activity_cells(_posts(spark, data_dir)), "activity_cells"))


def follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one follower summary per day, then answer every span of seven days from the summaries."""
    return summaries.rolling_followers(_stored(summaries.daily_followers(_posts(spark, data_dir)), "daily_followers"))
