"""The influence ranking as a job: author summary view, ranked table, and a Spark SQL rendition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tertulia.operators import users
from tertulia.session import new_run_dir
from tertulia.sources.tables import load


def run_influence(spark: SparkSession, posts: DataFrame, out_dir: str, lang: str = "es") -> DataFrame:
    """Register the author summary as view ``user_agg``, write the ranking to ``out_dir`` and return it.

    The stored ranking is registered as view ``user_influence`` so later
    SQL can read it without recomputing.
    """
    users.user_activity(posts, lang, distinct=True).createOrReplaceTempView("user_agg")
    users.user_influence(posts, lang, distinct=True).write.parquet(out_dir)
    ranked = spark.read.parquet(out_dir)
    ranked.createOrReplaceTempView("user_influence")
    return ranked


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: retweets received per distinct post for Spanish-profile authors, highest ratio first."""
    return run_influence(spark, load(spark, data_dir, "posts"), new_run_dir(spark, "user_influence"))


# Reports written as Spark SQL over the author summary.
BUSIEST_AUTHORS_SPARK_SQL = "SELECT * FROM {user_agg} ORDER BY tweets DESC, screen_name"

USER_INFLUENCE_SPARK_SQL = """
SELECT u.screen_name, u.friends_count, u.followers_count, u.tweets, r.retweeted,
       try_divide(CAST(r.retweeted AS DOUBLE), CAST(u.tweets AS DOUBLE)) AS ratio_tweet_retweeted
FROM {user_agg} u
JOIN (SELECT retweeted_status.user.screen_name AS screen_name, COUNT(DISTINCT _id) AS retweeted
      FROM {posts}
      WHERE retweeted_status.user.screen_name IS NOT NULL
      GROUP BY 1) r
  ON u.screen_name = r.screen_name
ORDER BY 6 DESC, 1
"""


def user_activity_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author summary, queried with SQL."""
    return spark.sql(BUSIEST_AUTHORS_SPARK_SQL, user_agg=users.user_activity(load(spark, data_dir, "posts")))


def user_influence_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The influence ranking as SQL text; the author summary is aggregated before the join."""
    posts = load(spark, data_dir, "posts")
    return spark.sql(USER_INFLUENCE_SPARK_SQL, user_agg=users.user_activity(posts), posts=posts)
