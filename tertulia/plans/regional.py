"""Seat-balanced regional sampling: ratios, fractions, the sample, its audit and its hashtags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tertulia.operators import hashtags, sampling
from tertulia.operators.hashtags import DELIMITED_TOKENS_SQL, HASHTAGS_GEO_SQL
from tertulia.operators.sampling import REGION_BALANCED_SAMPLE_SQL
from tertulia.session import new_run_dir
from tertulia.sources.tables import load


@dataclass(frozen=True)
class RegionalOutputs:
    sample: str
    audit: str
    hashtags: str


def run_regional_sampling(
    spark: SparkSession, posts: DataFrame, provinces: DataFrame, out_dir: str, seed: int = 42
) -> RegionalOutputs:
    """Draw the balanced sample and write it, its audit and its hashtag counts as Parquet.

    The sample is written first and read back, so the audit and the hashtag
    report start from stored rows instead of re-running the sampling plan.
    """
    out = RegionalOutputs(f"{out_dir}/sample", f"{out_dir}/audit", f"{out_dir}/hashtags")
    sampling.region_balanced_sample(posts, provinces, seed=seed).write.parquet(out.sample)
    stored = spark.read.parquet(out.sample)
    sampling.region_sample_audit(stored, provinces).write.parquet(out.audit)
    hashtags.hashtag_counts(stored, "delimited").write.parquet(out.hashtags)
    return out


def region_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regional job into a fresh folder and return the stored sample."""
    out = run_regional_sampling(
        spark, load(spark, data_dir, "posts"), load(spark, data_dir, "provinces"), new_run_dir(spark, "regional")
    )
    return spark.read.parquet(out.sample)


def region_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    provinces = load(spark, data_dir, "provinces")
    sample = sampling.region_balanced_sample(load(spark, data_dir, "posts"), provinces)
    return sampling.region_sample_audit(sample, provinces)


def hashtags_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    sample = sampling.region_balanced_sample(load(spark, data_dir, "posts"), load(spark, data_dir, "provinces"))
    return hashtags.hashtag_counts(sample, "delimited")


HASHTAGS_BALANCED_SQL = f"""
SELECT hashtag, count(*) AS num
FROM (SELECT unnest({DELIMITED_TOKENS_SQL}) AS hashtag FROM ({REGION_BALANCED_SAMPLE_SQL}))
GROUP BY hashtag
"""


def hashtag_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags of geotagged posts that regional imbalance inflates or hides, against the balanced sample."""
    posts, provinces = load(spark, data_dir, "posts"), load(spark, data_dir, "provinces")
    out = new_run_dir(spark, "representation")
    hashtags.hashtags_geo(posts).write.parquet(f"{out}/all")
    hashtags.hashtag_counts(sampling.region_balanced_sample(posts, provinces), "delimited").write.parquet(f"{out}/sample")
    return hashtags.hashtag_representation(spark.read.parquet(f"{out}/all"), spark.read.parquet(f"{out}/sample"))


HASHTAG_REPRESENTATION_SQL = f"""
WITH a AS ({HASHTAGS_GEO_SQL}), s AS ({HASHTAGS_BALANCED_SQL}),
n AS (SELECT hashtag, a.num AS num_all, coalesce(s.num, 0) AS num_sample,
             a.num / (SELECT sum(num) FROM a) AS share_all, coalesce(s.num, 0) / (SELECT sum(num) FROM s) AS share_sample
      FROM a LEFT JOIN s USING (hashtag))
SELECT *, share_sample / share_all AS representation FROM n
"""
