"""Keeping the post table current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.functions.capture import capture_seconds
from tertulia.operators.upsert import upsert
from tertulia.session import new_run_dir
from tertulia.sources.tables import load


def posts_latest_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the captured posts into a new table, in ``batches`` equal spans of capture time, oldest first."""
    posts = load(spark, data_dir, "posts")
    captured = capture_seconds(F.col("_id"))
    first, last = posts.agg(F.min(captured), F.max(captured)).first()
    span = ((last or 0) - (first or 0)) // batches + 1
    number = F.coalesce(F.floor((captured - F.lit(first or 0)) / span), F.lit(0))
    table_dir = new_run_dir(spark, "posts_latest")
    for version in range(batches):
        table = upsert(spark, posts.where(number == version), table_dir, version)
    return table
