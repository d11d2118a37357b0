"""DataFrame-to-DataFrame operators: each takes input frames and returns a result frame."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns of the posts table, in order; jobs that return post rows keep them.
POST_COLUMNS = ["_id", "id", "created_at", "lang", "text", "user", "retweeted_status", "place"]



def author() -> Column:
    """Screen name of the post's author."""
    return F.col("user.screen_name")


def retweeted_author() -> Column:
    """Screen name of the original author of a retweet; null on originals and for gone accounts."""
    return F.col("retweeted_status.user.screen_name")
