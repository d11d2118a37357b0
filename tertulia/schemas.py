"""Declared schemas of the inputs.  Jobs never rely on inference for these."""

from __future__ import annotations

from pyspark.sql import types as T

POST_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("friends_count", T.LongType()),
    T.StructField("followers_count", T.LongType()),
])

RETWEETED_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("followers_count", T.LongType()),
])

RETWEETED_STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("user", RETWEETED_USER),
])

PLACE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("place_type", T.StringType()),
])

# One captured post document; ``retweeted_status`` is null on original posts
# and ``place`` is null unless the post is geotagged.
POSTS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", POST_USER),
    T.StructField("retweeted_status", RETWEETED_STATUS),
    T.StructField("place", PLACE),
])

# What a post answers or quotes; one row per replying or quoting post.
POST_LINKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("in_reply_to_screen_name", T.StringType()),
    T.StructField("quoted_status", RETWEETED_STATUS),
])

# Stored profile snapshots; ``id`` is a screen name.
USER_INFO = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("followers", T.LongType()),
])

# Electoral districts: capital name and the seats it elects.
PROVINCES = T.StructType([
    T.StructField("capital", T.StringType()),
    T.StructField("diputados", T.LongType()),
])

# A topic log with the columns of Spark's Kafka source.
MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One aircraft state vector as returned by a position service.
STATE = T.StructType([
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("origin_country", T.StringType()),
    T.StructField("time_position", T.LongType()),
    T.StructField("last_contact", T.LongType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("baro_altitude", T.DoubleType()),
    T.StructField("on_ground", T.BooleanType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("true_track", T.DoubleType()),
    T.StructField("vertical_rate", T.DoubleType()),
    T.StructField("geo_altitude", T.DoubleType()),
    T.StructField("squawk", T.StringType()),
])

# One landed poll of the position service; ``states`` is null when the poll
# returned nothing.
SNAPSHOTS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("states", T.ArrayType(STATE)),
])

# The six-field flight record the feed publishes.
FLIGHT_RECORD = T.StructType([
    T.StructField("callsign", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("vertical_rate", T.DoubleType()),
])

TABLES = {
    "posts": POSTS,
    "post_links": POST_LINKS,
    "user_info": USER_INFO,
    "provinces": PROVINCES,
    "messages": MESSAGES,
    "snapshots": SNAPSHOTS,
}
