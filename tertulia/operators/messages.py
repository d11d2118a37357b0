"""Topic-log reports and decoders over a message table with Kafka's column layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tertulia.functions.codec import utf8_text, with_flight_fields

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def topic_replay(messages: DataFrame, topic: str = "flights", partition: int = 2, from_offset: int = 0) -> DataFrame:
    """One partition of a topic from ``from_offset`` onward, in offset order."""
    return (
        messages.where((F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") >= from_offset))
        .select(*MESSAGE_COLUMNS)
        .orderBy("offset")
    )


TOPIC_REPLAY_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM messages
WHERE topic = 'flights' AND "partition" = 2 AND "offset" >= 0
"""


def key_distribution(messages: DataFrame) -> DataFrame:
    """Messages and partitions per (topic, key), with the key's share of its topic.

    A null key is its own group.  Per-key counts and per-topic totals both
    come from one count per (topic, key, partition), so the log is read once.
    The totals (one row per topic) are joined back rather than computed with
    a window that would put a whole topic's keys into one task.
    """
    cells = messages.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    per_key = cells.groupBy("topic", "key").agg(F.sum("n").alias("messages"), F.count("partition").alias("partitions"))
    totals = cells.groupBy("topic").agg(F.sum("n").alias("topic_messages"))
    return (
        per_key.join(totals, "topic")
        .select("topic", "key", "messages", "partitions", (F.col("messages") / F.col("topic_messages")).alias("share"))
        .orderBy("topic", F.desc("messages"), "key")
    )


KEY_DISTRIBUTION_SQL = """
SELECT topic, key, count(*) AS messages, count(DISTINCT "partition") AS partitions,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM messages GROUP BY topic, key
"""


def topic_partition_stats(messages: DataFrame) -> DataFrame:
    """Record count, offset range and time range of every topic partition."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ).orderBy("topic", "partition")


TOPIC_PARTITION_STATS_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM messages GROUP BY topic, "partition"
"""


def retained_messages(messages: DataFrame, retention_ms: int = 7_200_000, as_of=None) -> DataFrame:
    """Records with ``timestamp >= as_of - retention``; ``as_of`` defaults to the newest timestamp.

    The newest timestamp is read first, from that column alone, so that the
    bound is a constant that Parquet can skip row groups by.  Nothing is
    deleted from the source.
    """
    if as_of is None:
        newest = messages.agg(F.unix_micros(F.max("timestamp"))).first()[0]
        as_of = F.timestamp_micros(F.lit(newest).cast("long"))
    else:
        as_of = F.lit(as_of)
    cutoff = as_of - F.make_dt_interval(secs=F.lit(retention_ms / 1000.0))
    return messages.where(F.col("timestamp") >= cutoff).select(*MESSAGE_COLUMNS)


RETAINED_MESSAGES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM messages
WHERE "timestamp" >= (SELECT max("timestamp") FROM messages) - INTERVAL 7200000 MILLISECOND
"""


def message_values(messages: DataFrame, topic: str = "test") -> DataFrame:
    """Each record of ``topic`` with its value decoded as UTF-8 (null when not valid)."""
    return messages.where(F.col("topic") == topic).select("partition", "offset", utf8_text(F.col("value")).alias("value"))


MESSAGE_VALUES_SQL = """
SELECT "partition", "offset", try(decode(value)) AS value FROM messages WHERE topic = 'test'
"""


def decoded_flights(messages: DataFrame, topic: str = "flights") -> DataFrame:
    """Every record of the flight topic with its decoded payload struct ``f``."""
    records = messages.where(F.col("topic") == topic).select("partition", "offset", "timestamp", "value")
    return with_flight_fields(records, "value", "f")


def parse_flight_messages(messages: DataFrame, topic: str = "flights") -> DataFrame:
    """Typed flight fields for every record, with ``is_corrupt`` for unreadable payloads."""
    return decoded_flights(messages, topic).select(
        "partition", "offset", "f.callsign", "f.country", "f.longitude", "f.latitude", "f.velocity",
        "f.vertical_rate", "f.is_corrupt",
    )


def _rows_where_decoded(decoded: DataFrame, keep) -> DataFrame:
    """Rows of ``decoded`` whose decoded struct passes ``keep``, decoding each payload once.

    A plain filter on the decoded struct would be pushed below the decoding
    projection and copy the whole JSON parse into the filter, parsing every
    payload twice.  Filtering inside a one-element array and exploding it
    keeps the predicate above the projection: predicates are not pushed
    through a generator.
    """
    row = F.struct(*[F.col(c) for c in decoded.columns])
    picked = decoded.select(F.explode(F.filter(F.array(row), keep)).alias("r"))
    return picked.select(*[F.col(f"r.{c}").alias(c) for c in decoded.columns])


def corrupt_messages(messages: DataFrame, topic: str = "flights") -> DataFrame:
    """Quarantine: records that cannot be read, with the reason and the raw bytes."""
    corrupt = _rows_where_decoded(decoded_flights(messages, topic), lambda r: r["f"]["is_corrupt"])
    return corrupt.select("partition", "offset", F.col("f.reason").alias("reason"), F.col("value").alias("raw"))


_FLIGHT_CHECK_SQL = """
WITH d AS (
  SELECT "partition", "offset", value, try(decode(value)) AS txt FROM messages WHERE topic = 'flights'),
j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) END AS top FROM d),
k AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN txt IS NULL THEN 'invalid_utf8'
      WHEN top IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
      WHEN coalesce(json_type(txt, '$.callsign'), 'NULL') NOT IN ('VARCHAR', 'NULL')
        OR coalesce(json_type(txt, '$.country'), 'NULL') NOT IN ('VARCHAR', 'NULL')
        OR coalesce(json_type(txt, '$.longitude'), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
        OR coalesce(json_type(txt, '$.latitude'), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
        OR coalesce(json_type(txt, '$.velocity'), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
        OR coalesce(json_type(txt, '$.vertical_rate'), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
      THEN 'bad_field_type'
    END AS reason
  FROM j)
"""

PARSE_FLIGHT_MESSAGES_SQL = _FLIGHT_CHECK_SQL + """
SELECT "partition", "offset",
  CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.callsign') END AS callsign,
  CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.country') END AS country,
  CASE WHEN reason IS NULL THEN json_extract(txt, '$.longitude')::DOUBLE END AS longitude,
  CASE WHEN reason IS NULL THEN json_extract(txt, '$.latitude')::DOUBLE END AS latitude,
  CASE WHEN reason IS NULL THEN json_extract(txt, '$.velocity')::DOUBLE END AS velocity,
  CASE WHEN reason IS NULL THEN json_extract(txt, '$.vertical_rate')::DOUBLE END AS vertical_rate,
  reason IS NOT NULL AS is_corrupt
FROM k
"""

CORRUPT_MESSAGES_SQL = _FLIGHT_CHECK_SQL + """
SELECT "partition", "offset", reason, value AS raw FROM k WHERE reason IS NOT NULL
"""
