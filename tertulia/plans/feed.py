"""Batch jobs over the message log and the landed position polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tertulia.operators import flights, messages, positions
from tertulia.sources.tables import load
from tertulia.streaming.messages import FLIGHT_CONSUME_SQL, flight_consume


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "messages")


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.flight_states(load(spark, data_dir, "snapshots"))


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition 2 of the flights topic from offset 0, in offset order."""
    return messages.topic_replay(_messages(spark, data_dir), "flights", 2, 0)


def key_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, partitions and topic share per (topic, key)."""
    return messages.key_distribution(_messages(spark, data_dir))


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count, offset range and time range per topic partition."""
    return messages.topic_partition_stats(_messages(spark, data_dir))


def retained_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records inside a two-hour window ending at the newest record."""
    return messages.retained_messages(_messages(spark, data_dir))


def parse_flight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight fields of every flight record, with a corruption flag."""
    return messages.parse_flight_messages(_messages(spark, data_dir))


def corrupt_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable flight records with the reason and raw bytes."""
    return messages.corrupt_messages(_messages(spark, data_dir))


def flight_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per aircraft state of every landed poll."""
    return _states(spark, data_dir)


def flights_in_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft states inside the Iberian bounding box."""
    return flights.flights_in_bbox(_states(spark, data_dir))


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-field flight record of every in-box state."""
    return flights.flight_records(flights.flights_in_bbox(_states(spark, data_dir)))


def flight_sample_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded random states from each poll."""
    return flights.flight_sample_per_poll(load(spark, data_dir, "snapshots"), n=5, seed=42)


def flights_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-box reports, aircraft and airborne reports per country of origin."""
    return flights.flights_per_country(flights.flights_in_bbox(_states(spark, data_dir)))


def latest_flight_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known position of every aircraft."""
    return flights.latest_flight_position(_states(spark, data_dir))


def flights_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """States reported and inside the box for every poll."""
    return flights.flights_per_poll(load(spark, data_dir, "snapshots"))


def flight_distance_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft and UTC day, located positions and great-circle kilometres flown."""
    return flights.flight_distance_per_day(_states(spark, data_dir))


def flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate flights of every aircraft, with start, end and distance flown."""
    return flights.flight_tracks(_states(spark, data_dir))


def aircraft_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of aircraft within 10 km of each other in the same poll."""
    return positions.aircraft_encounters(_states(spark, data_dir))


def messages_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every consumed flight message beside the last position the polls had for its callsign."""
    return positions.messages_with_position(flight_consume(spark, data_dir), _states(spark, data_dir))


MESSAGES_WITH_POSITION_SQL = f"""
WITH s AS (SELECT *, trim(callsign, ' ') AS name FROM ({flights.FLIGHT_STATES_SQL}) WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
m AS (SELECT "partition", "offset", "timestamp", callsign, nullif(trim(callsign, ' '), '') AS name FROM ({FLIGHT_CONSUME_SQL})),
r AS (
  SELECT m.*, s.polled_at, s.icao24, s.longitude, s.latitude,
         row_number() OVER (PARTITION BY m."partition", m."offset"
                            ORDER BY s.polled_at DESC NULLS LAST, s.last_contact DESC NULLS LAST, s.poll_id DESC, s.idx DESC) AS n
  FROM m LEFT JOIN s ON s.name = m.name AND s.polled_at <= m."timestamp")
SELECT "partition", "offset", "timestamp", callsign, polled_at, icao24, longitude, latitude FROM r WHERE n = 1
"""
