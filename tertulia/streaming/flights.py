"""Streaming flight jobs: the publishing feed, landing polls into a table, per-minute traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tertulia.operators.flights import IBERIA, BoundingBox, flight_messages, flight_states, flights_in_bbox
from tertulia.session import new_run_dir
from tertulia.sources.tables import stream, stream_folder
from tertulia.streaming.common import StreamTarget, append_files, current_result, update_changelog

FEED_INTERVAL = "10 seconds"


def landed_records(snapshots: DataFrame, box: BoundingBox = IBERIA) -> DataFrame:
    """In-box flight records with their poll time."""
    states = flights_in_bbox(flight_states(snapshots), box)
    return states.select(
        "poll_id", "idx", "polled_at", "callsign", F.col("origin_country").alias("country"),
        "longitude", "latitude", "velocity", "vertical_rate",
    )


def feed_records(snapshots: DataFrame, box: BoundingBox = IBERIA, topic: str = "flights", key: str = "callsign") -> DataFrame:
    """Topic records for every aircraft inside the box, from polls as they land."""
    return flight_messages(landed_records(snapshots, box), topic=topic, key=key)


def start_flight_publish(
    snapshots: DataFrame,
    target: StreamTarget,
    kafka_servers: str | None = None,
    available_now: bool = False,
    wait: bool = False,
) -> StreamingQuery:
    """Publish in-box flights every ten seconds, to Kafka when servers are given, else to a topic folder.

    The checkpoint records which polls were published, so a restart sends
    no poll twice (the Kafka sink itself is at-least-once on failures).
    """
    records = feed_records(snapshots)
    if kafka_servers:
        writer = (
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("checkpointLocation", target.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=FEED_INTERVAL)
        query = writer.start()
        if wait:
            query.awaitTermination()
        return query
    return append_files(records, target, available_now=available_now, interval=FEED_INTERVAL, wait=wait)


def flight_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed over every landed poll, then return the published records."""
    target = StreamTarget.under(new_run_dir(spark, "flight_publish"))
    start_flight_publish(stream(spark, data_dir, "snapshots"), target, available_now=True, wait=True)
    return spark.read.parquet(target.output)


def start_flight_landing(snapshots: DataFrame, target: StreamTarget, **trigger) -> StreamingQuery:
    """Append in-box flight records of newly landed polls to a table folder."""
    return append_files(landed_records(snapshots), target, **trigger)


def land_flight_states(spark: SparkSession, landing_dir: str, target: StreamTarget | None = None) -> DataFrame:
    """Land every poll file in ``landing_dir`` into a flight table and return the table."""
    target = target or StreamTarget.under(new_run_dir(spark, "stream_flight_states"))
    start_flight_landing(stream_folder(spark, landing_dir, "snapshots"), target)
    return spark.read.parquet(target.output)


def flights_per_minute_counts(snapshots: DataFrame, box: BoundingBox = IBERIA, watermark: str | None = None) -> DataFrame:
    """Running rows per (one-minute window, kind, value), kind being ``poll`` or ``aircraft``.

    Streaming aggregation has no distinct count, so each in-box state is
    counted once under its poll id and once under its aircraft id.  The
    number of keys per window then gives distinct polls and distinct
    aircraft, and the rows under poll keys give the states.  State is spread
    over those keys and partitions; nothing is gathered into one row.
    Without ``watermark`` every row counts whatever its arrival order; with
    one, finished windows are retired and state stays bounded.
    """
    states = flights_in_bbox(flight_states(snapshots), box)
    if watermark:
        states = states.withWatermark("polled_at", watermark)
    keyed = states.select(
        F.window("polled_at", "1 minute").alias("w"),
        F.explode(
            F.array(
                F.struct(F.lit("poll").alias("kind"), F.col("poll_id").cast("string").alias("value")),
                F.struct(F.lit("aircraft").alias("kind"), F.col("icao24").alias("value")),
            )
        ).alias("k"),
    ).select("w", "k.kind", "k.value")
    return keyed.groupBy("w", "kind", "value").agg(F.count(F.lit(1)).alias("n"))


def flights_per_minute_result(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Per window: distinct polls, states and distinct aircraft, from the running key counts."""
    cells = current_result(
        spark, target, ["w", "kind", "value"], "w struct<start:timestamp,end:timestamp>, kind string, value string, n bigint"
    )
    is_poll = F.col("kind") == "poll"
    return cells.groupBy(F.col("w.start").alias("window_start")).agg(
        F.count_if(is_poll).alias("polls"),
        F.coalesce(F.sum(F.when(is_poll, F.col("n"))), F.lit(0)).cast("long").alias("states"),
        F.count_if((F.col("kind") == "aircraft") & F.col("value").isNotNull()).alias("aircraft"),
    )


def flights_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct polls, states and distinct aircraft in the box per one-minute window, as a stream."""
    target = StreamTarget.under(new_run_dir(spark, "flights_per_minute"))
    update_changelog(flights_per_minute_counts(stream(spark, data_dir, "snapshots")), target)
    return flights_per_minute_result(spark, target)


FLIGHTS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', polled_at) AS window_start, count(DISTINCT poll_id) AS polls, count(*) AS states,
       count(DISTINCT icao24) AS aircraft
FROM (SELECT poll_id, polled_at, unnest(states, recursive := true) FROM snapshots)
WHERE latitude BETWEEN 36.173357 AND 44.024422 AND longitude BETWEEN -10.137019 AND 1.736138
GROUP BY 1
"""

STREAM_FLIGHT_STATES_SQL = """
SELECT poll_id, CAST(idx - 1 AS INTEGER) AS idx, polled_at, s.callsign, s.origin_country AS country, s.longitude,
       s.latitude, s.velocity, s.vertical_rate
FROM (SELECT poll_id, polled_at, unnest(states) AS s, generate_subscripts(states, 1) AS idx FROM snapshots)
WHERE s.latitude BETWEEN 36.173357 AND 44.024422 AND s.longitude BETWEEN -10.137019 AND 1.736138
"""
