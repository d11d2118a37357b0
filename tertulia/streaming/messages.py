"""Streaming consumers and producers over topic logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tertulia.operators.messages import PARSE_FLIGHT_MESSAGES_SQL, decoded_flights, message_values
from tertulia.session import new_run_dir
from tertulia.sources.tables import stream
from tertulia.sources.topics import lines_to_messages, read_topic_stream
from tertulia.streaming.common import BATCH_ID, StreamTarget, append_files, finish, with_trigger

FLIGHT_TABLE_COLUMNS = [
    "partition", "offset", "timestamp", "callsign", "country", "longitude", "latitude", "velocity", "vertical_rate",
]


def start_message_values(messages: DataFrame, target: StreamTarget, topic: str = "test", **trigger) -> StreamingQuery:
    """Append each record's partition, offset and UTF-8 value to a folder."""
    return append_files(message_values(messages, topic), target, **trigger)


def stream_message_values(spark: SparkSession, data_dir: str) -> DataFrame:
    target = StreamTarget.under(new_run_dir(spark, "message_values"))
    start_message_values(stream(spark, data_dir, "messages"), target)
    return spark.read.parquet(target.output)


def consumed_flights(messages: DataFrame, topic: str = "flights") -> DataFrame:
    """Decoded flight records routed to ``output = 'flights'`` or ``output = 'quarantine'``."""
    d = decoded_flights(messages, topic)
    corrupt = F.col("f.is_corrupt")
    return d.select(
        F.when(corrupt, F.lit("quarantine")).otherwise(F.lit("flights")).alias("output"),
        "partition", "offset", "timestamp",
        *[F.col(f"f.{c}").alias(c) for c in ("callsign", "country", "longitude", "latitude", "velocity", "vertical_rate")],
        F.col("f.reason").alias("reason"),
        F.when(corrupt, F.col("value")).alias("raw"),
    )


def start_flight_consumer(messages: DataFrame, target: StreamTarget, **trigger) -> StreamingQuery:
    """Decode flight records into the flight table and the quarantine in one exactly-once file sink.

    Both outputs are partitions of one sink, so each record lands in
    exactly one of them once, however often the job stops and restarts.
    """
    return append_files(consumed_flights(messages), target, partition_by=["output"], **trigger)


CONSUMED = (
    "partition int, offset long, timestamp timestamp, callsign string, country string, longitude double, latitude double, "
    "velocity double, vertical_rate double, reason string, raw binary, output string"
)


def flight_table(spark: SparkSession, target: StreamTarget, view: str | None = "flights") -> DataFrame:
    """The consumed flight table; registered for SQL as ``view`` when given."""
    table = spark.read.schema(CONSUMED).parquet(target.output).where(F.col("output") == "flights").select(*FLIGHT_TABLE_COLUMNS)
    if view:
        table.createOrReplaceTempView(view)
    return table


def quarantine_table(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return spark.read.schema(CONSUMED).parquet(target.output).where(F.col("output") == "quarantine").select(
        "partition", "offset", "reason", "raw"
    )


def flight_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    target = StreamTarget.under(new_run_dir(spark, "flight_consume"))
    start_flight_consumer(stream(spark, data_dir, "messages"), target)
    return flight_table(spark, target)


# One row for each trimmed callsign; place and country come from its latest record.
STORED_FLIGHTS_REPORT = """
SELECT callsign, reports, first_seen, last_seen, latest.country, latest.longitude, latest.latitude, max_velocity
FROM (
  SELECT nullif(trim(callsign), '') AS callsign, count(*) AS reports, min(timestamp) AS first_seen,
         max(timestamp) AS last_seen, max(velocity) AS max_velocity,
         max_by(struct(country, longitude, latitude), struct(timestamp, partition, offset)) AS latest
  FROM flights GROUP BY 1)
"""


def stored_flights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the flight topic and ask the ``flights`` view how often, when and where each flight was reported."""
    flight_consume(spark, data_dir)
    return spark.sql(STORED_FLIGHTS_REPORT)


RESEND_WINDOW_US = 10 * 60 * 1_000_000
DEDUP_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]
DEDUP_LOG = f"key binary, value binary, partition int, offset long, timestamp timestamp, resend boolean, {BATCH_ID} long"


def mark_resends(records: DataFrame) -> DataFrame:
    """Add ``resend``: whether an earlier offset of the partition has the same key and value within 10 minutes.

    Records are compared inside 10-minute buckets, each with a copy of the
    records next to it, so that a payload sent all day is no single group.
    """
    micros = F.unix_micros("timestamp")
    bucket = F.floor(micros / RESEND_WINDOW_US)
    near = records.withColumn("_micros", micros).withColumn("_shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
    near = near.withColumn("_bucket", bucket + F.col("_shift"))
    same = Window.partitionBy("partition", "key", "value", "_bucket").orderBy("_micros").rangeBetween(-RESEND_WINDOW_US, RESEND_WINDOW_US)
    marked = near.withColumn("resend", F.min("offset").over(same) < F.col("offset"))
    return marked.where(F.col("_shift") == 0).drop("_micros", "_shift", "_bucket")


def _dedup_log(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return spark.read.schema(DEDUP_LOG).parquet(target.output)


def start_flight_dedup(
    messages: DataFrame, target: StreamTarget, topic: str = "flights", available_now: bool = True,
    interval: str | None = None, wait: bool = True,
) -> StreamingQuery:
    """Log every flight record of the stream with a mark on resends.

    A batch is compared with itself and with the logged records that lie
    within 10 minutes of its own times.  So no record is dropped for being
    late, however far one partition lags behind another, and what is read
    back stays bounded in time.
    """
    spark = messages.sparkSession
    spark.createDataFrame([], DEDUP_LOG).drop(BATCH_ID).write.mode("append").parquet(target.output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        oldest, newest = batch.agg(F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first()
        if oldest is not None:
            bound = lambda micros: F.timestamp_micros(F.lit(micros))
            logged = _dedup_log(batch.sparkSession, target).where(
                (F.col(BATCH_ID) < batch_id)
                & F.col("timestamp").between(bound(oldest - RESEND_WINDOW_US), bound(newest + RESEND_WINDOW_US))
            )
            both = batch.withColumn("_new", F.lit(True)).unionByName(logged.select(*DEDUP_COLUMNS, F.lit(False).alias("_new")))
            marked = mark_resends(both).where("_new").drop("_new").withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
            marked.write.mode("append").partitionBy(BATCH_ID).parquet(target.output)
        batch.unpersist()

    records = messages.where(F.col("topic") == topic).select(*DEDUP_COLUMNS)
    writer = records.writeStream.option("checkpointLocation", target.checkpoint).foreachBatch(write_batch)
    return finish(with_trigger(writer, available_now, interval).start(), wait)


def first_flight_copies(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The logged flight records that are no resends; a batch logged twice after a failure counts once."""
    return _dedup_log(spark, target).where(~F.col("resend")).select(*DEDUP_COLUMNS).dropDuplicates(["partition", "offset"])


def dedup_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    target = StreamTarget.under(new_run_dir(spark, "dedup_flight_records"))
    start_flight_dedup(stream(spark, data_dir, "messages"), target)
    return first_flight_copies(spark, target)


def console_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text files in ``folder`` as a stream of lines; only U+000A ends a line, empty lines are kept."""
    return spark.readStream.option("lineSep", "\n").text(folder)


def start_lines_publish(lines: DataFrame, target: StreamTarget, topic: str = "typed", **trigger) -> StreamingQuery:
    """Publish every line as a keyless record of ``topic`` (to a topic folder)."""
    return append_files(lines_to_messages(lines, topic), target, **trigger)


def publish_console_lines(spark: SparkSession, folder: str, target: StreamTarget | None = None) -> DataFrame:
    """Publish the lines typed into ``folder`` and return the published records."""
    target = target or StreamTarget.under(new_run_dir(spark, "console_lines_publish"))
    start_lines_publish(console_lines(spark, folder), target)
    return spark.read.parquet(target.output)


DEDUP_FLIGHT_RECORDS_SQL = """
SELECT a.key, a.value, a."partition", a."offset", a."timestamp" FROM messages a
WHERE a.topic = 'flights' AND NOT EXISTS (
  SELECT 1 FROM messages b
  WHERE b.topic = 'flights' AND b."partition" = a."partition" AND b."offset" < a."offset"
    AND b.key IS NOT DISTINCT FROM a.key AND b.value IS NOT DISTINCT FROM a.value
    AND abs(epoch_us(b."timestamp") - epoch_us(a."timestamp")) <= 600000000)
"""

FLIGHT_CONSUME_SQL = f"""
SELECT p."partition", p."offset", m."timestamp", p.callsign, p.country, p.longitude, p.latitude, p.velocity,
       p.vertical_rate
FROM ({PARSE_FLIGHT_MESSAGES_SQL}) p
JOIN messages m ON m.topic = 'flights' AND m."partition" = p."partition" AND m."offset" = p."offset"
WHERE NOT p.is_corrupt
"""


def start_flight_consumer_from_kafka(
    spark: SparkSession, servers: str, target: StreamTarget, topic: str = "flights", **trigger
) -> StreamingQuery:
    """Consume a live Kafka topic into the flight table and quarantine (needs Spark's Kafka connector).

    The Kafka source yields exactly the message-table columns, so the same
    decoding and routing run on a broker as on a landed topic folder.
    """
    return start_flight_consumer(read_topic_stream(spark, servers, topic), target, **trigger)


def start_flight_dedup_from_kafka(
    spark: SparkSession, servers: str, target: StreamTarget, topic: str = "flights", **trigger
) -> StreamingQuery:
    """Drop resent flight records from a live Kafka topic (needs Spark's Kafka connector)."""
    return start_flight_dedup(read_topic_stream(spark, servers, topic), target, topic, **trigger)
