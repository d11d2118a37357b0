"""Watch the feed for losses: published flight records that do not arrive on the topic in time.

Spark reports a record as lost once its clock for the streams, the watermark,
has passed the time allowed.  That clock only moves with the records that
arrive, so it would stand still just when the feed falls silent.  A clock
folder therefore lends both streams its ticks: times at which the feed was
known to be running or finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tertulia.streaming.common import StreamTarget, append_files

CLOCK = "at timestamp"
LOSSES = "poll_id bigint, idx int, polled_at timestamp, callsign string"


def tick(times: DataFrame, clock_dir: str) -> None:
    """Add the times in column ``at`` to the clock; null times are left out."""
    times.select(F.col("at").cast("timestamp")).where(F.col("at").isNotNull()).write.mode("append").parquet(clock_dir)


def _ticks(spark: SparkSession, clock_dir: str) -> DataFrame:
    # No record has a negative position, and a tick of one stream always finds itself in the other.
    return spark.readStream.schema(CLOCK).parquet(clock_dir).select(
        F.unix_micros("at").alias("poll_id"), F.lit(-1).alias("idx"), "at"
    )


def lost_records(published: DataFrame, arrived: DataFrame, clock_dir: str, max_delay: str = "120 seconds", lateness: str = "10 minutes") -> DataFrame:
    """Records of ``published`` that are not in ``arrived`` within ``max_delay`` of their poll.

    ``published`` has ``poll_id, idx, polled_at, callsign`` and ``arrived`` has
    ``poll_id, idx, arrived_at``; both are streams.  Files may land up to
    ``lateness`` behind the newest record.  State holds only the records of the
    last ``lateness`` and ``max_delay``.
    """
    spark = published.sparkSession
    sent = published.select("poll_id", "idx", "polled_at", "callsign").unionByName(
        _ticks(spark, clock_dir).withColumnRenamed("at", "polled_at"), allowMissingColumns=True
    ).withWatermark("polled_at", lateness)
    received = arrived.select("poll_id", "idx", "arrived_at").unionByName(
        _ticks(spark, clock_dir).withColumnRenamed("at", "arrived_at")
    ).withWatermark("arrived_at", lateness).withColumnsRenamed({"poll_id": "arrived_poll", "idx": "arrived_idx"})
    in_time = F.col("arrived_at").between(F.col("polled_at"), F.col("polled_at") + F.expr(f"INTERVAL {max_delay}"))
    same = (F.col("poll_id") == F.col("arrived_poll")) & (F.col("idx") == F.col("arrived_idx"))
    return sent.join(received, same & in_time, "left_outer").where(F.col("arrived_at").isNull()).select(
        "poll_id", "idx", "polled_at", "callsign"
    )


def start_feed_losses(published: DataFrame, arrived: DataFrame, clock_dir: str, target: StreamTarget, **trigger) -> StreamingQuery:
    """Append each lost record once to the table of losses, also after a restart from the checkpoint."""
    no_times = published.sparkSession.range(0).select(F.timestamp_micros("id").alias("at"))
    tick(no_times, clock_dir)
    return append_files(lost_records(published, arrived, clock_dir), target, **trigger)


def losses_table(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return spark.read.schema(LOSSES).parquet(target.output)


def feed_losses(published: DataFrame, arrived: DataFrame, ended: DataFrame, folder: str) -> DataFrame:
    """Read both streams to their end and return every loss, those of the newest poll included.

    While records keep arriving, this goes on; ``start_feed_losses`` watches a feed without an end.
    ``ended`` holds one time ``at``, far enough after the last record that
    nothing can still arrive in time; it goes to the clock once all is read.
    """
    target, clock_dir = StreamTarget.under(folder), f"{folder}/clock"
    # A second run would first load all waiting records from the checkpoint again.
    query = start_feed_losses(published, arrived, clock_dir, target, available_now=False, wait=False)
    try:
        query.processAllAvailable()
        tick(ended, clock_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    return losses_table(published.sparkSession, target)
