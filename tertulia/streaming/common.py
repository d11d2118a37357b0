"""Sinks and runners shared by the streaming jobs.

Two ways of landing results, both safe to restart from a checkpoint:

* Row streams go to Spark's file sink, whose metadata log makes each
  micro-batch visible exactly once.
* Running aggregates run in update mode and append each micro-batch's
  changed rows, tagged with the batch id, to a changelog folder partitioned
  by batch id.  A batch replayed after a failure writes the same rows with
  the same id again, so the current result, the latest row per key, never
  double counts and no file is ever overwritten or deleted.  A long-running
  job compacts the changelog into a snapshot now and then; readers combine
  the snapshot with the batches after it, which partition pruning reads
  alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_ID = "_batch_id"


@dataclass(frozen=True)
class StreamTarget:
    """Where a streaming job writes its output and keeps its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "StreamTarget":
        return cls(f"{folder}/output", f"{folder}/checkpoint")


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str | None) -> DataStreamWriter:
    """Catch up on everything available and stop, or fire on a fixed processing-time interval."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def append_files(
    df: DataFrame,
    target: StreamTarget,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    interval: str | None = None,
    wait: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append a row stream to a file sink with exactly-once batches."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", target.checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = with_trigger(writer, available_now, interval)
    return finish(writer.start(target.output), wait)


def _changelog_writer(path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        tagged.write.mode("append").partitionBy(BATCH_ID).parquet(path)

    return write_batch


def update_changelog(
    aggregated: DataFrame,
    target: StreamTarget,
    available_now: bool = True,
    interval: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode, appending changed rows per batch to a changelog."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", target.checkpoint)
        .foreachBatch(_changelog_writer(target.output))
    )
    writer = with_trigger(writer, available_now, interval)
    return finish(writer.start(), wait)


@dataclass(frozen=True)
class Snapshot:
    """A compacted current result covering every changelog batch up to ``upto``."""

    path: str
    upto: int


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != BATCH_ID]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, F.col(BATCH_ID)), F.col(BATCH_ID)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values + [BATCH_ID]])


def _changelog(spark: SparkSession, target: StreamTarget) -> DataFrame | None:
    try:
        return spark.read.parquet(target.output)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def current_result(
    spark: SparkSession, target: StreamTarget, keys: list[str], schema: str, snapshot: Snapshot | None = None
) -> DataFrame:
    """The latest row per key (an empty frame of ``schema`` before the first batch).

    With a ``snapshot``, only batches after it are read from the changelog.
    ``max_by`` over the batch id is a partial aggregate, so reading costs one
    shuffle of at most one row per key per task.
    """
    log = _changelog(spark, target)
    if log is None and snapshot is None:
        return spark.createDataFrame([], schema)
    parts = []
    if snapshot is not None:
        parts.append(spark.read.parquet(snapshot.path))
    if log is not None:
        log = log.withColumn(BATCH_ID, F.col(BATCH_ID).cast("long"))
        parts.append(log if snapshot is None else log.where(F.col(BATCH_ID) > snapshot.upto))
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    return _latest(rows, keys).drop(BATCH_ID)


def compact_changelog(
    spark: SparkSession, target: StreamTarget, keys: list[str], out_dir: str, snapshot: Snapshot | None = None
) -> Snapshot | None:
    """Write the current result, with its batch ids, to ``out_dir`` as a new snapshot.

    The snapshot covers every batch committed when compaction starts; later
    batches keep landing in the changelog and are read on top of it.
    """
    log = _changelog(spark, target)
    if log is None:
        return snapshot
    log = log.withColumn(BATCH_ID, F.col(BATCH_ID).cast("long"))
    upto = log.agg(F.max(BATCH_ID)).first()[0]
    rows = log.where(F.col(BATCH_ID) <= upto)
    if snapshot is not None:
        rows = spark.read.parquet(snapshot.path).unionByName(rows.where(F.col(BATCH_ID) > snapshot.upto))
    _latest(rows, keys).write.parquet(out_dir)
    return Snapshot(out_dir, int(upto))
