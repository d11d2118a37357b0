"""Topic logs: a Kafka cluster when one is configured, or a folder of Parquet topic records.

Both sides use the column layout of Spark's Kafka source and sink (``key``,
``value`` as bytes, ``topic``, ``partition``, ``offset``, ``timestamp``), so a
job can move between a broker and landed files without changing its code.
The Kafka connector is a separate package; these helpers only build the
reader and writer options around it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_reader_options(
    servers: str,
    topic: str,
    partitions: list[int] | None = None,
    starting_offsets: str = "earliest",
) -> dict[str, str]:
    """Options to subscribe to a whole topic, or to assign given partitions of it."""
    options = {"kafka.bootstrap.servers": servers, "startingOffsets": starting_offsets}
    if partitions is None:
        options["subscribe"] = topic
    else:
        options["assign"] = json.dumps({topic: list(partitions)})
    return options


def read_topic_stream(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """Subscribe to a Kafka topic as a stream (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_reader_options(servers, topic, **kwargs)).load()


def read_topic(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """Read a Kafka topic as a batch (needs the Kafka connector on the classpath)."""
    return spark.read.format("kafka").options(**kafka_reader_options(servers, topic, **kwargs)).load()


def to_topic_columns(df: DataFrame) -> DataFrame:
    """Keep the columns a Kafka sink accepts: key and value bytes, topic, and optional timestamp."""
    cols = [c for c in ("key", "value", "topic", "partition", "timestamp") if c in df.columns]
    return df.select(*cols)


def kafka_writer_options(servers: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers}


def write_topic(df: DataFrame, servers: str) -> None:
    """Publish a batch of records to Kafka; records carry their own ``topic`` column."""
    to_topic_columns(df).write.format("kafka").options(**kafka_writer_options(servers)).save()


def lines_to_messages(lines: DataFrame, topic: str, column: str = "value") -> DataFrame:
    """Keyless topic records, one per text line, the line's UTF-8 bytes as value."""
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(column), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def sequence_messages(spark: SparkSession, topic: str = "test", first: int = 1, last: int = 300) -> DataFrame:
    """Numbered keyed records: key and value are the decimal text of ``first`` to ``last``."""
    n = F.col("id").cast("string")
    return spark.range(first, last + 1).select(
        F.encode(n, "UTF-8").alias("key"), F.encode(n, "UTF-8").alias("value"), F.lit(topic).alias("topic")
    )
