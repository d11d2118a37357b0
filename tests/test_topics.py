import json

from tertulia.sources.topics import kafka_reader_options, kafka_writer_options, lines_to_messages, to_topic_columns


def test_subscribe_or_assign():
    sub = kafka_reader_options("b1:9092,b2:9092", "flights")
    assert sub == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "startingOffsets": "earliest", "subscribe": "flights"}
    one = kafka_reader_options("b1:9092", "flights", partitions=[0], starting_offsets="latest")
    assert json.loads(one["assign"]) == {"flights": [0]} and "subscribe" not in one
    assert one["startingOffsets"] == "latest"
    assert kafka_writer_options("b1:9092") == {"kafka.bootstrap.servers": "b1:9092"}


def test_lines_become_keyless_records(spark):
    # Console lines made up for the test.
    lines = spark.createDataFrame([("hola\tqué tal",), ("",)], "value string")
    rows = to_topic_columns(lines_to_messages(lines, "typed")).collect()
    assert [(r.key, bytes(r.value), r.topic) for r in rows] == [
        (None, "hola\tqué tal".encode(), "typed"), (None, b"", "typed"),
    ]


def test_kafka_source_needs_its_connector(spark, tmp_path):
    import pytest

    from tertulia.streaming.common import StreamTarget
    from tertulia.streaming.messages import start_flight_consumer_from_kafka

    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        pytest.skip("the Kafka connector is installed; this checks the error without it")
    except Exception:
        pass
    with pytest.raises(Exception, match="(?i)kafka"):
        start_flight_consumer_from_kafka(spark, "localhost:1", StreamTarget.under(str(tmp_path / "k")))
