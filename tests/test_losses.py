"""Lost flight records are reported once, whatever the restarts."""

import datetime as dt

from tertulia.streaming import losses
from tertulia.streaming.common import StreamTarget

T0 = dt.datetime(2026, 3, 20, 10, tzinfo=dt.timezone.utc)
SENT = "poll_id bigint, idx int, polled_at timestamp, callsign string"
ARRIVED = "poll_id bigint, idx int, arrived_at timestamp"


def test_losses_are_reported_once_across_restarts(spark, tmp_path):
    sent, arrived, clock = (str(tmp_path / name) for name in ("sent", "arrived", "clock"))
    target = StreamTarget.under(str(tmp_path / "losses"))
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)

    def run():
        streams = (spark.readStream.schema(schema).parquet(path) for schema, path in ((SENT, sent), (ARRIVED, arrived)))
        losses.start_feed_losses(*streams, clock, target)
        return sorted((r.poll_id, r.idx) for r in losses.losses_table(spark, target).collect())

    def land(rows, schema, path):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    # Records made up for the test: in time to the second, a second late, never, and in time after a restart.
    land([(1, 0, at(0), "A"), (1, 1, at(0), None), (1, 2, at(0), "C"), (1, 3, at(0), "D")], SENT, sent)
    land([(1, 0, at(120)), (1, 1, at(121))], ARRIVED, arrived)
    assert run() == []
    land([(1, 3, at(90))], ARRIVED, arrived)
    land([(2, 0, at(3600), "A")], SENT, sent)
    run()
    land([(3, 0, at(7200))], ARRIVED, arrived)
    run()
    losses.tick(spark.createDataFrame([(at(9000),), (None,)], losses.CLOCK), clock)
    assert run() == [(1, 1), (1, 2), (2, 0)]
    land([(1, 2, at(9000))], ARRIVED, arrived)
    assert run() == [(1, 1), (1, 2), (2, 0)]


def test_ended_streams_are_read_in_one_run(spark, tmp_path, monkeypatch):
    # Records made up for the test: in each of three polls one arrives in time, one late and one never.
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    sent, arrived, starts, start = str(tmp_path / "sent"), str(tmp_path / "arrived"), [], losses.start_feed_losses
    for poll in range(3):
        spark.createDataFrame([(poll, i, at(60 * poll), "A") for i in range(3)], SENT).coalesce(1).write.mode("append").parquet(sent)
        spark.createDataFrame([(poll, i, at(60 * poll + 120 + i)) for i in range(2)], ARRIVED).coalesce(1).write.mode("append").parquet(arrived)
    monkeypatch.setattr(losses, "start_feed_losses", lambda *args, **trigger: (starts.append(1), start(*args, **trigger))[1])
    streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path) for schema, path in ((SENT, sent), (ARRIVED, arrived))]
    for _ in range(2):  # A repeat reports nothing twice.
        table = losses.feed_losses(*streams, spark.createDataFrame([(at(3600),)], losses.CLOCK), str(tmp_path / "losses"))
        assert sorted((r.poll_id, r.idx) for r in table.collect()) == [(poll, i) for poll in range(3) for i in (1, 2)]
    assert len(starts) == 2 and not spark.streams.active


def test_no_records_give_no_losses(spark, tmp_path):
    for schema, name in ((SENT, "sent"), (ARRIVED, "arrived")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / name))
    streams = [spark.readStream.schema(schema).parquet(str(tmp_path / name)) for schema, name in ((SENT, "sent"), (ARRIVED, "arrived"))]
    assert losses.feed_losses(*streams, spark.createDataFrame([(None,)], losses.CLOCK), str(tmp_path / "losses")).collect() == []
