"""Streaming jobs: files added later are picked up, and restarts neither lose nor repeat rows."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tertulia.operators import flights, messages, users
from tertulia.schemas import MESSAGES
from tertulia.sources.tables import load, stream_folder
from tertulia.streaming import flights as flight_streams
from tertulia.streaming import messages as message_streams
from tertulia.streaming import posts as post_streams
from tertulia.streaming.common import StreamTarget
from tests.oracle import spark_rows


def _land(df, folder, parts, column):
    """Write ``df`` into ``folder`` as ``parts`` files, one after another in ``column`` order.

    A file source takes files in the order they appear, so slices are
    written sequentially, as a capture process would land them.
    """
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(column)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    assert sorted(map(repr, spark_rows(a)[1])) == sorted(map(repr, spark_rows(b)[1]))


def test_running_counts_survive_restart(spark, sf001, tmp_path):
    posts = load(spark, sf001, "posts")
    first, second = posts.where(F.col("_id") < "69b"), posts.where(F.col("_id") >= "69b")
    landing = str(tmp_path / "landing")
    targets = {
        "rt": StreamTarget.under(str(tmp_path / "rt")),
        "hd": StreamTarget.under(str(tmp_path / "hd")),
        "tags": StreamTarget.under(str(tmp_path / "tags")),
    }

    def src():
        return stream_folder(spark, landing, "posts", max_files_per_trigger=1)

    def run():
        post_streams.start_retweet_counts(src(), targets["rt"])
        post_streams.start_hour_day_counts(src(), targets["hd"])
        post_streams.start_hashtag_counts(src(), targets["tags"])

    _land(first, landing, 3, "_id")
    run()
    _land(second, landing, 2, "_id")
    run()
    run()
    _same(post_streams.retweet_counts_result(spark, targets["rt"]), users.retweets_received(posts))
    from tertulia.operators import activity, hashtags

    expected_hd = activity.hour_day_counts(posts)
    _same(post_streams.hour_day_counts_result(spark, targets["hd"]).select("hour", "day", "count"), expected_hd)
    _same(post_streams.hashtag_counts_result(spark, targets["tags"]), hashtags.hashtags_original(posts))


def test_polls_land_once(spark, sf001, tmp_path):
    snaps = load(spark, sf001, "snapshots")
    landing = str(tmp_path / "polls")
    target = StreamTarget.under(str(tmp_path / "table"))
    _land(snaps.where(F.col("polled_at") < "2026-03-21"), landing, 2, "polled_at")
    flight_streams.land_flight_states(spark, landing, target)
    _land(snaps.where(F.col("polled_at") >= "2026-03-21"), landing, 2, "polled_at")
    table = flight_streams.land_flight_states(spark, landing, target)
    table = flight_streams.land_flight_states(spark, landing, target)
    expected = flight_streams.landed_records(snaps)
    _same(table.select(*expected.columns), expected)


def test_feed_publishes_each_poll_once(spark, sf001, tmp_path):
    snaps = load(spark, sf001, "snapshots")
    landing = str(tmp_path / "polls")
    target = StreamTarget.under(str(tmp_path / "topic"))
    _land(snaps, landing, 3, "polled_at")
    for _ in range(2):
        flight_streams.start_flight_publish(stream_folder(spark, landing, "snapshots"), target, available_now=True, wait=True)
    published = spark.read.parquet(target.output)
    assert published.count() == flights.flights_in_bbox(flights.flight_states(snaps)).count()
    assert published.select("topic").distinct().collect()[0][0] == "flights"


def test_consumer_routes_every_record_once(spark, sf001, tmp_path):
    msgs = load(spark, sf001, "messages")
    landing = str(tmp_path / "log")
    target = StreamTarget.under(str(tmp_path / "consumer"))
    _land(msgs.where(F.col("offset") < 5000), landing, 2, "offset")
    message_streams.start_flight_consumer(stream_folder(spark, landing, "messages"), target)
    _land(msgs.where(F.col("offset") >= 5000), landing, 2, "offset")
    message_streams.start_flight_consumer(stream_folder(spark, landing, "messages"), target)
    table = message_streams.flight_table(spark, target)
    quarantine = message_streams.quarantine_table(spark, target)
    parsed = messages.parse_flight_messages(msgs)
    assert table.count() == parsed.where(~F.col("is_corrupt")).count()
    assert quarantine.count() == parsed.where(F.col("is_corrupt")).count()
    keys = table.select("partition", "offset").union(quarantine.select("partition", "offset"))
    assert keys.distinct().count() == keys.count() == parsed.count()
    assert spark.sql("SELECT count(*) FROM flights").first()[0] == table.count()


def test_resends_dropped_within_ten_minutes(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 20, 10, 0, tzinfo=dt.timezone.utc)

    def m(p, o, k, v, minutes):
        return (k, v, "flights", p, o, t0 + dt.timedelta(minutes=minutes), 0)

    # Records made up for the test: (partition, offset, key, value, minutes after t0).
    rows = [
        m(0, 1, b"A", b"{}", 0),
        m(0, 5, b"A", b"{}", 1),
        m(0, 9, b"A", b"{}", 30),
        m(1, 2, b"A", b"{}", 0),
        m(0, 3, None, None, 2),
        m(0, 4, None, None, 3),
        m(0, 6, b"B", b"{}", 2),
        m(0, 7, b"A", b"{}", -5),
    ]
    landing = str(tmp_path / "log")
    spark.createDataFrame(rows, MESSAGES).write.parquet(landing)
    target = StreamTarget.under(str(tmp_path / "dedup"))
    message_streams.start_flight_dedup(stream_folder(spark, landing, "messages"), target)
    message_streams.start_flight_dedup(stream_folder(spark, landing, "messages"), target)
    kept = sorted((r.partition, r.offset) for r in message_streams.first_flight_copies(spark, target).collect())
    assert kept == [(0, 1), (0, 3), (0, 6), (0, 9), (1, 2)]


def test_stream_reads_single_file_and_folder_tables(spark, sf001, tmp_path):
    from tertulia.sources.tables import stream

    folder_dir = str(tmp_path / "tables")
    load(spark, sf001, "posts").repartition(3).write.parquet(folder_dir + "/posts.parquet")
    for data_dir in (sf001, folder_dir):
        target = StreamTarget.under(str(tmp_path / ("out" + str(abs(hash(data_dir))))))
        post_streams.start_retweet_counts(stream(spark, data_dir, "posts"), target)
        _same(post_streams.retweet_counts_result(spark, target), users.retweets_received(load(spark, sf001, "posts")))


def test_compacted_changelog_gives_the_same_result(spark, sf001, tmp_path):
    from tertulia.streaming.common import compact_changelog, current_result

    posts = load(spark, sf001, "posts")
    landing = str(tmp_path / "landing")
    target = StreamTarget.under(str(tmp_path / "rt"))
    keys, schema = ["screen_name"], "screen_name string, retweeted bigint"
    _land(posts.where(F.col("_id") < "69b"), landing, 2, "_id")
    post_streams.start_retweet_counts(stream_folder(spark, landing, "posts", max_files_per_trigger=1), target)
    snap = compact_changelog(spark, target, keys, str(tmp_path / "snap1"))
    _land(posts.where(F.col("_id") >= "69b"), landing, 2, "_id")
    post_streams.start_retweet_counts(stream_folder(spark, landing, "posts", max_files_per_trigger=1), target)
    expected = users.retweets_received(posts)
    _same(current_result(spark, target, keys, schema, snapshot=snap), expected)
    _same(current_result(spark, target, keys, schema), expected)
    snap2 = compact_changelog(spark, target, keys, str(tmp_path / "snap2"), snapshot=snap)
    assert snap2.upto > snap.upto
    _same(current_result(spark, target, keys, schema, snapshot=snap2), expected)


def test_continuous_trigger_serves_running_counts(spark, sf001, tmp_path):
    posts = load(spark, sf001, "posts")
    landing = str(tmp_path / "landing")
    _land(posts, landing, 2, "_id")
    target = StreamTarget.under(str(tmp_path / "rt"))
    query = post_streams.start_retweet_counts(
        stream_folder(spark, landing, "posts"), target, available_now=False, interval="1 second", wait=False
    )
    try:
        query.processAllAvailable()
        _same(post_streams.retweet_counts_result(spark, target), users.retweets_received(posts))
    finally:
        query.stop()


def test_flights_per_minute_counts_late_polls(spark, sf001, tmp_path):
    snaps = load(spark, sf001, "snapshots")
    landing = str(tmp_path / "polls")
    target = StreamTarget.under(str(tmp_path / "minutes"))
    ranked = snaps.withColumn("_slice", F.ntile(3).over(Window.orderBy(F.desc("polled_at"))))
    for i in (1, 2, 3):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(landing)
        src = stream_folder(spark, landing, "snapshots", max_files_per_trigger=1)
        from tertulia.streaming.common import update_changelog

        update_changelog(flight_streams.flights_per_minute_counts(src), target)
    got = flight_streams.flights_per_minute_result(spark, target)
    states = flights.flights_in_bbox(flights.flight_states(snaps))
    expected = states.groupBy(F.window("polled_at", "1 minute").start.alias("window_start")).agg(
        F.count_distinct("poll_id").alias("polls"), F.count(F.lit(1)).alias("states"),
        F.count_distinct("icao24").alias("aircraft"),
    )
    _same(got, expected)


def test_console_lines_publish_once(spark, tmp_path):
    folder = tmp_path / "typed"
    folder.mkdir()
    # Console lines made up for the test; the second line holds a carriage return, the third is empty.
    (folder / "a.txt").write_text("hola\nvalue with\r inside\n\n\tindented\n", encoding="utf-8")
    target = StreamTarget.under(str(tmp_path / "topic"))
    message_streams.publish_console_lines(spark, str(folder), target)
    published = message_streams.publish_console_lines(spark, str(folder), target)
    assert sorted(bytes(r.value) for r in published.collect()) == sorted(
        [b"hola", b"value with\r inside", b"", b"\tindented"]
    )
    (folder / "b.txt").write_text("adios\n", encoding="utf-8")
    published = message_streams.publish_console_lines(spark, str(folder), target)
    assert published.count() == 5 and all(r.key is None and r.topic == "typed" for r in published.collect())


def test_resend_rule_matches_brute_force(spark, tmp_path):
    import random

    rng = random.Random(11)
    t0 = dt.datetime(2026, 3, 20, 8, 0, tzinfo=dt.timezone.utc)
    # Records made up for the test: few keys and values so resends are common.
    rows, offsets = [], {0: 0, 1: 0}
    for _ in range(120):
        p = rng.choice([0, 1])
        offsets[p] += rng.randint(1, 3)
        key = rng.choice([b"A", b"B", None])
        value = rng.choice([b"{}", b"{\"x\":1}", None])
        ts = t0 + dt.timedelta(seconds=rng.randint(0, 40 * 60))
        rows.append((key, value, "flights", p, offsets[p], ts, 0))
    landing = str(tmp_path / "log")
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(landing)
    target = StreamTarget.under(str(tmp_path / "dedup"))
    message_streams.start_flight_dedup(stream_folder(spark, landing, "messages"), target)
    kept = sorted((r.partition, r.offset) for r in message_streams.first_flight_copies(spark, target).collect())
    window = dt.timedelta(minutes=10)
    expected = sorted(
        (p, o) for k, v, _, p, o, ts, _ in rows
        if not any(p2 == p and o2 < o and k2 == k and v2 == v and abs(ts2 - ts) <= window
                   for k2, v2, _, p2, o2, ts2, _ in rows)
    )
    assert kept == expected


def test_partitions_that_land_late_lose_no_record(spark, sf001, tmp_path):
    messages = load(spark, sf001, "messages").where("topic = 'flights'")
    landing, target = str(tmp_path / "log"), StreamTarget.under(str(tmp_path / "dedup"))
    for row in messages.select("partition").distinct().orderBy("partition").collect():
        messages.where(messages["partition"] == row[0]).coalesce(1).write.mode("append").parquet(landing)
        message_streams.start_flight_dedup(stream_folder(spark, landing, "messages"), target)
    kept = message_streams.first_flight_copies(spark, target).select("partition", "offset")
    at_once = message_streams.dedup_flight_records(spark, sf001).select("partition", "offset")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, at_once.collect()))


def test_topic_without_flight_records_gives_an_empty_table(spark, tmp_path):
    landing, target = str(tmp_path / "log"), StreamTarget.under(str(tmp_path / "flights"))
    spark.createDataFrame([(b"k", b"v", "test", 0, 1, dt.datetime(2026, 3, 20), 0)], MESSAGES).write.parquet(landing)
    message_streams.start_flight_consumer(stream_folder(spark, landing, "messages"), target)
    table = message_streams.flight_table(spark, target)
    assert table.columns == message_streams.FLIGHT_TABLE_COLUMNS and table.isEmpty()


def test_late_posts_join_sessions_after_a_restart(spark, tmp_path):
    from tertulia.schemas import POSTS

    landing, target = str(tmp_path / "posts"), StreamTarget.under(str(tmp_path / "sessions"))
    t0 = dt.datetime(2026, 3, 8, 23, 40, tzinfo=dt.timezone.utc)

    def land(*posts):
        # Posts made up for the test: (id, author, minutes after t0).
        rows = [(f"{i:024x}", i, t0 + dt.timedelta(minutes=m), "es", "", (1, name, "es", 0, 0), None, None) for i, name, m in posts]
        spark.createDataFrame(rows, POSTS).coalesce(1).write.mode("append").parquet(landing)
        post_streams.start_author_sessions(stream_folder(spark, landing, "posts"), target)
        sessions = post_streams.author_sessions_result(spark, target).collect()
        minutes = lambda at: (at.astimezone(dt.timezone.utc) - t0).total_seconds() / 60
        return sorted((r.screen_name, minutes(r.started_at), minutes(r.ended_at), r.posts) for r in sessions)

    apart = [("Ana", 0, 30, 2), ("Ana", 61, 61, 1), ("ana", 10, 10, 1)]
    assert land((1, "Ana", 0), (2, "Ana", 30), (3, "Ana", 61), (4, "ana", 10), (5, None, 5)) == apart
    assert land((3, "Ana", 61)) == apart
    assert land((6, "Ana", 31)) == [("Ana", 0, 61, 4), ("ana", 10, 10, 1)]
