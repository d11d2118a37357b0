import datetime as dt

from tertulia.operators import conversations, flights
from tertulia.plans.replies import run_conversations
from tertulia.schemas import POST_LINKS, SNAPSHOTS
from tests.builders import UTC, post, posts_df

AT = dt.datetime(2026, 3, 6, 12, 0, tzinfo=UTC)


def _links(spark, parents):
    # Replies made up for the test.
    return spark.createDataFrame([(i, AT, f"u{i % 3}", p, None, None) for i, p in parents.items()], POST_LINKS)


def test_replies_are_traced_through_long_chains_and_loops_are_set_aside(spark, tmp_path):
    chain = {i: i - 1 for i in range(1, 301)}
    loop = {1001: 1003, 1002: 1001, 1003: 1002, 1004: 1003, 1005: 1005}
    links = _links(spark, {**chain, 400: 0, 500: None, 501: 500, **loop})
    out = run_conversations(spark, links, str(tmp_path / "out"))
    stored = spark.read.parquet(out.replies)
    assert {r.id: (r.root_id, r.depth) for r in stored.collect()} == {**{i: (0, i) for i in chain}, 400: (0, 1), 501: (500, 1)}
    assert {r.id for r in spark.read.parquet(out.loops).collect()} == set(loop)
    posts = posts_df(spark, [post("1", post_id=500), post("2", post_id=500)])
    got = {r.root_id: (r.replies, r.participants, r.max_depth, r.root_captured) for r in conversations.conversation_summary(stored, posts).collect()}
    assert got == {0: (301, 3, 300, False), 500: (1, 1, 1, True)}


def test_no_replies_give_no_conversations(spark):
    traced, loops = conversations.trace_replies(_links(spark, {}))
    assert traced.collect() == loops.collect() == []


def test_tracks_cross_midnight_and_split_after_the_gap(spark):
    # Polls made up for the test: one aircraft flying north along a meridian.
    minutes = [0, 20, 50, 81]
    start = dt.datetime(2026, 3, 20, 23, 50, tzinfo=UTC)
    state = lambda lat: ("abc123", None, None, None, None, 0.0, lat, *[None] * 7)
    polls = [(i, start + dt.timedelta(minutes=m), [state(40.0 + i)]) for i, m in enumerate(minutes)]
    tracks = flights.flight_tracks(flights.flight_states(spark.createDataFrame(polls, SNAPSHOTS)))
    got = sorted((r.positions, round(r.distance_km, 2)) for r in tracks.collect())
    assert got == [(1, 0.0), (3, 222.39)]
