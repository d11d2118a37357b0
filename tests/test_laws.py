"""Relations that must hold between reports computed from the same posts."""

from pyspark.sql import functions as F

from tertulia.operators import activity, hashtags, places, posts as post_ops, users
from tertulia.sources.tables import load


def test_daily_trend_sums_to_original_counts(spark, odd):
    posts = load(spark, odd, "posts")
    originals = posts.where(F.col("retweeted_status").isNull())
    summed = hashtags.hashtag_daily_trend(originals).groupBy("hashtag").agg(F.sum("num").alias("num"))
    expected = hashtags.hashtags_original(posts)
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, expected.collect()))


def test_geotagged_rows_equal_row_count_place_totals(spark, odd):
    posts = load(spark, odd, "posts")
    total = places.place_counts(posts, distinct=False).agg(F.sum("tweets")).first()[0]
    assert post_ops.geotagged_posts(posts).count() == total


def test_row_variant_counts_at_least_distinct(spark, odd):
    posts = load(spark, odd, "posts")
    distinct = {r.screen_name: r.tweets for r in users.user_activity(posts, distinct=True).collect()}
    rows = {r.screen_name: r.tweets for r in users.user_activity(posts, distinct=False).collect()}
    assert distinct.keys() == rows.keys()
    assert all(rows[k] >= distinct[k] for k in rows)
    assert any(rows[k] > distinct[k] for k in rows)


def test_post_count_laws(spark, odd):
    r = post_ops.post_count(load(spark, odd, "posts")).first()
    assert r.originals + r.retweets == r.rows
    assert r.posts <= r.documents <= r.rows


def test_hourly_profile_full_law(spark, odd):
    posts = load(spark, odd, "posts")
    prof = activity.hourly_profile_full(posts).collect()
    span = posts.agg(F.datediff(F.max(F.to_date("created_at")), F.min(F.to_date("created_at"))) + 1).first()[0]
    assert len(prof) == 24
    assert abs(sum(r.tweets for r in prof) * span - posts.count()) < 1e-6


def test_graph_laws(spark, odd):
    from tertulia.operators import graph

    edges = graph.retweet_edges(load(spark, odd, "posts"))
    g = graph.Graph.from_edges(edges)
    n_edges, total = edges.agg(F.count(F.lit(1)), F.sum("weight")).first()
    assert g.in_degrees().agg(F.sum("inDegree")).first()[0] == n_edges
    assert g.out_degrees().agg(F.sum("outDegree")).first()[0] == n_edges
    strength = graph.retweet_strength(edges).agg(F.sum("in_strength"), F.sum("out_strength")).first()
    assert tuple(strength) == (total, total)
    assert g.vertices.count() <= 2 * n_edges
    assert edges.where(F.col("weight") < 2).count() == 0


def test_language_shares_sum_to_one(spark, odd):
    posts = load(spark, odd, "posts")
    daily = post_ops.language_mix_daily(posts).groupBy("day").agg(F.sum("share").alias("s"))
    assert daily.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    per_place = places.place_language_mix(posts).groupBy("name").agg(F.sum("share").alias("s"))
    assert per_place.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    assert per_place.count() == places.place_counts(posts).count()


def test_flight_poll_counts_add_up(spark, odd):
    from tertulia.operators import flights

    snaps = load(spark, odd, "snapshots")
    per_poll = flights.flights_per_poll(snaps).agg(F.sum("reported"), F.sum("in_box"), F.count(F.lit(1))).first()
    states = flights.flight_states(snaps)
    assert per_poll[0] == states.count()
    assert per_poll[1] == flights.flights_in_bbox(states).count()
    assert per_poll[2] == snaps.count()
