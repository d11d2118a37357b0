"""Stored summaries answer within their stated error of the exact numbers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tertulia.operators import summaries
from tertulia.plans import social
from tertulia.sources.tables import load
from tests.oracle import duckdb_rows

CUBE = """
SELECT day, place, lang, grouping(day) = 1, grouping(place) = 1, grouping(lang) = 1, count(*), count(DISTINCT author)
FROM (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, place.name AS place, lang, "user".screen_name AS author FROM posts)
GROUP BY CUBE (day, place, lang)
"""


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cube_has_every_total(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    exact = {tuple(r[:6]): r[6:] for r in duckdb_rows(CUBE, data_dir)[1]}
    cube = social.activity_cube(spark, data_dir)
    assert cube.columns == ["day", "place", "lang", "all_days", "all_places", "all_langs", "posts", "authors"]
    rows = cube.collect()
    assert len(rows) == len(exact) and {tuple(r[:6]) for r in rows} == set(exact)
    for r in rows:
        posts, authors = exact[tuple(r[:6])]
        assert r.posts == posts and abs(r.authors - authors) <= 0.05 * authors


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_follower_percentiles_within_two_points_of_rank(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    days = {}
    for day, count in duckdb_rows(
        """SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE), "user".followers_count FROM posts
           WHERE "user".followers_count IS NOT NULL""", data_dir)[1]:
        days.setdefault(day, []).append(count)
    rows = social.follower_quantiles(spark, data_dir).collect()
    assert len(rows) == len(days) * len(summaries.PERCENTILES)
    for r in rows:
        span = [n for back in range(7) for n in days.get(r.day - dt.timedelta(days=back), [])]
        assert r.posts == len(span)
        assert sum(n < r.followers for n in span) <= (r.percentile + 2) / 100 * len(span)
        assert sum(n <= r.followers for n in span) >= (r.percentile - 2) / 100 * len(span)


def test_a_span_without_posts_has_no_percentiles(spark, sf001):
    daily = summaries.daily_followers(load(spark, sf001, "posts"))
    assert summaries.followers_between(daily, dt.date(2001, 1, 1), dt.date(2001, 1, 9)).isEmpty()
    day = daily.agg(F.min("day")).first()[0]
    rows = summaries.followers_between(daily, day, day, (50, 90)).collect()
    assert [r.percentile for r in rows] == [50, 90] and rows[0].followers <= rows[1].followers
