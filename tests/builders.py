"""Small hand-built inputs for edge-case tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tertulia.schemas import POSTS

UTC = dt.timezone.utc


def post(
    _id: str,
    text: str | None = "",
    author: str | None = "a",
    user_lang: str | None = "es",
    rt_author: str | None = None,
    is_rt: bool = False,
    place: str | None = None,
    has_place: bool = False,
    created_at: dt.datetime | None = None,
    friends: int = 1,
    followers: int = 1,
    post_id: int | None = None,
    lang: str | None = "es",
):
    created_at = created_at or dt.datetime(2026, 3, 6, 12, 0, tzinfo=UTC)
    rts = None
    if is_rt or rt_author is not None:
        rts = (1, created_at, None if rt_author is None else (2, rt_author, 10))
    pl = ("p", place, place, "ES", "city") if (has_place or place is not None) else None
    return (
        _id,
        post_id if post_id is not None else abs(hash(_id)) % 10**9,
        created_at,
        lang,
        text,
        (7, author, user_lang, friends, followers),
        rts,
        pl,
    )


def posts_df(spark, rows):
    return spark.createDataFrame(rows, POSTS)
