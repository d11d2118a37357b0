import datetime as dt

from pyspark.sql import functions as F

from tertulia.functions.time import day_label, hour_in_zone
from tertulia.operators import activity
from tests.builders import UTC, post, posts_df


def test_zone_and_session_independence(spark):
    ts = dt.datetime(2019, 4, 12, 1, 0, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_tz in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", session_tz)
            row = df.select(
                hour_in_zone(F.col("t")).alias("h"), day_label(F.col("t")).alias("d"),
                hour_in_zone(F.col("t"), "Europe/Madrid").alias("hm"),
            ).first()
            assert (row.h, row.d, row.hm) == (1, "04-12-19", 3), session_tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_sparse_hours_mean(spark):
    day1 = [post(f"{i:024x}", created_at=dt.datetime(2026, 3, 6, 10, i, tzinfo=UTC)) for i in range(4)]
    day2 = [post("ff" + "0" * 22, created_at=dt.datetime(2026, 3, 7, 11, 0, tzinfo=UTC))]
    prof = {r.hour: r.tweets for r in activity.hourly_profile(posts_df(spark, day1 + day2), fraction=1.0).collect()}
    assert prof == {10: 4.0, 11: 1.0}
    full = {r.hour: r.tweets for r in activity.hourly_profile_full(posts_df(spark, day1 + day2)).collect()}
    assert len(full) == 24 and full[10] == 2.0 and full[11] == 0.5 and full[0] == 0.0
    assert abs(sum(full.values()) * 2 - 5) < 1e-9


def test_hour_and_day_match_zoneinfo(spark):
    import random
    from zoneinfo import ZoneInfo

    rng = random.Random(7)
    start = dt.datetime(2000, 1, 1, tzinfo=UTC).timestamp()
    end = dt.datetime(2030, 1, 1, tzinfo=UTC).timestamp()
    instants = [dt.datetime.fromtimestamp(rng.uniform(start, end), tz=UTC).replace(microsecond=0) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        for tz in ("UTC", "Europe/Madrid", "Atlantic/Canary", "Asia/Kolkata"):
            rows = df.select(hour_in_zone(F.col("t"), tz).alias("h"), day_label(F.col("t"), tz).alias("d")).collect()
            for t, row in zip(instants, rows):
                local = t.astimezone(ZoneInfo(tz))
                assert (row.h, row.d) == (local.hour, local.strftime("%m-%d-%y")), (tz, t)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
