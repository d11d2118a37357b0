import datetime as dt
import json

from pyspark.sql import functions as F

from tertulia.operators.upsert import merge_batch, upsert
from tertulia.sources.catalog import describe_posts_schema, schema_leaves
from tertulia.sources.tables import load
from tertulia.schemas import POSTS

from tests.builders import post, posts_df


def test_upsert_is_split_and_order_independent(spark, odd):
    posts = load(spark, odd, "posts")
    one_shot = merge_batch(None, posts)
    a, b = posts.where(F.col("_id") < "69b"), posts.where(F.col("_id") >= "69b")
    ab = merge_batch(merge_batch(None, a), b)
    ba = merge_batch(merge_batch(None, b), a)
    again = merge_batch(one_shot, posts)
    expected = sorted(map(repr, one_shot.collect()))
    for other in (ab, ba, again):
        assert sorted(map(repr, other.collect())) == expected
    assert one_shot.count() == posts.select("id").distinct().count()


def test_upsert_rewrites_only_touched_parts(spark, odd, tmp_path):
    posts = load(spark, odd, "posts")
    table = str(tmp_path / "posts")
    upsert(spark, posts, table, 0, parts=8)
    one = posts.where(F.col("id") == posts.where("id IS NOT NULL").first().id)
    again = upsert(spark, one, table, 1, parts=8)
    assert len(list((tmp_path / "posts" / "version=0").glob("part=*"))) > 1
    assert len(list((tmp_path / "posts" / "version=1").glob("part=*"))) == 1
    assert sorted(map(repr, again.collect())) == sorted(map(repr, merge_batch(None, posts).collect()))
    assert upsert(spark, posts.limit(0), str(tmp_path / "empty"), 0).collect() == []


def test_describe_posts_schema(spark, sf001):
    rows = describe_posts_schema(spark, sf001).collect()
    assert len(rows) == 20
    assert rows[0].asDict() == {"path": "_id", "data_type": "string", "position": 1}
    paths = {r.path: r.data_type for r in rows}
    assert paths["retweeted_status.user.screen_name"] == "string"
    assert paths["created_at"] == "timestamp" and paths["user.followers_count"] == "bigint"
    assert [p for p, _, _ in schema_leaves(POSTS)] == [r.path for r in rows]


def test_list_tables_shows_registered_views(spark, sf001):
    from tertulia.sources.catalog import list_tables_after_jobs

    names = {r.tableName for r in list_tables_after_jobs(spark, sf001).collect()}
    assert {"posts", "user_info", "provinces", "messages", "snapshots", "user_agg", "user_influence"} <= names


def test_sequence_messages(spark):
    from tertulia.sources.topics import sequence_messages

    rows = sequence_messages(spark).collect()
    assert len(rows) == 300
    assert rows[0].key == b"1" and rows[-1].value == b"300" and rows[0].topic == "test"


def test_small_results_reach_pandas_and_large_ones_do_not(spark, sf001):
    import pytest

    from tertulia.operators import activity
    from tertulia.sources.catalog import read_table, register_view, small_to_pandas

    profile = small_to_pandas(activity.hourly_profile_full(load(spark, sf001, "posts")), max_rows=24)
    assert list(profile.columns) == ["hour", "tweets"] and len(profile) == 24
    register_view(load(spark, sf001, "posts"), "posts_for_pandas")
    with pytest.raises(ValueError):
        small_to_pandas(read_table(spark, "posts_for_pandas"), max_rows=10)


def test_upsert_shuffles_posts_once(spark, odd, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameWriter

    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (plans.append(self._df._jdf.queryExecution().executedPlan().toString()), write(self, path)))
    posts = load(spark, odd, "posts")
    table = upsert(spark, posts, str(tmp_path / "posts"), 0)
    assert len(plans) == 1 and plans[0].count("Exchange") == 1, plans
    assert table.count() == posts.select("id").distinct().count()


def test_upsert_reads_no_stored_row_to_list_versions(spark, tmp_path, monkeypatch):
    rows, collected, frame = [post(f"69aa{i:04x}", post_id=i) for i in range(40)], [], type(spark.range(0))
    collect = frame.collect
    upsert(spark, posts_df(spark, rows), str(tmp_path / "posts"), 0, parts=4)
    monkeypatch.setattr(frame, "collect", lambda self: (collected.append(self), collect(self))[1])
    table = upsert(spark, posts_df(spark, rows[:20]), str(tmp_path / "posts"), 1, parts=4)
    assert collected and not [df for df in collected if df.inputFiles()]
    assert table.count() == 40


def test_upsert_finds_every_touched_part(spark, tmp_path):
    # The first rows of the batch are copies of one post without an id; the post in another part comes last.
    rows = [post(f"69aa{i:04x}", post_id=i) for i in range(40)]
    upsert(spark, posts_df(spark, rows), str(tmp_path / "posts"), 0, parts=4)
    copy = (*post("69ab0000")[:1], None, *post("69ab0000")[2:])
    late = [post(f"69ac{i:04x}", post_id=i) for i in range(40)]
    table = upsert(spark, posts_df(spark, [copy] * 100 + late).coalesce(1), str(tmp_path / "posts"), 1, parts=4).collect()
    assert len(table) == 41 and {r._id for r in table} == {"69ab0000", *(r[0] for r in late)}
