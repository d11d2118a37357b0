"""Physical plans: pruning and pushdown reach the scans, no Python runs in batch jobs, and shuffles appear only where needed."""

import pytest

from tertulia.plans import feed, influence, network, regional, social

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        influence.user_influence_sql,
        social.hashtags_original,
        social.hourly_profile,
        social.top_retweeted_per_day,
        regional.region_sample_audit,
        network.retweet_edges,
        feed.parse_flight_messages,
        feed.corrupt_messages,
        feed.flight_sample_per_poll,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_in_batch_jobs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_influence_scans_only_needed_leaves(spark, sf001):
    plan = _plan(influence.user_influence_sql(spark, sf001))
    assert "EqualTo(user.lang,es)" in plan
    for line in plan.splitlines():
        if "ReadSchema" in line:
            read = line.split("ReadSchema:")[1]
            assert "text" not in read and "place" not in read and "created_at" not in read


def test_region_join_broadcasts_checked_districts(spark, sf001):
    plan = _plan(social.region_ratio(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_per_poll_work_needs_no_shuffle(spark, sf001):
    for job in (feed.flight_sample_per_poll, feed.flights_per_poll):
        assert "Exchange" not in _plan(job(spark, sf001)), job.__name__


def test_top_k_per_day_limits_before_shuffle(spark, sf001):
    plan = _plan(social.top_retweeted_per_day(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_counts_are_partial_before_shuffle(spark, sf001):
    plan = _plan(social.hashtags_geo(spark, sf001))
    assert "partial_count" in plan


def test_broadcast_needs_both_size_checks(spark, sf001):
    from tertulia.operators.joins import checked_broadcast, estimated_bytes
    from tertulia.sources.tables import load

    provinces = load(spark, sf001, "provinces")
    assert 0 < estimated_bytes(provinces) < 10_000_000
    assert checked_broadcast(provinces)[1]
    assert not checked_broadcast(provinces, max_rows=10)[1]
    assert not checked_broadcast(provinces, max_bytes=10)[1]


def test_stored_posts_are_read_only_in_their_newest_version(spark, sf001, tmp_path):
    from tertulia.operators.upsert import upsert
    from tertulia.sources.tables import load

    posts = load(spark, sf001, "posts")
    upsert(spark, posts, str(tmp_path / "posts"), 0, parts=4)
    plan = _plan(upsert(spark, posts.limit(1), str(tmp_path / "posts"), 1, parts=4))
    filters = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "version" in filters and "part" in filters, plan


@pytest.mark.parametrize("job", [feed.key_distribution, social.hourly_profile_full], ids=lambda j: j.__name__)
def test_reads_its_table_once(spark, sf001, job):
    report = job(spark, sf001)
    report.collect()
    final = _plan(report).split("Initial Plan")[0]
    assert final.count("FileScan") == 1, final
