from pyspark.sql import functions as F

from tertulia.functions.sampling import uniform_draw
from tertulia.operators import sampling
from tertulia.sources.tables import load
from tests.builders import post, posts_df


def test_draw_is_md5_prefix(spark):
    import hashlib

    keys = ["abc", "0000", "ñ", "x" * 50]
    got = spark.createDataFrame([(k,) for k in keys], "k string").select(uniform_draw(42, F.col("k"))).collect()
    for k, row in zip(keys, got):
        expected = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2**32
        assert row[0] == expected


def test_uniform_sample_laws(spark, sf001):
    posts = load(spark, sf001, "posts")
    small = {r["_id"] for r in sampling.uniform_sample(posts, 0.01).select("_id").collect()}
    large = {r["_id"] for r in sampling.uniform_sample(posts, 0.1).select("_id").collect()}
    assert small <= large
    shuffled = {r["_id"] for r in sampling.uniform_sample(posts.repartition(7), 0.1).select("_id").collect()}
    assert shuffled == large
    n = posts.count()
    assert 0.05 * n < len(large) < 0.15 * n
    rows = sampling.uniform_sample(posts, 0.1).groupBy("_id").count()
    full = posts.groupBy("_id").count()
    assert rows.join(full, ["_id", "count"], "left_anti").count() == 0


def test_fraction_arithmetic(spark):
    ratios = spark.createDataFrame(
        [("Teruel", 8, 3, 8 / 3), ("Albacete", 83, 4, 83 / 4), ("Nowhere", 5, 0, None)],
        "capital string, tweets bigint, diputados bigint, ratio_tweets_diputado double",
    )
    got = {r["capital"]: r["fraction"] for r in sampling.region_fractions(ratios).collect()}
    assert got["Albacete"] == 0.12819277108433735
    assert "Nowhere" not in got
    assert all(0 <= f <= 1 for f in got.values())
    assert max(got, key=got.get) == "Teruel"


def test_target_floors_in_doubles(spark):
    ratios = spark.createDataFrame([("A", 23, 5, 23 / 5)], "capital string, tweets bigint, diputados bigint, ratio_tweets_diputado double")
    assert sampling.region_fractions(ratios).first()["fraction"] == 4.59 / 4.6


def test_zero_seats_never_sampled(spark):
    provinces = spark.createDataFrame([("A", 1), ("Z", 0)], "capital string, diputados long")
    rows = [post(f"{i:024x}", place="A") for i in range(20)] + [post(f"{i:024x}z", place="Z") for i in range(20)]
    posts = posts_df(spark, rows)
    ratios = {r["capital"]: r["ratio_tweets_diputado"] for r in sampling.region_ratio(posts, provinces).collect()}
    assert ratios == {"A": 20.0, "Z": None}
    sample = sampling.region_balanced_sample(posts, provinces)
    assert {r["name"] for r in sample.select("place.name").collect()} <= {"A"}


def test_native_regional_sample_is_a_subset(spark, sf001):
    posts = load(spark, sf001, "posts")
    provinces = load(spark, sf001, "provinces")
    native = sampling.region_balanced_sample(posts, provinces, method="native")
    geo_at_capitals = posts.where(F.col("place.name").isin([r.capital for r in provinces.collect()]))
    assert native.join(geo_at_capitals, "_id", "left_anti").count() == 0
    assert native.count() > 0


def test_fixed_size_sample(spark, sf001):
    import hashlib

    posts = load(spark, sf001, "posts")
    picked = sampling.fixed_size_sample(posts, 5)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    ids = [r._id for r in picked.collect()]
    everything = sorted((r._id for r in posts.select("_id").collect()),
                        key=lambda k: (int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16), k))
    assert sorted(ids) == sorted(everything[:5])
    assert sampling.fixed_size_sample(posts.limit(3), 5).count() == 3
