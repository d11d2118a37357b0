"""Multi-output jobs write every part, and the parts agree with each other."""

from pyspark.sql import functions as F

from tertulia.operators import graph, hashtags, sampling
from tertulia.plans.network import run_retweet_graph
from tertulia.plans.regional import run_regional_sampling
from tertulia.sources.tables import load


def test_retweet_graph_job_writes_consistent_parts(spark, sf001, tmp_path):
    posts, info = load(spark, sf001, "posts"), load(spark, sf001, "user_info")
    out = run_retweet_graph(spark, posts, info, str(tmp_path / "net"), fraction=0.5)

    def read(path):
        return spark.read.parquet(path)

    edges = read(out.edges)
    assert edges.count() > 0
    assert edges.where(F.col("weight") < 2).count() == 0
    summary = read(out.summary).first()
    assert summary.edges == edges.count() and summary.nodes == read(out.vertices).count()
    assert read(out.in_degrees).agg(F.sum("inDegree")).first()[0] == summary.edges
    assert read(out.out_degrees).agg(F.sum("outDegree")).first()[0] == summary.edges
    expected = graph.retweet_edges(sampling.uniform_sample(posts, 0.5))
    assert edges.exceptAll(expected.select(*edges.columns)).count() == 0
    vertex_ids = read(out.vertices).select(F.col("id").alias("vertex"))
    assert read(out.profiles).join(vertex_ids, F.col("user_id") == F.col("vertex"), "left_anti").count() == 0


def test_regional_job_writes_sample_audit_and_hashtags(spark, sf001, tmp_path):
    posts, provinces = load(spark, sf001, "posts"), load(spark, sf001, "provinces")
    out = run_regional_sampling(spark, posts, provinces, str(tmp_path / "regional"))
    sample = spark.read.parquet(out.sample)
    expected = sampling.region_balanced_sample(posts, provinces)
    assert sorted(r._id for r in sample.collect()) == sorted(r._id for r in expected.collect())
    audit = spark.read.parquet(out.audit)
    assert audit.agg(F.sum("tweets")).first()[0] == sample.count()
    tags = spark.read.parquet(out.hashtags)
    assert sorted(map(tuple, tags.collect())) == sorted(map(tuple, hashtags.hashtag_counts(sample, "delimited").collect()))
