"""Uniform and stratified samples, and the seat-balanced regional sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tertulia.functions.sampling import keep, uniform_draw
from tertulia.operators import POST_COLUMNS
from tertulia.operators.activity import hash_keep_sql
from tertulia.operators.joins import checked_broadcast


def uniform_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42, key: str = "_id") -> DataFrame:
    """Rows whose seeded hash draw of ``key`` is below ``fraction``.

    A pure per-row predicate: no shuffle, independent of partitioning, and
    copies of one key are kept or dropped together.
    """
    return df.where(keep(seed, F.col(key), fraction))


def native_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Spark's own Bernoulli sample; faster to state but depends on partitioning."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def fixed_size_sample(df: DataFrame, n: int, seed: int = 42, key: str = "_id") -> DataFrame:
    """Exactly ``n`` rows (all rows when there are fewer): those with the smallest seeded draw of ``key``.

    Ordering by the draw and taking ``n`` is planned as a bounded per-partition
    top-n, never a full sort; ties on the draw go to the smaller key.
    """
    return df.orderBy(uniform_draw(seed, F.col(key)), F.col(key)).limit(n)


UNIFORM_SAMPLE_SQL = f"""
SELECT _id, id, created_at, lang, text, "user", retweeted_status, place FROM posts WHERE {hash_keep_sql(0.01)}
"""


def stratified_sample(
    df: DataFrame, stratum: str, fractions: DataFrame, seed: int = 42, key: str = "_id"
) -> DataFrame:
    """Keep each row with the fraction of its stratum; strata without a fraction drop out.

    ``fractions`` has columns ``(stratum, fraction)``, one row per stratum,
    and should already carry a broadcast hint when its size is known small.
    """
    joined = df.join(fractions.withColumnRenamed(fractions.columns[0], "__stratum"),
                     F.col(stratum) == F.col("__stratum"), "inner")
    return joined.where(keep(seed, F.col(key), F.col("fraction"))).select(*df.columns)


def region_ratio(posts: DataFrame, provinces: DataFrame, distinct: bool = False) -> DataFrame:
    """Geotagged posts per seat for each capital that has any, lowest ratio first.

    Posts are matched to the (size-checked, broadcast) district table before
    counting, so the shuffle carries at most one partial count per capital
    per task, however many places the posts mention.
    """
    dims, _ = checked_broadcast(provinces)
    geo = posts.where(F.col("place").isNotNull()).select(F.col("place.name").alias("capital"), "_id")
    n = F.count_distinct("_id") if distinct else F.count(F.lit(1))
    return (
        geo.join(dims, "capital", "inner")
        .groupBy("capital", "diputados")
        .agg(n.alias("tweets"))
        .select(
            "capital", "tweets", "diputados",
            F.try_divide(F.col("tweets").cast("double"), F.col("diputados").cast("double")).alias("ratio_tweets_diputado"),
        )
        .orderBy(F.asc_nulls_first("ratio_tweets_diputado"), "capital")
    )


REGION_RATIO_SQL = """
SELECT capital, tweets, diputados, CASE WHEN diputados = 0 THEN NULL ELSE tweets::DOUBLE / diputados END AS ratio_tweets_diputado
FROM (SELECT place.name AS name, count(*) AS tweets FROM posts WHERE place IS NOT NULL GROUP BY 1) c
JOIN provinces p ON c.name = p.capital
"""


def region_fractions(ratios: DataFrame) -> DataFrame:
    """Per capital, the fraction that brings its posts per seat down to the lowest ratio.

    ``target = floor(min_ratio * 100) / 100`` and ``fraction = target / ratio``,
    in doubles and in that order.  Capitals with a null ratio (no seats) are
    left out.  The minimum is a one-row aggregate joined back by broadcast.
    """
    rated = ratios.where(F.col("ratio_tweets_diputado").isNotNull())
    target = rated.agg((F.floor(F.min("ratio_tweets_diputado") * 100) / 100).alias("target"))
    return rated.crossJoin(F.broadcast(target)).select(
        "capital", (F.col("target") / F.col("ratio_tweets_diputado")).alias("fraction")
    )


REGION_FRACTIONS_SQL = f"""
WITH r AS ({REGION_RATIO_SQL}),
t AS (SELECT floor(min(ratio_tweets_diputado) * 100) / 100 AS target FROM r WHERE ratio_tweets_diputado IS NOT NULL)
SELECT capital, target / ratio_tweets_diputado AS fraction FROM r, t WHERE ratio_tweets_diputado IS NOT NULL
"""


def region_balanced_sample(
    posts: DataFrame, provinces: DataFrame, seed: int = 42, method: str = "hash"
) -> DataFrame:
    """Geotagged posts sampled per capital so that sampled posts per seat come out about equal.

    ``method="hash"`` keeps a row when its seeded MD5 draw of ``_id`` is
    below its capital's fraction: reproducible on any partitioning.  The
    fractions table has at most one row per district, so it is broadcast
    when the district table passed its size check.  ``method="native"`` uses
    Spark's ``sampleBy`` instead (faster to state, but the rows drawn depend
    on partitioning); it ships the fractions to tasks as a small dictionary,
    which is only done when the district table passed the same check.
    """
    fractions = region_fractions(region_ratio(posts, provinces))
    _, small = checked_broadcast(provinces)
    geo = posts.where(F.col("place").isNotNull())
    if method == "native":
        if not small:
            raise ValueError("native stratified sampling needs a district table small enough to ship to tasks")
        table = {r["capital"]: r["fraction"] for r in fractions.collect()}
        return geo.sampleBy(F.col("place.name"), table, seed).select(*POST_COLUMNS)
    if method != "hash":
        raise ValueError(f"unknown sampling method {method!r}")
    if small:
        fractions = F.broadcast(fractions)
    return stratified_sample(geo, "place.name", fractions, seed=seed).select(*POST_COLUMNS)


REGION_BALANCED_SAMPLE_SQL = f"""
WITH f AS ({REGION_FRACTIONS_SQL})
SELECT _id, id, created_at, lang, text, "user", retweeted_status, place
FROM posts JOIN f ON posts.place.name = f.capital
WHERE place IS NOT NULL
  AND (('0x' || substr(md5('42:' || _id), 1, 8))::BIGINT / 4294967296.0) < f.fraction
"""


def region_sample_audit(sample: DataFrame, provinces: DataFrame) -> DataFrame:
    """Achieved sampled posts per seat per capital, lowest ratio first, then count."""
    dims, _ = checked_broadcast(provinces)
    counts = sample.groupBy(F.col("place.name").alias("capital")).agg(F.count("_id").alias("tweets"))
    return (
        counts.join(dims, "capital", "inner")
        .where(F.col("tweets") > 0)
        .select(
            "capital", "tweets", "diputados",
            F.try_divide(F.col("tweets").cast("double"), F.col("diputados").cast("double")).alias("ratio_tweets_diputado"),
        )
        .orderBy(F.asc_nulls_first("ratio_tweets_diputado"), "tweets", "capital")
    )


REGION_SAMPLE_AUDIT_SQL = f"""
WITH s AS ({REGION_BALANCED_SAMPLE_SQL}),
c AS (SELECT place.name AS name, count(_id) AS tweets FROM s GROUP BY 1)
SELECT capital, tweets, diputados, CASE WHEN diputados = 0 THEN NULL ELSE tweets::DOUBLE / diputados END AS ratio_tweets_diputado
FROM c JOIN provinces p ON c.name = p.capital WHERE tweets > 0
"""
