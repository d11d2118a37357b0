"""Keep documents that read more like trusted text than like the raw corpus.

Word and word-pair features are hashed into a fixed number of buckets.  Two
multinomials over the buckets, one from trusted documents and one from the
whole corpus, give each document a log-likelihood ratio, divided by its number
of features so that length does not matter.  Plain rules on length, symbols
and repetition come first.  Everything runs as column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.sources.tables import load

BUCKETS = 1 << 14
# Trusted documents behind the target model, at most; the raw model counts every document.
TRUSTED_DOCUMENTS = 20_000
# Lowest mean log ratio of a kept document: just under what trusted documents themselves score.
THRESHOLD = -0.06

WORD = r"[^\x20\x09-\x0D]+"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, n: total + n)


def _with_word_hashes(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by nothing more than its words' hashes, beside the other columns."""
    words = F.coalesce(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))
    return docs.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(w)))


def _features() -> Column:
    """Buckets of the words and of the word pairs in ``hashes``."""
    bucket = lambda h: h.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
    return F.concat(
        F.transform("hashes", bucket),
        F.transform(
            F.slice("hashes", 2, F.size("hashes")), lambda h, i: bucket(F.xxhash64(h, F.get("hashes", i)))
        ),
    )


def bucket_weights(docs: DataFrame, trusted_ids: DataFrame) -> list[float]:
    """Log ratio of trusted to raw share for every bucket, each count raised by one.

    Without trusted words all weights are 0, so that only the plain rules decide.
    """
    trusted = F.broadcast(trusted_ids.select("id").distinct().withColumn("trusted", F.lit(1)))
    counts = (
        _with_word_hashes(docs.join(trusted, "id", "left"))
        .select("trusted", F.explode(_features()).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("raw"), F.count("trusted").alias("trusted"))
        .collect()
    )
    raw, target = [1] * BUCKETS, [1] * BUCKETS
    for row in counts:
        raw[row["bucket"]] += row["raw"]
        target[row["bucket"]] += row["trusted"]
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    shift = math.log(sum(raw)) - math.log(sum(target))
    return [round(math.log(t) - math.log(r) + shift, 4) for t, r in zip(target, raw)]


def _repeated_positions(docs: DataFrame) -> DataFrame:
    """Add ``repeats``: where the runs of ``REPEAT_WORDS`` words that occur twice or more start, in order.

    Most texts have none, which the number of distinct runs shows; only the
    others sort their runs to find them.
    """
    runs = F.when(
        F.size("hashes") >= REPEAT_WORDS,
        F.transform(F.sequence(F.lit(1), F.size("hashes") - REPEAT_WORDS + 1), lambda i: F.xxhash64(F.slice("hashes", i, REPEAT_WORDS))),
    ).otherwise(F.array().cast("array<bigint>"))
    docs = docs.withColumn("runs", runs)
    in_order = F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("at")))),
    )
    docs = docs.withColumn("ordered", in_order).drop("runs")
    alike = lambda a, b: F.coalesce(a["run"] == b["run"], F.lit(False))
    twice = F.filter("ordered", lambda x, i: alike(x, F.get("ordered", i + 1)) | ((i > 0) & alike(x, F.get("ordered", F.greatest(i - 1, F.lit(0))))))
    return docs.withColumn("repeats", F.sort_array(F.transform(twice, lambda x: x["at"]))).drop("ordered")


def apply_quality_rules(
    docs: DataFrame,
    weights: list[float],
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Judge every text by the plain rules and by its mean bucket weight.

    Returns ``id_column, n_words, word_chars`` (characters in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in 8-word runs
    found twice or more in the text), ``base_failed`` (under 20 words, or over
    30 percent of them repeated), ``log_ratio`` and ``kept``.

    A null or blank text has no words, fails the plain rules and has a null
    ``log_ratio``; repeated rows are judged alike; an empty table gives an empty
    result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    lines = texts.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
    plain = lines.select(
        "id", "text",
        (F.length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    hashed = _with_word_hashes(plain).drop("text")
    # One text literal that Spark folds into a constant array: a column of weights would be copied for each row.
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")
    scored = hashed.withColumn("features", _features()).withColumn(
        "log_ratio",
        F.aggregate("features", F.lit(0.0), lambda total, bucket: total + F.get(table, bucket)) / F.nullif(F.size("features"), F.lit(0)),
    ).drop("features")
    covered = F.transform("repeats", lambda at, i: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get("repeats", i + 1) - at, F.lit(REPEAT_WORDS))))
    n_words, repeated = F.size("hashes").cast("long"), F.coalesce(_total(covered), F.lit(0).cast("long"))
    measured = _repeated_positions(scored).select(
        "id", n_words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"), "log_ratio"
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "log_ratio", (~failed & (F.col("log_ratio") >= threshold)).alias("kept"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents, with those labelled as good quality for the trusted text."""
    docs = load(spark, data_dir, "documents")
    good = load(spark, data_dir, "labels").where(F.col("quality") == 1).select(F.col("doc_id").alias("id"))
    trusted = good.orderBy(F.xxhash64("id"), "id").limit(TRUSTED_DOCUMENTS)
    weights = bucket_weights(docs.select(F.col("doc_id").alias("id"), "text"), trusted)
    return apply_quality_rules(docs, weights)
