"""Draw the documents of a corpus that best resemble a target corpus.

Words and word runs are hashed into buckets.  How much more often a bucket
occurs in the target than in the corpus gives its gain, and a document's weight
is the mean gain of its features.  Adding Gumbel noise to the weights and
taking the highest sums draws without replacement in proportion to them.  The
lowest drawn key is found by a distributed quickselect, so that only the drawn
documents are ever sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tertulia.llm.words import alphabet, find_words, slices, text_buffer
from tertulia.session import new_run_dir
from tertulia.sources.tables import load

BUCKETS = 10_000
MAX_RUN = 1
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
# Keys tried in each turn of the quickselect.
PIVOTS = 64

# Words are runs of 0-9, a-z (A-Z are lower-cased) and everything beyond ASCII.
_LETTERS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=False)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_SPACE = np.frombuffer(b" ", dtype=np.uint8)
# Longer words are hashed one by one.
_LONG = 64


def _crc_steps() -> np.ndarray:
    """What each byte value does to a CRC-32 state (reflected polynomial 0xEDB88320)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()


def crc32_each(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each ``data[start:end]``, going on from the checksums ``before``.

    All stretches move on one byte at a time together, the longest first, so
    those that still have bytes are always the front of the arrays.
    """
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    lengths, at, state = lengths[order], starts[order], ~before[order]
    many = int(np.searchsorted(-lengths, -_LONG))
    for i in range(many):
        state[i] = ~np.uint32(zlib.crc32(data[at[i] : at[i] + lengths[i]], int(~state[i])))
    short, place = state[many:], at[many:]
    longest = int(lengths[many]) if many < len(lengths) else 0
    for step in range(longest):
        live = int(np.searchsorted(-lengths[many:], -step))
        now = short[:live]
        short[:live] = _STEPS[(now ^ data[place[:live] + step]) & np.uint32(255)] ^ (now >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = ~state
    return out


def feature_buckets(
    column: pa.Array, max_run: int, buckets: int
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Words in each text, and for each run length the text and the bucket of every feature."""
    data, offsets = text_buffer(column)
    data = _LOWER[data]
    words = find_words(data, offsets, _LETTERS)
    n_words = np.diff(words.bounds)

    def runs():
        text = np.repeat(np.arange(len(n_words)), n_words)
        first, crc = np.arange(len(text)), np.zeros(len(text), np.uint32)
        for more in range(max_run):
            whole = first + more < words.bounds[text[first] + 1]
            first, crc = first[whole], crc[whole]
            if more:
                crc = crc32_each(_SPACE, np.zeros_like(first), np.ones_like(first), crc)
            crc = crc32_each(data, words.starts[first + more], words.ends[first + more], crc)
            yield text[first], (crc % np.uint32(buckets)).astype(np.int64)

    return n_words, runs()


def bucket_counts(texts: DataFrame, max_run: int = MAX_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""

    def tally(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for _, bucket in feature_buckets(part.column("text"), max_run, buckets)[1]:
                    total += np.bincount(bucket, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus share, each count raised by one."""
    corpus_total, target_total = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([
        math.floor(1000 * math.log((t + 1) * corpus_total / ((s + 1) * target_total)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ])


def weigh_documents(texts: DataFrame, gains: np.ndarray, max_run: int = MAX_RUN) -> DataFrame:
    """Replace ``text`` by ``n_words``, ``n_features`` and ``weight``, the floored mean gain (0 without features)."""
    shipped = texts.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches):
        gains = shipped.value
        for batch in batches:
            for part in slices(batch, "text"):
                n_words, runs = feature_buckets(part.column("text"), max_run, len(gains))
                total, n = np.zeros(len(n_words), np.int64), np.zeros(len(n_words), np.int64)
                for text, bucket in runs:
                    ends = np.searchsorted(text, np.arange(len(n_words) + 1))
                    sums = np.append(0, np.cumsum(gains[bucket]))
                    total += sums[ends[1:]] - sums[ends[:-1]]
                    n += np.diff(ends)
                weight = np.floor_divide(total, np.maximum(n, 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n_words), pa.array(n), pa.array(weight)],
                    names=["id", "n_words", "n_features", "weight"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(id_column: str, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw that the seed and the id fix."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("null")))
    draw = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0)))).cast("long")


def kth_key(keys: DataFrame, k: int, pivots: int = PIVOTS) -> Row:
    """The ``k``-th smallest value of the column ``key``, a struct, counted from 1, repeats included.

    Each turn takes random keys of the remaining range as pivots, counts exactly
    how many keys lie at and between them, and goes on between the two pivots
    around the ``k``-th.  The range shrinks about ``pivots``-fold a turn, and
    nothing but pivots and counts reaches the driver.
    """
    rest = keys.select("key")
    for turn in count():
        tried = rest.orderBy(F.xxhash64(F.lit(turn), "key")).limit(pivots).distinct().orderBy("key").collect()
        values = F.array(*(key_value(keys, r["key"]) for r in tried))
        place = F.size(F.filter(values, lambda pivot: pivot < F.col("key")))
        sizes = {
            (r["place"], r["hit"]): r["n"]
            for r in rest.groupBy(place.alias("place"), F.array_contains(values, F.col("key")).alias("hit")).agg(F.count(F.lit(1)).alias("n")).collect()
        }
        for i in range(len(tried) + 1):
            between = sizes.get((i, False), 0)
            if k <= between:
                break
            k -= between
            if k <= sizes[i, True]:
                return tried[i]["key"]
            k -= sizes[i, True]
        if i:
            rest = rest.where(F.col("key") > key_value(keys, tried[i - 1]["key"]))
        if i < len(tried):
            rest = rest.where(F.col("key") < key_value(keys, tried[i]["key"]))


def key_value(keys: DataFrame, key: Row) -> Column:
    """A collected key as a constant of the same type."""
    return F.struct(*(F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(key, keys.schema["key"].dataType)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    drawn_percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    max_run: int = MAX_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_text_column: str = "text",
) -> DataFrame:
    """Draw ``drawn_percent`` of the documents with ``min_words`` words or more, likest to ``target`` first.

    Returns every document's ``id_column, n_words, n_features, weight, score``
    (weight plus noise) and ``rank``, from 1 for the highest score, ties to the
    smaller id, null when not drawn.

    Null and empty texts have no features, weight 0, and are never drawn (with
    ``min_words`` above 0).  A null id counts as the smallest; rows with equal
    ids and scores get ranks in any order; an empty target favours rare
    features; an empty corpus gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    wanted = target.select(F.col(target_text_column).alias("text"))
    gains = bucket_gains(bucket_counts(texts, max_run, buckets), bucket_counts(wanted, max_run, buckets))
    folder = new_run_dir(spark, "importance")
    scored = weigh_documents(texts, gains, max_run).withColumn("score", F.col("weight") + gumbel_noise("id", seed))
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored").withColumn("key", F.struct((-F.col("score")).alias("score"), "id"))

    fit = F.col("n_words") >= min_words
    k = scored.where(fit).count() * drawn_percent // 100
    columns = [F.col("id").alias(id_column), "n_words", "n_features", "weight", "score"]
    if not k:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = kth_key(scored.where(fit), k)
    drawn = fit & (F.col("key") <= key_value(scored, last))
    winners = _ranked(scored.where(drawn), f"{folder}/winners")
    rank = F.when(F.col("rank") <= k, F.col("rank"))
    return winners.select(*columns, rank.alias("rank")).union(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long"))
    )


def _ranked(rows: DataFrame, path: str) -> DataFrame:
    """Add ``rank``, the place of each row in the order of ``key``, without bringing all rows to one task.

    Sorted ranges are written with the number of each row in its range; the
    sizes of the ranges before it give the rest.
    """
    spark = rows.sparkSession
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    ordered = spark.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    before, starts = 0, []
    for row in ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        starts.append((row["part"], before))
        before += row["n"]
    starts = F.broadcast(spark.createDataFrame(starts, "part long, before long"))
    return ordered.join(starts, "part").withColumn("rank", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the test items."""
    docs, target = load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
