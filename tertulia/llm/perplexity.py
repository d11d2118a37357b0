"""Drop documents that a language model of trusted text finds improbable.

The model is an interpolated modified Kneser-Ney model of word triples (Chen
and Goodman, 1999).  ``score_by_trusted`` counts every trusted document: the
counts of each order are cut into shards by n-gram, so no machine holds the
model whole, and blocks of documents ask the shards for the n-grams they have.
``learn_model`` and ``score_perplexity`` do the same in memory, for a small
trusted collection that judges a large one without shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.llm.blocks import in_blocks, pack, shard_edges, unpack
from tertulia.llm.words import FOLDED, find_words, mix, slices, text_buffer
from tertulia.session import freed_shuffles, new_run_dir
from tertulia.sources.tables import load

ORDER = 3
# One in so many trusted documents is not counted but sets the thresholds: a model finds texts it has read too probable.
SET_ASIDE = 5
# Share of each language's trusted documents that the threshold keeps.
KEPT_SHARE = 0.995

# Text in a block.  A worker holds every n-gram of its block at once, with the shards' numbers for them.
BLOCK_BYTES = 4 << 20
# Blocks, and then shards, are worked through in so many parts, so that only a part of the texts and n-grams is shuffled at once.
PARTS = 4

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
_NAMES = [f"w{i}" for i in range(ORDER)]


class Shard(NamedTuple):
    """Sorted n-gram keys with a number for each."""

    keys: np.ndarray
    values: np.ndarray


class KneserNey(NamedTuple):
    """For every order from 1: log10 probabilities of n-grams, and log10 weights of contexts for what they lack."""

    probabilities: list[Shard]
    weights: list[Shard]
    unknown: float


def _windows(part: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row bounds and, for every word and end mark, the words before it and itself."""
    words = find_words(*text_buffer(part.column("text")), FOLDED)
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    bounds = words.bounds + np.arange(part.num_rows + 1)
    columns = [tokens]
    for back in range(1, ORDER):
        moved = np.concatenate([np.full(back, START), tokens[:-back]])[: len(tokens)]
        for i in range(back):
            at = bounds[:-1] + i
            moved[at[at < bounds[1:]]] = START
        columns.insert(0, moved)
    return bounds, columns


def _keys(columns: list[np.ndarray]) -> np.ndarray:
    key = np.full(len(columns[0]), len(columns), dtype=np.uint64)
    for column in columns:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def _discounts(tally: list[int]) -> np.ndarray:
    """What to take off counts of one, two, and three or more, given how many n-grams have counts of one to four."""
    ones, twos, threes, fours = (max(n, 1) for n in tally)
    base = ones / (ones + 2 * twos)
    cut = [1 - 2 * base * twos / ones, 2 - 3 * base * threes / twos, 3 - 4 * base * fours / threes]
    return np.array([min(max(c, 0.1), i + 0.9) for i, c in enumerate(cut)])


def _smooth(columns: list[np.ndarray], n: np.ndarray, lower: Shard | None, uniform: float) -> tuple[Shard, Shard]:
    """Probabilities of n-grams with counts ``n``, and the share each context leaves to lower orders."""
    discount = _discounts([int((n == i).sum()) for i in range(1, 5)])[np.minimum(n, 3) - 1]
    contexts, at = np.unique(_keys(columns[:-1]) if columns[:-1] else np.zeros(len(n), np.uint64), return_inverse=True)
    total = np.bincount(at, n)
    rest = np.bincount(at, discount) / total
    below = uniform if lower is None else _look_up(lower, _keys(columns[1:]))[1]
    keys = _keys(columns)
    order = np.argsort(keys)
    return Shard(keys[order], ((n - discount) / total[at] + rest[at] * below)[order]), Shard(contexts, rest)


def learn_model(texts: DataFrame) -> KneserNey:
    """Count the word triples of ``text`` and smooth them; the caller bounds the number of rows."""

    def windows(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in _windows(part)[1]], _NAMES)

    triples = texts.select("text").mapInArrow(windows, ", ".join(f"{c} long" for c in _NAMES))
    table = triples.groupBy(*_NAMES).agg(F.count(F.lit(1)).alias("n")).toArrow()
    if not table.num_rows:
        return KneserNey([], [], 0.0)
    levels = [([table.column(c).to_numpy().view(np.uint64) for c in _NAMES], table.column("n").to_numpy())]
    while len(levels) < ORDER:  # shorter n-grams count the different words before them
        columns = levels[0][0][1:]
        _, first, n = np.unique(_keys(columns), return_index=True, return_counts=True)
        levels.insert(0, ([c[first] for c in columns], n))
    uniform = 1.0 / (len(levels[0][1]) + 1)
    lower, probabilities, weights = None, [], []
    for columns, n in levels:
        lower, rest = _smooth(columns, n, lower, uniform)
        logs = [Shard(s.keys, np.log10(s.values).astype(np.float32)) for s in (lower, rest)]
        probabilities.append(logs[0])
        weights.append(logs[1])
    return KneserNey(probabilities, weights, float(np.log10(uniform)))


def _look_up(shard: Shard, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(shard.keys, keys), len(shard.keys) - 1)
    return shard.keys[at] == keys, shard.values[at]


def log_probabilities(model: KneserNey, columns: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of the last word of each n-gram, from the longest order that has it."""
    if not model.probabilities:
        return np.zeros(len(columns[-1]))
    known, value = _look_up(model.probabilities[0], _keys(columns[-1:]))
    result = np.where(known, value, model.weights[0].values[0] + model.unknown)
    for order in range(2, ORDER + 1):
        known, value = _look_up(model.probabilities[order - 1], _keys(columns[-order:]))
        some, rest = _look_up(model.weights[order - 1], _keys(columns[-order:-1]))
        result = np.where(known, value, result + np.where(some, rest, 0.0))
    return result


def score_perplexity(docs: DataFrame, model: KneserNey, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``perplexity`` to the columns of ``docs`` other than the text, replacing columns of these names.

    Tokens are words and one end mark.  Null, empty and blank texts are the end
    mark alone; repeated rows score alike; an empty table gives an empty result.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (text_column, "n_tokens", "perplexity")]
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("doc"), F.col(text_column).alias("text"))

    def score(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                bounds, columns = _windows(part)
                sums = np.add.reduceat(log_probabilities(shipped.value, columns), bounds[:-1])
                counts = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(counts, pa.int64()), pa.array(10 ** (-sums / counts))], ["doc", "n_tokens", "perplexity"]
                )

    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, n_tokens long, perplexity double"
    return texts.mapInArrow(score, schema).select("doc.*", "n_tokens", "perplexity")


class Grams(NamedTuple):
    """A block's distinct n-grams of one order, as words with what precedes them and as contexts of the next order."""

    keys: np.ndarray
    words: np.ndarray
    contexts: np.ndarray


def _block(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """``_windows`` of a whole block."""
    parts = [_windows(part) for part in slices(table, "text")]
    lengths = np.concatenate([np.diff(bounds) for bounds, _ in parts])
    return np.append(0, np.cumsum(lengths)), [np.concatenate(column) for column in zip(*(columns for _, columns in parts))]


def _grams(bounds: np.ndarray, columns: list[np.ndarray], order: int, shards: int) -> Grams:
    """The n-grams of a block, with as many key bits as tell those of ``shards`` blocks apart but for one in some hundred thousand."""
    start = _keys([np.array([START])] * order)
    spare = np.uint64(max(0, 26 - shards.bit_length()))
    keys, at = np.unique(np.append(_keys(columns[-order:]), start) >> spare << spare, return_inverse=True)
    contexts = np.append(at[-1], at[:-2])  # what ends in the word before
    contexts[bounds[:-1]] = at[-1]
    return Grams(keys, at[:-1], contexts)


def _squeeze(numbers: np.ndarray) -> bytes:
    """Integers as compressed byte planes, after their length."""
    planes = pack(numbers)
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _expand(data: bytes, kind: type) -> np.ndarray:
    return unpack(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind)


# What shards add up for an n-gram: its count; and for it as a context, the sum of the counts that follow
# and how many of them are one, two, or more.  Answers also say which block speaks for the n-gram.
_COUNT, _TOTAL, _ONES, _TWOS, _MORE, _SPEAKS = range(6)
_ANSWER = "block int, shard int, n binary, tally array<long>"


def _received(answers: pa.Table, keys: np.ndarray, shards: int) -> np.ndarray:
    """The shards' answers for a block's sorted ``keys``, a row for each kind of number."""
    edges, found = shard_edges(keys, shards), np.zeros((_SPEAKS + 1, len(keys)), dtype=np.uint32)
    for shard, n in zip(answers.column("shard").to_pylist(), answers.column("n").to_pylist()):
        found[:, edges[shard] : edges[shard + 1]] = _expand(n, np.uint32).reshape(_SPEAKS + 1, -1)
    return found


def _add_up(table: pa.Table) -> pa.Table:
    """Add up what blocks sent to a shard and answer each for the n-grams it named."""
    asked = [np.cumsum(_expand(steps, np.uint64)) for steps in table.column("keys").to_pylist()]
    sent = np.concatenate([_expand(n, np.uint32).reshape(_SPEAKS, -1) for n in table.column("n").to_pylist()], axis=1)
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    sums = np.array([np.minimum(np.bincount(at, row, len(keys)), 2**32 - 1).astype(np.uint32) for row in sent])
    counted = np.flatnonzero(sent[_COUNT])
    speaker = np.full(len(keys), -1)
    speaker[at[counted]] = counted
    speaks = np.zeros(len(at), dtype=np.uint32)
    speaks[speaker[speaker >= 0]] = 1
    answers = np.vstack([sums[:, at], speaks])
    ends = np.cumsum([len(a) for a in asked])
    count = sums[_COUNT]
    # Once for each shard: n-grams with counts of one to four, all n-grams, and the sum of their counts.
    tally = [*(int((count == i).sum()) for i in range(1, 5)), int((count > 0).sum()), int(count.sum(dtype=np.int64))]
    return pa.table({
        "block": table.column("block"), "shard": table.column("shard"),
        "n": pa.array([_squeeze(part.ravel()) for part in np.split(answers, ends[:-1], axis=1)], pa.binary()),
        "tally": pa.array([tally] + [[0] * 6] * (len(asked) - 1), pa.list_(pa.int64())),
    })


def score_by_trusted(docs: DataFrame, trusted: Column, text_column: str = "text", id_column: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``perplexity`` under a model of all rows where ``trusted`` is true.

    The result is that of ``score_perplexity`` with ``learn_model`` of those
    rows, for any number of them.  A null ``trusted`` counts as false.  Texts are
    read anew for each part of the work; with ``id_column``, by which parts are
    then chosen, a join that only marks the trusted rows moves no other part.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in (text_column, "n_tokens", "perplexity")]
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("doc"), F.col(text_column).alias("text"), trusted.alias("learn"))
    blocks, shards = in_blocks(texts, "doc", "text", BLOCK_BYTES, learn=F.coalesce("learn", F.lit(False)))
    if id_column:
        blocks = blocks.withColumn("block", F.pmod(F.xxhash64(F.col("id")[id_column], "text"), F.lit(shards)).cast("int"))

    def sent(table: pa.Table, grams: Grams, n: np.ndarray) -> pa.Table:
        edges = shard_edges(grams.keys, shards)
        filled = np.flatnonzero(np.diff(edges)).tolist()
        parts = [slice(edges[s], edges[s + 1]) for s in filled]
        return pa.table({
            "block": pa.array([table.column("block")[0].as_py()] * len(filled), pa.int32()), "shard": pa.array(filled, pa.int32()),
            "keys": pa.array([_squeeze(np.diff(grams.keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
            "n": pa.array([_squeeze(n[:, p].astype(np.uint32).ravel()) for p in parts], pa.binary()),
        })

    def send_longest(table: pa.Table) -> pa.Table:
        bounds, columns = _block(table)
        grams = _grams(bounds, columns, ORDER, shards)
        n = np.zeros((_SPEAKS, len(grams.keys)))
        n[_COUNT] = np.bincount(grams.words, np.repeat(table.column("learn").to_numpy(), np.diff(bounds)), len(grams.keys))
        return sent(table, grams, n)

    def send_shorter(order: int):
        def send(table: pa.Table, answers: pa.Table) -> pa.Table:
            """Of each longer n-gram that this block speaks for, count its end once, and its count for its context."""
            bounds, columns = _block(table)
            longer, grams = _grams(bounds, columns, order + 1, shards), _grams(bounds, columns, order, shards)
            found = _received(answers, longer.keys, shards)
            place = np.full(len(longer.keys), -1)
            place[longer.words] = np.arange(len(longer.words))
            speaks = (found[_SPEAKS] > 0) & (place >= 0)
            count, place = found[_COUNT][speaks], place[speaks]
            add = lambda at, weights: np.bincount(at[place], weights, len(grams.keys))
            after = [add(grams.contexts, w) for w in (count, count == 1, count == 2, count > 2)]
            return sent(table, grams, np.array([add(grams.words, np.ones(len(place))), *after]))

        return send

    def write(frame: DataFrame, path: str, mode: str) -> None:
        frame.write.option("compression", "zstd").mode(mode).parquet(path)

    def parts(frame: DataFrame, column: str) -> Iterator[DataFrame]:
        return (frame.where(F.col(column) % PARTS == part) for part in range(PARTS))

    row, folder = "block int, shard int, keys binary, n binary", new_run_dir(spark, "perplexity_counts")
    tallies: dict[int, list[int]] = {}

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        bounds, columns = _block(table)
        ones, twos, _, _, distinct, total = tallies[1]
        context = np.array([0, total, ones, twos, distinct - ones - twos, 0])[:, None]
        chance = np.full(len(columns[0]), 1 / (distinct + 1))
        orders = answers.column("order").to_numpy()
        for order in range(1, ORDER + 1):
            grams, discounts = _grams(bounds, columns, order, shards), _discounts(tallies[order][:4])
            found = _received(answers.filter(pa.array(orders == order)), grams.keys, shards)
            count = found[_COUNT][grams.words].astype(float)
            rest = discounts @ context[_ONES : _MORE + 1]
            own = count - np.append(0, discounts)[np.minimum(count, 3).astype(int)]
            chance = np.where(context[_TOTAL] > 0, (own + rest * chance) / np.maximum(context[_TOTAL], 1), chance)
            context = found[:, grams.contexts]
        counts = np.diff(bounds)
        sums = np.add.reduceat(np.log10(chance), bounds[:-1])
        return pa.table({"doc": table.column("doc"), "n_tokens": counts, "perplexity": 10 ** (-sums / counts)})

    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, n_tokens long, perplexity double"
    named, path = blocks.withColumnRenamed("id", "doc"), new_run_dir(spark, "perplexity_scores")
    with freed_shuffles(spark):
        for order in range(ORDER, 0, -1):
            asked, answered = f"{folder}/asked", f"{folder}/answers/order={order}"
            answers = None if order == ORDER else spark.read.schema(_ANSWER).parquet(f"{folder}/answers/order={order + 1}")
            for part, texts_part in enumerate(parts(blocks, "block")):
                grouped = texts_part.groupBy("block")
                if answers is None:
                    sent_part = grouped.applyInArrow(send_longest, row)
                else:
                    found = answers.where(F.col("block") % PARTS == part).groupBy("block")
                    sent_part = grouped.cogroup(found).applyInArrow(send_shorter(order), row)
                write(sent_part, asked, "append" if part else "overwrite")
            for part in parts(spark.read.schema(row).parquet(asked), "shard"):
                write(part.groupBy("shard").applyInArrow(_add_up, _ANSWER), answered, "append")
            sums = spark.read.schema(_ANSWER).parquet(answered).agg(*(F.sum(F.col("tally")[i]) for i in range(6))).first()
            tallies[order] = [n or 0 for n in sums]
        answers = spark.read.schema(f"{_ANSWER}, order int").parquet(f"{folder}/answers").drop("tally")
        for texts_part, found in zip(parts(named, "block"), parts(answers, "block")):
            write(texts_part.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(finish, schema), path, "append")
    return spark.read.schema(schema).parquet(path).select("doc.*", "n_tokens", "perplexity")


def judge_by_perplexity(scores: DataFrame, trusted_ids: DataFrame, share: float = KEPT_SHARE, id_column: str = "doc_id") -> DataFrame:
    """Add ``threshold`` and ``kept`` to rows of ``id_column, lang, perplexity``.

    A language's threshold is the perplexity that ``share`` of its trusted
    documents stay under.  Languages without trusted documents, null included,
    use the threshold of all trusted documents; without any, all rows are kept.
    """
    good = scores.join(trusted_ids.select(F.col("id").alias(id_column)).distinct(), id_column, "left_semi")
    quantile = F.percentile("perplexity", F.lit(share)).alias("own")
    overall = good.agg(quantile).first()["own"]
    by_language = good.where(F.col("lang").isNotNull()).groupBy("lang").agg(quantile)
    threshold = F.coalesce("own", F.lit(overall), F.lit(float("inf")))
    # Read from a table, the thresholds have a known size, by which Spark chooses the join.
    path = new_run_dir(scores.sparkSession, "perplexity_thresholds")
    by_language.write.parquet(path)
    judged = scores.join(scores.sparkSession.read.parquet(path), "lang", "left").withColumn("threshold", threshold).drop("own")
    return judged.withColumn("kept", F.col("perplexity") <= F.col("threshold"))


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by a model of those labelled as good quality."""
    docs = load(spark, data_dir, "documents").select("doc_id", "lang", "text")
    trusted = load(spark, data_dir, "labels").where(F.col("quality") == 1).select(F.col("doc_id").alias("id")).distinct()
    set_aside = F.pmod(F.xxhash64("id"), F.lit(SET_ASIDE)) == 0
    counted = trusted.where(~set_aside).select(F.col("id").alias("doc_id"), F.lit(True).alias("counted"))
    scores = score_by_trusted(docs.join(counted, "doc_id", "left"), F.col("counted"), id_column="doc_id")
    verdicts = judge_by_perplexity(scores, trusted.where(set_aside))
    return verdicts.select("doc_id", "lang", "n_tokens", "perplexity", "threshold", "kept")
