"""Score every text with a word-pair language model learned from the corpus itself.

The model is cut into shards by word pair, so no machine holds it whole and no
common word makes a shard large.  Each shard is an Elias-Fano trie that is
built and queried where its counts arrive.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.llm.blocks import in_blocks, pack, shard_edges, unpack
from tertulia.llm.ngram_trie import NgramTrie, restore
from tertulia.llm.words import FOLDED, find_words, mix, slices, text_buffer
from tertulia.session import new_run_dir
from tertulia.sources.tables import load

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
PRIOR = 50.0


class Tokens(NamedTuple):
    """A block's texts as tokens: each row's words, then one end mark."""

    bounds: np.ndarray
    tokens: np.ndarray
    contexts: np.ndarray


class Pairs(NamedTuple):
    """A block's distinct word pairs by shard, context and successor; ``at`` leads from each token to its pair."""

    edges: np.ndarray
    contexts: np.ndarray
    successors: np.ndarray
    at: np.ndarray


def _tokens(table: pa.Table) -> Tokens:
    bounds, tokens = [np.zeros(1, np.int64)], []
    for part in slices(table, "text"):
        words = find_words(*text_buffer(part.column("text")), FOLDED)
        tokens.append(np.insert(words.hashes, words.bounds[1:], END))
        bounds.append(words.bounds[1:] + np.arange(1, part.num_rows + 1) + bounds[-1][-1])
    bounds, tokens = np.concatenate(bounds), np.concatenate(tokens)
    contexts = np.concatenate([[START], tokens[:-1]])
    contexts[bounds[:-1]] = START
    return Tokens(bounds, tokens, contexts)


def _pairs(tokens: Tokens, shards: int) -> Pairs:
    keys, first, at = np.unique(
        mix(tokens.contexts * np.uint64(0x9E3779B97F4A7C15) + tokens.tokens), return_index=True, return_inverse=True
    )
    edges = shard_edges(keys, shards)
    contexts, successors = tokens.contexts[first], tokens.tokens[first].astype(np.uint32)
    order = np.lexsort((successors, contexts, np.repeat(np.arange(shards), np.diff(edges))))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return Pairs(edges, contexts[order], successors[order], place[at])


def score_texts(
    docs: DataFrame, learn_from: Column, prior: float = PRIOR, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``learn_from`` is true.

    Tokens are words (runs of characters other than ASCII white space, A-Z
    lower-cased) and one end mark for each text.  With ``c`` a token's count
    among the ``N`` training tokens and ``V`` the distinct ones, a token's
    plain probability is ``u = (c + 1) / (N + V + 1)``; the model's is
    ``(pair + prior * u) / (context + prior)``, where ``pair`` counts it after
    the word before it and ``context`` counts that word.

    Returns ``id_column, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens`` (N), ``base_score`` (plain log10 sum) and ``score`` (the
    model's).  Null and empty texts consist of the end mark alone; a null
    ``learn_from`` counts as false; without training rows every token gets
    probability 1 over 1, so both scores are 0; repeated rows count each time;
    an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    blocks, count = in_blocks(docs, id_column, text_column, learn=F.coalesce(learn_from, F.lit(False)))

    def send(table: pa.Table) -> pa.Table:
        tokens = _tokens(table)
        learn = np.repeat(table.column("learn").to_numpy(), np.diff(tokens.bounds)).astype(np.float64)
        words, at = np.unique(tokens.tokens, return_inverse=True)
        seen = np.bincount(at, weights=learn, minlength=len(words)).astype(np.uint32)
        word_edges = shard_edges(words, count)
        pairs = _pairs(tokens, count)
        pair_seen = np.bincount(pairs.at, weights=learn, minlength=len(pairs.contexts)).astype(np.uint32)
        rows = []
        for shard in range(count):
            w, p = slice(*word_edges[shard : shard + 2]), slice(*pairs.edges[shard : shard + 2])
            if w.start < w.stop or p.start < p.stop:
                contexts, fans = np.unique(pairs.contexts[p], return_counts=True)
                rows.append((shard, pack(words[w]), pack(seen[w]), pack(contexts), pack(fans.astype(np.uint32)),
                             pack(pairs.successors[p]), pack(pair_seen[p])))
        kinds = [pa.int32(), *[pa.binary()] * 6]
        names = ["shard", "words", "seen", "contexts", "fans", "successors", "pair_seen"]
        out = {name: pa.array(column, kind) for name, column, kind in zip(names, zip(*rows), kinds)}
        return pa.table({"block": pa.array([table.column("block")[0].as_py()] * len(rows), pa.int32()), **out})

    def answer(table: pa.Table) -> pa.Table:
        column = lambda name, kind: [unpack(x, kind) for x in table.column(name).to_pylist()]
        words, seen = column("words", np.uint64), column("seen", np.uint32)
        _, at = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(at, weights=np.concatenate(seen)).astype(np.uint64)
        contexts = np.concatenate([np.repeat(c, f) for c, f in zip(column("contexts", np.uint64), column("fans", np.uint32))])
        asked = column("successors", np.uint32)
        successors, pair_seen = np.concatenate(asked), np.concatenate(column("pair_seen", np.uint32))
        codes = _shard_trie(contexts, successors, pair_seen).codes_of(contexts, successors)
        split = lambda values, parts: [pack(x) for x in np.split(values, np.cumsum([len(p) for p in parts])[:-1])]
        once = np.zeros((2, table.num_rows), dtype=np.int64)
        once[:, 0] = totals.sum(), (totals > 0).sum()
        return pa.table({
            "block": table.column("block"), "shard": table.column("shard"),
            "totals": pa.array(split(totals[at], words), pa.binary()), "codes": pa.array(split(codes, asked), pa.binary()),
            "tokens": once[0], "distinct": once[1],
        })

    asked = blocks.groupBy("block").applyInArrow(
        send, "block int, shard int, words binary, seen binary, contexts binary, fans binary, successors binary, pair_seen binary"
    )
    path = new_run_dir(spark, "language_model")
    asked.groupBy("shard").applyInArrow(
        answer, "block int, shard int, totals binary, codes binary, tokens long, distinct long"
    ).write.parquet(path)
    answers = spark.read.parquet(path)
    sizes = answers.agg(F.sum("tokens"), F.sum("distinct")).first()
    train_tokens, distinct = sizes[0] or 0, sizes[1] or 0

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _tokens(table)
        words, at = np.unique(tokens.tokens, return_inverse=True)
        pairs = _pairs(tokens, count)
        word_edges = shard_edges(words, count)
        totals, codes = np.zeros(len(words)), np.zeros(len(pairs.contexts), dtype=np.uint16)
        for shard, t, c in zip(*(answers.column(name).to_pylist() for name in ("shard", "totals", "codes"))):
            totals[word_edges[shard] : word_edges[shard + 1]] = unpack(t, np.uint64)
            codes[pairs.edges[shard] : pairs.edges[shard + 1]] = unpack(c, np.uint16)
        seen = totals[at]
        plain = (seen + 1) / (train_tokens + distinct + 1)
        # Every text starts once and ends once, so the start is as common as the end mark.
        before = np.concatenate([[0.0], seen[:-1]])
        before[tokens.bounds[:-1]] = totals[np.searchsorted(words, END)]
        chance = (restore(codes)[pairs.at] + prior * plain) / (before + prior)
        sums = lambda values: np.add.reduceat(values, tokens.bounds[:-1])
        return pa.table({
            "id": table.column("id"), "n_tokens": np.diff(tokens.bounds), "n_known": sums((seen > 0).astype(np.int64)),
            "base_score": sums(np.log10(plain)), "score": sums(np.log10(chance)),
        })

    ids = blocks.schema["id"].dataType.simpleString()
    return (
        blocks.groupBy("block")
        .cogroup(answers.drop("tokens", "distinct").groupBy("block"))
        .applyInArrow(finish, f"id {ids}, n_tokens long, n_known long, base_score double, score double")
        .select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                "base_score", "score")
    )


def _shard_trie(contexts: np.ndarray, successors: np.ndarray, counts: np.ndarray) -> NgramTrie:
    """Add up the counts that blocks sent for each pair and store the pairs seen in training."""
    known = np.flatnonzero(counts)
    order = known[np.lexsort((successors[known], contexts[known]))]
    contexts, successors, counts = contexts[order], successors[order], counts[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (contexts[1:] != contexts[:-1]) | (successors[1:] != successors[:-1])
    at = np.flatnonzero(new)
    return NgramTrie(contexts[at], successors[at], np.add.reduceat(counts.astype(np.uint64), at) if len(at) else counts)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of those outside a held-out seventh."""
    docs = load(spark, data_dir, "documents")
    held_out = lambda: F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, learn_from=~held_out())
    return scores.withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
