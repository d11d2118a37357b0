"""Remove passages that occur more than once anywhere in the corpus.

Every run of ``width`` consecutive words gets a Rabin-Karp hash, and Spark
counts the hashes over all documents.  Runs seen twice or more are merged into
maximal intervals of words, which are cut from the text.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.llm.blocks import in_blocks, pack, shard_edges, unpack
from tertulia.llm.words import EXACT, find_words, slices, text_buffer, window_hashes
from tertulia.sources.tables import load

WINDOW_WORDS = 35


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut every word covered by a ``width``-word run that also starts anywhere else.

    Words are runs of characters other than ASCII white space, compared
    unchanged.  Runs are judged on the input, not on what is left.  Returns
    ``id_column, n_words, removed`` (word intervals ``[first, last)``, in order
    and not touching) and ``kept_text`` (words left, joined by one space).

    Null or empty text has no words and gives an empty ``kept_text``; a text
    shorter than ``width`` words is never cut; repeated rows are copies of each
    other, so both lose their runs; an empty table gives an empty result;
    columns other than the two named are ignored.
    """
    blocks, count = in_blocks(docs, id_column, text_column)

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = [window_hashes(find_words(*text_buffer(s.column("text")), EXACT), width)[0] for s in slices(table, "text")]
        return np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)

    def send(table: pa.Table) -> pa.Table:
        keys, times = keys_of(table)
        edges = shard_edges(keys, count)
        used = np.flatnonzero(np.diff(edges))
        return pa.table({
            "shard": pa.array(used, pa.int32()),
            "block": pa.array(np.full(len(used), table.column("block")[0].as_py()), pa.int32()),
            "keys": pa.array([pack(keys[edges[s] : edges[s + 1]]) for s in used], pa.binary()),
            "twice": pa.array([np.packbits(times[edges[s] : edges[s + 1]] > 1).tobytes() for s in used], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        asked = [unpack(k) for k in table.column("keys").to_pylist()]
        twice = [np.unpackbits(np.frombuffer(t, np.uint8), count=len(a)) for t, a in zip(table.column("twice").to_pylist(), asked)]
        _, at = np.unique(np.concatenate(asked), return_inverse=True)
        repeated = (np.bincount(at, weights=1 + np.concatenate(twice)) > 1)[at]
        cuts = np.cumsum([len(a) for a in asked])[:-1]
        return pa.table({
            "block": table.column("block"),
            "shard": table.column("shard"),
            "repeated": pa.array([np.packbits(x).tobytes() for x in np.split(repeated, cuts)], pa.binary()),
        })

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _ = keys_of(table)
        edges = shard_edges(keys, count)
        hit = np.zeros(len(keys), dtype=bool)
        for shard, bits in zip(answers.column("shard").to_pylist(), answers.column("repeated").to_pylist()):
            low, high = edges[shard], edges[shard + 1]
            hit[low:high] = np.unpackbits(np.frombuffer(bits, np.uint8), count=high - low)
        keys = keys[hit]
        parts = [_without_runs(s, keys, width) for s in slices(table, "text")]
        return pa.concat_tables(parts)

    ids = blocks.schema["id"].dataType.simpleString()
    # The two uses of ``blocks`` are equal, so Spark shuffles the texts once.
    asked = blocks.groupBy("block").applyInArrow(send, "shard int, block int, keys binary, twice binary")
    answers = asked.groupBy("shard").applyInArrow(answer, "block int, shard int, repeated binary")
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(cut, f"id {ids}, n_words long, removed array<struct<first:long,last:long>>, kept_text string")
        .withColumnRenamed("id", id_column)
    )


def _without_runs(table: pa.Table, repeated: np.ndarray, width: int) -> pa.Table:
    """Cut the runs whose hash is among sorted ``repeated`` from a slice's texts."""
    data, offsets = text_buffer(table.column("text"))
    words = find_words(data, offsets, EXACT)
    hashes, at = window_hashes(words, width)
    if len(repeated):
        at = at[repeated[np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)] == hashes]
    else:
        at = at[:0]
    depth = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + width, -1)
    covered = np.cumsum(depth)[:-1] > 0
    # Intervals end at row bounds, as runs never cross them.
    before = np.concatenate([[False], covered[:-1]]) if len(covered) else covered
    opens = covered & ~before
    inner = words.bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(covered))]
    opens[inner] = covered[inner]
    after = np.concatenate([covered[1:], [False]]) if len(covered) else covered
    closes = covered & ~after
    closes[inner - 1] = covered[inner - 1]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    lists = np.searchsorted(first, words.bounds)
    origin = np.repeat(words.bounds[:-1], np.diff(lists))
    text = data.tobytes()
    kept = []
    for row in range(table.num_rows):
        own = text[offsets[row] : offsets[row + 1]].split()
        if lists[row] < lists[row + 1]:
            own = compress(own, ~covered[words.bounds[row] : words.bounds[row + 1]])
        kept.append(b" ".join(own))
    removed = pa.StructArray.from_arrays([pa.array(first - origin), pa.array(last - origin)], ["first", "last"])
    return pa.table({
        "id": table.column("id"),
        "n_words": pa.array(np.diff(words.bounds), pa.int64()),
        "removed": pa.ListArray.from_arrays(pa.array(lists, pa.int32()), removed),
        "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
    })


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document, with a digest of the text that is left."""
    result = remove_repeated_passages(load(spark, data_dir, "documents"))
    lengths = F.transform("removed", lambda r: r["last"] - r["first"])
    return result.select(
        "doc_id",
        "n_words",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
