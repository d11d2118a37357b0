"""Group near-duplicate documents with an LSH forest of MinHash signatures.

Texts with equal shingle sets form a class, and only one text of each class
goes on.  Every tree of the forest sorts the classes by its own order of
signature values.  Neighbours that share at least the first few values are
candidates; where many texts are alike, sorting puts those with the longest
common prefix side by side, so the depth adapts to each region.  Candidates
are confirmed on their whole shingle sets.

Neighbours alone would miss links in a crowd of half-alike texts.  So wherever
texts of different groups still share the first few values, their whole sets
are compared in blocks, and groups with a link between them are joined.  A crowd
too large for one block is first split up: texts as alike as a link needs always
share one of their rarest shingles, which pages of one template do not.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.llm.blocks import pack, unpack
from tertulia.llm.words import FOLDED, find_words, mix, slices, text_buffer, window_hashes
from tertulia.operators.graph_algorithms import star_components
from tertulia.session import new_run_dir
from tertulia.sources.tables import load

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TREES = 20
# Signature values that candidates share at least.  At similarity 0.75 all trees miss a pair once in 50,000 times.
DEPTH = 3
# Texts, and bytes of their shingle sets, in one block of a crowd; a task compares two blocks.
BLOCK_ROWS = 2_000
BLOCK_BYTES = 8 << 20
# Shingles are called rare by how often their counter, named by their upper bits, was raised.
# Any number of counters gives the same links.
COUNTER_BITS = 18

_SIZE = TREES * DEPTH
_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**63, _SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _rng.integers(1, 2**63, _SIZE, dtype=np.uint64)
# Shingles are stored by their upper five bytes: two unlike ones in a pair of texts agree about once in a million pairs.
_STORED = 5


def _sketch_slice(part: pa.RecordBatch, width: int) -> pa.RecordBatch:
    words = find_words(*text_buffer(part.column("text")), FOLDED)
    sizes = np.diff(words.bounds)
    hashes, at = window_hashes(words, width)
    bounds = np.searchsorted(at, words.bounds)
    short = {}
    for count in range(1, width):
        if (sizes == count).any():
            whole, start = window_hashes(words, count)
            rows = np.flatnonzero(sizes == count)
            short.update(zip(rows.tolist(), whole[np.searchsorted(start, words.bounds[rows])]))
    sets = [
        np.array([short[row]]) if row in short else np.unique(hashes[bounds[row] : bounds[row + 1]])
        for row in range(part.num_rows)
    ]
    lengths = np.array([len(s) for s in sets])
    filled = np.flatnonzero(lengths)
    members = np.concatenate(sets) if len(filled) else np.zeros(0, np.uint64)
    signatures = np.zeros((part.num_rows, _SIZE), dtype=np.uint32)
    if len(filled):
        first = (np.cumsum(lengths) - lengths)[filled]
        for i in range(_SIZE):
            lowest = np.minimum.reduceat((members ^ _MASKS[i]) * _FACTORS[i], first)
            signatures[filled, i] = mix(lowest) >> np.uint64(32)
    some = lengths > 0
    return pa.RecordBatch.from_arrays(
        [
            part.column("id"),
            pa.array(lengths, pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if n else None for s, n in zip(sets, lengths)], pa.binary()),
            pa.array([row.tobytes() if n else None for row, n in zip(signatures, some)], pa.binary()),
            pa.array([pack(s)[(8 - _STORED) * len(s) :] if len(s) else None for s in sets], pa.binary()),
        ],
        ["id", "n_shingles", "digest", "signature", "members"],
    )


def _forest_rows(batches):
    """Each class once for each tree: the region its first values name, and the values after them."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, _SIZE).astype(np.uint64)
        for tree in range(TREES):
            own = np.roll(values, -tree * DEPTH, axis=1)
            region = np.full(len(own), tree, dtype=np.uint64)
            for level in range(DEPTH):
                region = mix(region ^ own[:, level]) + np.uint64(1)
            rest = np.zeros(len(own), dtype=np.uint64)
            for level in range(DEPTH, DEPTH + 4):
                rest = (rest << np.uint64(16)) | (own[:, level] & np.uint64(0xFFFF))
            yield pa.RecordBatch.from_arrays(
                [pa.array(region.view(np.int64)), pa.array(rest.view(np.int64)), batch.column("node")], ["region", "rest", "node"]
            )


def _neighbours(batches):
    """Pairs of nodes that stand side by side in one region of a sorted partition.

    The first and last row may have their neighbour in another partition, where
    the crowds are compared later; they are paired with themselves.
    """
    region, node = np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = lambda a, b: pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["src", "dst"])
    for batch in batches:
        if not batch.num_rows:
            continue
        if not len(node):
            yield pairs(*[batch.column("node").to_numpy()[:1]] * 2)
        region = np.concatenate([region[-1:], batch.column("region").to_numpy()])
        node = np.concatenate([node[-1:], batch.column("node").to_numpy()])
        same = region[1:] == region[:-1]
        yield pairs(node[:-1][same], node[1:][same])
    yield pairs(node[-1:], node[-1:])


def _confirm(percent: int):
    def confirm(batches):
        for batch in batches:
            keep = []
            for a, b, n, m in zip(*(batch.column(c).to_pylist() for c in ("members_a", "members_b", "n_a", "n_b"))):
                both = np.intersect1d(_stored(a), _stored(b), assume_unique=True).size
                keep.append(100 * both >= percent * (n + m - both))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _stored(members: bytes) -> np.ndarray:
    return unpack(bytes((8 - _STORED) * (len(members) // _STORED)) + members)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _raise_counters(batches):
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        for members in batch.column("members").to_pylist():
            np.add.at(counts, _counter(_stored(members)), 1)
    raised = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(raised), pa.array(counts[raised])], ["counter", "n"])


def _shingle_counters(rows: DataFrame) -> np.ndarray:
    """How often each counter is raised by the shingles of ``rows``: a table of fixed size."""
    raised = rows.select("members").mapInArrow(_raise_counters, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[raised.column("counter").to_numpy()] = raised.column("n").to_numpy()
    return counts


def _rarest(counts: np.ndarray, percent: int):
    """Each text once for each of its rarest shingles, as many as two linked texts need to share one for certain."""

    def pick(batches):
        for batch in batches:
            for node, group, members in zip(*(batch.column(c).to_pylist() for c in ("node", "group", "members"))):
                own = _stored(members)
                rare = own[np.lexsort((own, counts[_counter(own)]))][: len(own) + 1 + -len(own) * percent // 100]
                same = lambda value: pa.array(np.full(len(rare), value, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(rare.view(np.int64)), same(node), same(group)], ["region", "node", "group"])

    return pick


def _shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    count = len(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    _, shingle, owners = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    both = np.zeros((count, count), dtype=np.float32)
    # Shingles of many sets are counted by matrix products, those of a few sets pair by pair.
    common = owners > max(count // 32, 1)
    column = np.cumsum(common) - 1
    inside = common[shingle]
    rows, columns = owner[inside], column[shingle[inside]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for first in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(columns, [first, first + 4096])
        held = np.zeros((count, 4096), dtype=np.float32)
        held[rows[a:b], columns[a:b] - first] = 1
        both += held @ held.T
    rare = np.flatnonzero(~inside & (owners[shingle] > 1))
    rare = rare[np.argsort(shingle[rare], kind="stable")]
    rows, shingle = owner[rare], shingle[rare]
    for apart in range(1, int(owners[~common].max(initial=1))):
        same = np.flatnonzero(shingle[apart:] == shingle[:-apart])
        np.add.at(both, (rows[same], rows[same + apart]), 1)
        np.add.at(both, (rows[same + apart], rows[same]), 1)
    return both


def _join_groups(percent: int):
    """Compare the texts of two blocks; each group that has a link is named with the smallest group it leads to."""

    def join(table: pa.Table) -> pa.Table:
        sizes = table.column("n_shingles").to_numpy()
        names, group = np.unique(table.column("group").to_numpy(), return_inverse=True)
        both = _shared_shingles([_stored(m) for m in table.column("members").to_pylist()])
        a, b = [], []
        for row in range(len(sizes)):
            linked = (100 * both[row] >= percent * (sizes[row] + sizes - both[row])) & (group > group[row])
            b.append(np.unique(group[linked]))
            a.append(np.full(len(b[-1]), group[row]))
        a, b = np.concatenate(a), np.concatenate(b)
        lowest, before = np.arange(len(names)), None
        while before is None or (lowest != before).any():
            before = lowest.copy()
            low = np.minimum(lowest[a], lowest[b])
            np.minimum.at(lowest, a, low)
            np.minimum.at(lowest, b, low)
        moved = np.flatnonzero(lowest != np.arange(len(names)))
        return pa.table({"src": names[moved], "dst": names[lowest[moved]]})

    return join


def group_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link texts whose shingle sets overlap by ``percent`` of their union, and number the groups.

    A text's set holds its distinct runs of ``width`` words (runs of characters
    other than ASCII white space, A-Z lower-cased), or its whole word sequence
    when it is shorter.

    Returns ``id_column, n_shingles, component_id`` (the smallest id that links
    lead to, its own included) and ``kept`` (whether that is the row itself).
    Null, empty and blank texts have no shingles and stay alone; equal texts
    are linked; rows that repeat an id as well are kept or dropped together; an
    empty table gives an empty result; other columns are ignored.

    ``block_rows`` and ``block_bytes`` bound what a task compares at once and
    never change the result.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "near_duplicates")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ids = texts.schema["id"].dataType.simpleString()
    stored = lambda name, df: (df.write.parquet(f"{path}/{name}"), spark.read.parquet(f"{path}/{name}"))[1]

    def sketch(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield _sketch_slice(part, width)

    sketches = stored("sketches", texts.mapInArrow(
        sketch, f"id {ids}, n_shingles long, digest binary, signature binary, members binary"
    ))
    # A class is known by 64 bits of its digest, so that ids of any type can be linked.
    node = F.xxhash64("digest").alias("node")
    written = sketches.where(F.col("digest").isNotNull())
    classes = written.select(node, "id", "signature").groupBy("node").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("texts"), F.first("signature").alias("signature")
    )
    classes = stored("classes", classes)

    forest = lambda rows: rows.select("node", "signature").mapInArrow(_forest_rows, "region long, rest long, node long")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = forest(classes).repartitionByRange(parts, "region", "rest", "node").sortWithinPartitions("region", "rest", "node")
    candidates = stored("candidates", orders.mapInArrow(_neighbours, "src long, dst long").distinct())

    # One set for each class that has a candidate; the rest of the corpus stays where it is.
    wanted = candidates.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    owners = classes.join(wanted, "node", "left_semi").select(F.col("first_id").alias("id"), "node")
    sets = stored("sets", written.select("id", node, "n_shingles", "signature", "members").join(
        owners, ["id", "node"], "left_semi"
    ).dropDuplicates(["node"]))
    side = lambda end, tag: sets.select(
        F.col("node").alias(end), F.col("n_shingles").alias(f"n_{tag}"), F.col("members").alias(f"members_{tag}")
    )
    pairs = candidates.where(F.col("src") != F.col("dst")).join(side("src", "a"), "src").join(side("dst", "b"), "dst")
    first = star_components(pairs.mapInArrow(_confirm(percent), "src long, dst long")).select(
        F.col("id").alias("node"), F.col("component").alias("group")
    )

    # Regions that hold several groups, and what they overlap with, form a crowd.
    def crowds_of(regions: DataFrame) -> DataFrame:
        mixed = regions.groupBy("region").agg(F.min("node").alias("dst"), F.min("group").alias("low"), F.max("group").alias("high")).where(
            F.col("low") != F.col("high")
        )
        return star_components(regions.select("region", "node").join(mixed, "region").select(F.col("node").alias("src"), "dst")).select(
            F.col("id").alias("node"), F.col("component").alias("crowd")
        )

    grouped = lambda rows: rows.join(first, "node", "left").withColumn("group", F.coalesce("group", "node"))
    crowded_by = lambda crowds, *columns: grouped(sets.select("node", "n_shingles", *columns).join(crowds, "node"))
    blocks_of = lambda rows: rows.groupBy("crowd").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / block_rows), F.ceil(F.sum("n_shingles") * _STORED / block_bytes)
    ).cast("int").alias("blocks"))
    crowds = crowds_of(grouped(forest(sets).select("region", "node")))
    large = stored("large", blocks_of(crowded_by(crowds)).where(F.col("blocks") > 1).select("crowd"))
    wide = crowded_by(crowds.join(large, "crowd", "left_semi"), "members").select("node", "group", "members")
    finer = crowds_of(stored("rarest", wide.mapInArrow(
        _rarest(_shingle_counters(sets), percent), "region long, node long, group long"
    )))
    crowds = crowds.join(large, "crowd", "left_anti").unionByName(finer)
    crowded, blocks = crowded_by(crowds, "members"), blocks_of(crowded_by(crowds))
    # Every two blocks of a crowd meet in one task, which also compares the texts inside each.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != own) | (F.col("blocks") == 1))
    meetings = crowded.join(blocks, "crowd").withColumn("other", F.explode(others)).select(
        "crowd", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"), "group", "n_shingles", "members"
    ).repartition("crowd", "i", "j")  # otherwise the rows would stay together by crowd, as the join left them
    joined = star_components(meetings.groupBy("crowd", "i", "j").applyInArrow(_join_groups(percent), "src long, dst long"))
    joined = joined.select(F.col("id").alias("group"), "component")
    # A text that no neighbour was linked to is a group of its own and is known only from the crowds.
    members = first.union(joined.select("group", "group")).distinct().join(joined, "group", "left").select(
        "node", F.coalesce("component", "group").alias("component")
    )

    labelled = classes.select("node", "first_id", "texts").join(members, "node", "left")
    lowest = labelled.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("first_id").alias("lowest"))
    groups = labelled.where((F.col("texts") > 1) | F.col("component").isNotNull()).join(lowest, "component", "left").select(
        "node", F.coalesce("lowest", "first_id").alias("component_id")
    )
    groups = stored("groups", groups)
    return (
        sketches.select("id", "n_shingles", F.when(F.col("digest").isNotNull(), node).alias("node"))
        .join(groups, "node", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and the one document that each group keeps."""
    return group_near_duplicates(load(spark, data_dir, "documents"))
