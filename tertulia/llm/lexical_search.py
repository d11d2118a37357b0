"""Find the documents that match a text best, by term weights, without scoring them all.

The corpus is indexed in blocks of a few megabytes.  A block keeps, for each
term, the places of the documents that hold it.  To search a block, each posting
list gets a sparse table that names the highest impact in any range of
documents.  The sum of these maxima bounds every document of an interval, so
the intervals with the highest bounds are opened first: the document with the
greatest single impact is scored and splits its interval in two.  The search
ends when no interval left can reach the best documents found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tertulia.llm.blocks import pack, unpack
from tertulia.llm.words import alphabet, find_words, slices, text_buffer
from tertulia.session import new_run_dir
from tertulia.sources.tables import load

TOP = 20
# How far a document's length counts, in percent, and how soon repeats of a term stop counting, in tenths.
LENGTH_PERCENT = 25
SATURATION = 12

BLOCK_BYTES = 8 << 20
# Text of the queries that travels to every task at once; further queries take a further turn.
QUERY_BYTES = 4 << 20
# Intervals opened together, so that array arithmetic carries the search.
OPENED = 128
# Partial rankings of one query are merged in so many groups before the last merge.
MERGE_GROUPS = 64

# Terms are runs of letters and digits and of everything beyond ASCII; A-Z equal a-z.
_TERMS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)
_PLACE_BITS = 32

_INDEX = "ids array<long>, n_docs long, n_terms long, lengths binary, terms binary, starts binary, places binary, counts binary"


def index_documents(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the posting lists of all documents to ``path``, one row for each block, and return them.

    ``id_column`` holds integers.  Documents without an id are left out; null
    texts have no terms; repeated rows are indexed each.
    """

    def build(batches):
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                yield _block(part.take(pc.sort_indices(part.column("id"))))

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts.where(F.col("id").isNotNull()).mapInArrow(build, _INDEX).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _block(part: pa.RecordBatch) -> pa.RecordBatch:
    words = find_words(*text_buffer(part.column("text")), _TERMS)
    lengths = np.diff(words.bounds)
    order = np.argsort(words.hashes, kind="stable")
    terms, places = words.hashes[order], np.repeat(np.arange(len(lengths)), lengths)[order]
    new_term = np.append(True, terms[1:] != terms[:-1])[: len(terms)]
    first = np.flatnonzero(new_term | np.append(True, places[1:] != places[:-1])[: len(terms)])
    lists = np.flatnonzero(new_term[first])
    packed = {
        "lengths": lengths.astype(np.uint32),
        "terms": terms[first[lists]],
        "starts": np.append(lists, len(first)).astype(np.uint32),
        "places": places[first].astype(np.uint32),
        "counts": np.diff(np.append(first, len(terms))).astype(np.uint32),
    }
    row = {
        "ids": pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())),
        "n_docs": pa.array([int(np.count_nonzero(lengths))]),
        "n_terms": pa.array([len(terms)]),
        **{name: pa.array([pack(values)], pa.binary()) for name, values in packed.items()},
    }
    return pa.RecordBatch.from_pydict(row)


def _rows(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _numbers(value: pa.Scalar, kind: type = np.uint32) -> np.ndarray:
    return unpack(value.as_py(), kind)


def _found(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``wanted`` terms a block has, and where in its sorted ``terms``."""
    at = np.minimum(np.searchsorted(terms, wanted), max(len(terms) - 1, 0))
    there = np.flatnonzero(terms[at] == wanted) if len(terms) else np.zeros(0, np.int64)
    return there, at[there]


def _document_counts(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """In how many documents each of the ``wanted`` terms occurs."""
    shipped = index.sparkSession.sparkContext.broadcast(wanted)

    def tally(batches):
        total = np.zeros(len(shipped.value), np.int64)
        for row in _rows(batches):
            there, at = _found(_numbers(row["terms"], np.uint64), shipped.value)
            total[there] += np.diff(_numbers(row["starts"]).astype(np.int64))[at]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    out = np.zeros(len(wanted), np.int64)
    for row in index.select("terms", "starts").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


class _Postings:
    """The posting lists of one block for all query terms, with a sparse table over their impacts.

    All lists lie one after another.  Level ``j`` of the table holds, for each
    posting, the highest impact among the ``2**j`` postings from there on; its
    low bits name the posting, the first one on ties.
    """

    def __init__(self, row: dict, wanted: np.ndarray, n_docs: int, n_terms: int):
        self.ids = np.array(row["ids"].values, dtype=np.int64)
        starts, (there, at) = _numbers(row["starts"]).astype(np.int64), _found(_numbers(row["terms"], np.uint64), wanted)
        sizes = starts[at + 1] - starts[at]
        self.bounds = np.append(0, np.cumsum(sizes))
        self.list_of = np.full(len(wanted), -1)
        self.list_of[there] = np.arange(len(there))
        chosen = np.arange(self.bounds[-1]) + np.repeat(starts[at] - self.bounds[:-1], sizes)
        self.places = _numbers(row["places"]).astype(np.int64)[chosen]
        self.keys = np.repeat(np.arange(len(at)), sizes) * len(self.ids) + self.places
        counts, lengths = _numbers(row["counts"]).astype(np.int64)[chosen], _numbers(row["lengths"]).astype(np.int64)
        norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * n_docs // max(n_terms, 1)
        self.impacts = 1_000_000_000 * counts // (1000 * counts + SATURATION * norm[self.places])
        last = (1 << _PLACE_BITS) - 1
        self.levels = [(self.impacts << _PLACE_BITS) | (last - np.arange(len(chosen)))]
        while 2 ** len(self.levels) <= sizes.max(initial=0):
            below, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.maximum(below, np.append(below[half:], np.zeros(min(half, len(below)), np.int64))))
        self.table = np.concatenate(self.levels)

    def highest(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest impact among postings ``left`` to ``right`` (exclusive), 0 if there are none, and where it is."""
        size = right - left
        level = np.frexp(np.maximum(size, 1).astype(np.float64))[1] - 1
        base = level * len(self.keys)
        best = np.maximum(self.table[base + np.where(size, left, 0)], self.table[base + np.where(size, right - (1 << level), 0)])
        return np.where(size, best >> _PLACE_BITS, 0), (1 << _PLACE_BITS) - 1 - (best & ((1 << _PLACE_BITS) - 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int):
        """Improve ``best``, the scores and ids of a query's best documents so far, by those of this block."""
        lists, weights = self.list_of[terms], weights[self.list_of[terms] >= 0]
        lists = lists[lists >= 0]
        if not len(lists):
            return best
        low, left, right = np.zeros(1, np.int64), self.bounds[lists][None], self.bounds[lists + 1][None]
        bound, split = self._bounds(left, right, weights)
        while len(low):
            scores, ids = best
            if len(ids) == top:
                # An equal score still counts for a smaller id; ids rise within a block.
                may = (bound > scores[-1]) | ((bound == scores[-1]) & (self.ids[low] < ids[-1]))
            else:
                may = bound > 0
            low, left, right, bound, split = low[may], left[may], right[may], bound[may], split[may]
            if len(low) > OPENED:
                order = np.argpartition(-bound, OPENED)
                opened, rest = order[:OPENED], order[OPENED:]
            else:
                opened, rest = np.arange(len(low)), np.zeros(0, np.int64)
            if not len(opened):
                break
            middle = split[opened]
            keys = lists * len(self.ids) + middle[:, None]
            at = np.searchsorted(self.keys, keys)
            holds = self.keys[np.minimum(at, len(self.keys) - 1)] == keys
            exact = (np.where(holds, self.impacts[np.minimum(at, len(self.keys) - 1)], 0) * weights).sum(axis=1)
            best = _best(np.append(scores, exact), np.append(ids, self.ids[middle]), top)
            new_low = np.concatenate([low[opened], np.minimum(middle + 1, len(self.ids) - 1)])
            new_left, new_right = np.concatenate([left[opened], at + holds]), np.concatenate([at, right[opened]])
            new_bound, new_split = self._bounds(new_left, new_right, weights)
            low, left, right, bound, split = (
                np.concatenate([old[rest], new])
                for old, new in ((low, new_low), (left, new_left), (right, new_right), (bound, new_bound), (split, new_split))
            )
        return best

    def _bounds(self, left: np.ndarray, right: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What no document of each interval exceeds, and the document with the greatest single impact."""
        impact, at = self.highest(left, right)
        impact = impact * weights
        return impact.sum(axis=1), self.places[at[np.arange(len(at)), impact.argmax(axis=1)]]


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    keep = scores > 0
    scores, ids = scores[keep], ids[keep]
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def search(
    index: DataFrame, queries: DataFrame, top: int = TOP, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """The ``top`` best documents of the index for each query: ``id_column, rank, doc_id, score``.

    A term counts ``ln((2N+2) / (2d+1))`` (thousandths, floored) where ``d`` of
    ``N`` documents with terms hold it, times an impact that rises with its
    occurrences in the document and falls with the document's length.  A term
    that a query repeats counts each time.  Equal scores are ranked by id.

    Only scores above 0 are returned, so queries without terms, or with none
    that occurs, have no rows.  Repeated queries are answered each, a null query
    id is kept, and an empty table of either kind gives an empty result.
    """
    spark = index.sparkSession
    totals = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    asked = queries.select(F.col(id_column).alias("query"), F.coalesce(text_column, F.lit("")).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = max(1, -(-size // QUERY_BYTES))
    turn = F.pmod(F.xxhash64("query", "text"), F.lit(turns))
    parts = [_search_turn(spark, index, asked.where(turn == i), totals["docs"] or 0, totals["terms"] or 0, top) for i in range(turns)]
    found = parts[0]
    for more in parts[1:]:
        found = found.union(more)
    return found.withColumnRenamed("query", id_column)


def _search_turn(spark: SparkSession, index: DataFrame, asked: DataFrame, n_docs: int, n_terms: int, top: int) -> DataFrame:
    rows = asked.collect()
    words = find_words(*text_buffer(pa.array([r["text"] for r in rows], pa.string())), _TERMS)
    wanted, which = np.unique(words.hashes, return_inverse=True)
    held = _document_counts(index, wanted)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in held.tolist()], dtype=np.int64)
    plans = []
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        terms, times = np.unique(which[first:last], return_counts=True)
        plans.append((terms, times * weights[terms]))
    shipped = spark.sparkContext.broadcast((wanted, plans))

    def find(batches):
        wanted, plans = shipped.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(plans)
        for row in _rows(batches):
            block = _Postings(row, wanted, n_docs, n_terms)
            best = [block.search(*plan, own, top) for plan, own in zip(plans, best)]
        number = np.repeat(np.arange(len(best)), [len(ids) for _, ids in best])
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *(own[i] for own in best)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids), pa.array(scores)], names=["number", "doc_id", "score"])

    names = spark.createDataFrame([(i, r["query"]) for i, r in enumerate(rows)], f"number long, query {asked.schema['query'].dataType.simpleString()}")
    order = F.desc("score"), F.asc("doc_id")
    found = index.mapInArrow(find, "number long, doc_id long, score long")
    grouped = Window.partitionBy("number", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(grouped)).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(*order))).where(F.col("rank") <= top)
    return found.join(F.broadcast(names), "number").select("query", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to each test item."""
    index = index_documents(load(spark, data_dir, "documents"), new_run_dir(spark, "search"))
    return search(index, load(spark, data_dir, "benchmark"))
