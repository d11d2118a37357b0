"""Find test questions and answers inside documents.

Every run of ``width`` words of a test item is a pattern of one Aho-Corasick
automaton.  Each distinct test word stands for one character, so a document is
scanned once with one step for each of its words, and a match's place in the
scan is its word number, which leads back to offsets in the original text.
"""

from __future__ import annotations

import re
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.llm.words import slices, text_buffer
from tertulia.session import new_run_dir
from tertulia.sources.tables import load

WINDOW_WORDS = 10
# Test text behind one automaton, which takes about 60 times as much memory.
AUTOMATON_BYTES = 4 << 20

# Word characters are 0-9, a-z once A-Z is lower-cased, and everything beyond ASCII.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_SPANS = "array<struct<first:long,last:long,begin:long,end:long>>"
_automata: dict[str, tuple[dict, ahocorasick.Automaton]] = {}


def normal_words(text: bytes) -> list[bytes]:
    """Lower-cased words of UTF-8 text, without punctuation."""
    return text.translate(_NORMAL).split()


def _letters(count: int) -> list[str]:
    """Distinct characters to stand for words; zero is left for words of no item."""
    return [chr(i if i < 0xD800 else i + 0x800) for i in range(1, count + 1)]


def _automaton(items: list[tuple[str, str]], width: int) -> tuple[dict, ahocorasick.Automaton]:
    words = [(item, normal_words(text.encode())) for item, text in items]
    seen = sorted({word for _, own in words for word in own})
    letters = dict(zip(seen, _letters(len(seen))))
    owners: dict[str, set[str]] = {}
    for item, own in words:
        coded = "".join(letters[w] for w in own)
        for i in range(max(len(coded) - width, 0) + 1 if coded else 0):
            owners.setdefault(coded[i : i + width], set()).add(item)
    automaton = ahocorasick.Automaton()
    for pattern, who in owners.items():
        automaton.add_word(pattern, (len(pattern), who))
    if owners:
        automaton.make_automaton()
    return letters, automaton


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def find_test_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Mark every place where ``width`` consecutive words of a test item occur.

    Words are compared lower-cased (A-Z) and without ASCII punctuation.  An item
    of fewer than ``width`` words is looked for whole; one without words, never.

    Returns the columns of ``docs`` and then ``n_words``, ``passages`` (merged
    runs of matched words: ``first`` and ``last`` word, ``begin`` and ``end``
    character, ends exclusive) and ``items`` (ids found, as strings, sorted).
    Columns of ``docs`` with these names are replaced.  A null text or one
    without words has no passage; a null item id counts as the string ``null``;
    repeated items and rows are each reported as they are; an empty table of
    either kind gives no passages.

    The automaton travels to every task, so its size is checked first.  Test
    text beyond ``automaton_bytes`` is split into several automata; each scans
    the documents in turn and adds to what the earlier ones found.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(item_column).cast("string"), F.lit("null")).alias("item"),
        F.coalesce(item_text_column, F.lit("")).alias("text"),
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // automaton_bytes))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))

    found = docs.drop("n_words", "passages", "items").withColumns({
        "n_words": F.lit(0).cast("long"), "passages": F.array().cast(_SPANS), "items": F.array().cast("array<string>")
    })
    for number in range(parts):
        own = [tuple(r) for r in items.where(part == number).collect()]
        found = found.mapInArrow(_scanner(spark, own, width, text_column), found.schema)
        if number + 1 < parts:
            path = new_run_dir(spark, "decontamination")
            found.write.parquet(path)
            found = spark.read.parquet(path)
    return found


def _scanner(spark: SparkSession, items: list[tuple[str, str]], width: int, text_column: str):
    shipped = spark.sparkContext.broadcast(items)

    def scan(batches):
        letters, automaton = _automaton(shipped.value, width)
        for batch in batches:
            for part in slices(batch, text_column):
                yield _scan_slice(part, text_column, letters, automaton)

    return scan


def _scan_slice(part: pa.RecordBatch, text_column: str, letters: dict, automaton) -> pa.RecordBatch:
    data, offsets = text_buffer(part.column(text_column))
    text = data.tobytes()
    counts, passages, items = [], part.column("passages").to_pylist(), part.column("items").to_pylist()
    for row in range(part.num_rows):
        original = text[offsets[row] : offsets[row + 1]]
        words = normal_words(original)
        counts.append(len(words))
        if not len(automaton):
            continue
        hits = [(end + 1 - size, end + 1, who) for end, (size, who) in automaton.iter("".join(map(letters.get, words, repeat("\0"))))]
        if hits:
            items[row] = sorted(set(items[row]).union(*(who for _, _, who in hits)))
            places = [m.span() for m in _WORD.finditer(original.decode())]
            spans = _merged([(a, b) for a, b, _ in hits] + [(s["first"], s["last"]) for s in passages[row]])
            passages[row] = [
                {"first": a, "last": b, "begin": places[a][0], "end": places[b - 1][1]} for a, b in spans
            ]
    new = {"n_words": counts, "passages": passages, "items": items}
    columns = [
        pa.array(new[f.name], f.type) if f.name in new else part.column(i) for i, f in enumerate(part.schema)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=part.schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in test passages, and the items they come from."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = find_test_items(docs, load(spark, data_dir, "benchmark"))
    lengths = F.transform("passages", lambda p: p["last"] - p["first"])
    n_hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"),
    )
