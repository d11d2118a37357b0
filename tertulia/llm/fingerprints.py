"""Short fingerprints of whole texts whose likeness estimates how much the texts share.

A text is a set of words, each weighted by how often it occurs.  For each place
of the fingerprint, consistent weighted sampling picks one word and weight step
with random numbers that only the word and the place fix.  Two texts pick the
same one with a probability equal to their generalised Jaccard similarity: the
sum of the smaller weights over the sum of the larger ones.  Everything runs as
column expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tertulia.sources.tables import load

SAMPLES = 64
# Samples that one row of a term works out.
GROUP_SAMPLES = 8
# Neighbouring documents that are looked at together, on average, and the most such blocks there are.
BLOCK_DOCUMENTS = 500
MAX_BLOCKS = 100_000

_WHITE_SPACE = r"[ \t-\r]+"
_HEX_DIGITS = 4


def _with_terms(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``terms``: the hash of each distinct word and the times it occurs."""
    words = F.array_remove(F.split("text", _WHITE_SPACE), "")
    hashed = texts.withColumn("hashes", F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))).drop("text")
    new = lambda h, i: (i == 0) | (h != F.get("hashes", F.greatest(i - 1, F.lit(0))))
    starts = F.filter(F.transform("hashes", lambda h, i: F.when(new(h, i), i)), lambda i: i.isNotNull())
    counted = hashed.withColumn("starts", starts)
    return counted.withColumn("terms", F.transform("starts", lambda at, i: F.struct(
        F.get("hashes", at).alias("term"), (F.coalesce(F.get("starts", i + 1), F.size("hashes")) - at).alias("times")
    ))).drop("hashes", "starts")


def _rank(place: int) -> Column:
    """The rank of a weighted term in one place of its group; the lowest rank of a text is its sample.

    With ``u, v, w, x`` uniform, ``c = -ln(w * x)`` and ``r = -ln(u * v)`` are
    gamma-distributed, the weight's logarithm falls into step
    ``t = floor((ln times - ln u) / r)``, and the rank is ``c * v * exp(-r * t)``.
    It depends on the weight through ``t`` alone.  The step is 0 just when
    ``v * times`` is below 1, which spares most logarithms.
    """
    draw = lambda i: F.xxhash64("term", "group", F.lit(4 * place + i))
    bits, span = draw(0), F.lit(float(1 << 32))
    w = (F.shiftrightunsigned(bits, 32).cast("double") + 0.5) / span
    x = (bits.bitwiseAND(F.lit((1 << 32) - 1)).cast("double") + 0.5) / span
    u, v = ((F.shiftrightunsigned(draw(i), 12).cast("double") + 0.5) / F.lit(float(1 << 52)) for i in (1, 2))
    step = F.floor((F.log("times") - F.log(u)) / -F.log(u * v))
    return -F.log(w * x) * v * F.when(v * F.col("times") < 1, 1.0).otherwise(F.exp(F.log(u * v) * step))


def with_fingerprints(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """Replace ``text`` by ``samples``, one small number for each place of its fingerprint.

    ``keys`` name the columns to keep, which must tell the rows apart.
    """
    groups = F.sequence(F.lit(0), F.lit(samples // GROUP_SAMPLES - 1))
    rows = _with_terms(texts.select(*keys, "text")).select(*keys, F.explode_outer("terms").alias("t"))
    rows = rows.select(*keys, "t.term", "t.times", F.explode(groups).alias("group"))
    ranks = [F.min(_rank(i)).alias(f"rank{i}") for i in range(GROUP_SAMPLES)]
    digits = [F.xxhash64(f"rank{i}").bitwiseAND(F.lit(16**_HEX_DIGITS - 1)).cast("int") for i in range(GROUP_SAMPLES)]
    grouped = rows.groupBy(*keys, "group").agg(*ranks).select(*keys, F.struct("group", F.array(*digits).alias("part")).alias("part"))
    parts = grouped.groupBy(*keys).agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return parts.select(*keys, F.flatten("parts.part").alias("samples"))


def likeness(one: Column, other: Column) -> Column:
    """The share of places in which two fingerprints agree."""
    alike = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)
    return F.size(alike) / F.size(one)


def as_text(samples: Column) -> Column:
    """A fingerprint's samples as one string of hexadecimal digits."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s), _HEX_DIGITS, "0")), "")


def fingerprint(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", samples: int = SAMPLES) -> DataFrame:
    """The fingerprint of every text: ``id_column, fingerprint``.

    Words are runs without ASCII white space, compared exactly.  Null, empty and
    blank texts share one fingerprint; equal texts have equal ones; repeated
    rows with equal ids and texts are merged; an empty table gives an empty
    result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("row")).distinct()
    found = with_fingerprints(rows, ["id", "row"], samples)
    return found.select(F.col("id").alias(id_column), as_text(F.col("samples")).alias("fingerprint"))


def _in_ranges(texts: DataFrame) -> DataFrame:
    """Add ``block``, a range of ids, and repeat each block's first document as a ``guest`` at the end of the block before.

    The document after any other can then be found without leaving the block;
    the first document of all follows the last.
    """
    wanted = max(texts.count() // BLOCK_DOCUMENTS, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = texts.select("id").repartitionByRange(min(wanted, MAX_BLOCKS), "id").groupBy(F.spark_partition_id())
    firsts = [r["low"]["id"] for r in ranges.agg(F.min(F.struct("id")).alias("low")).orderBy("low").collect()]
    kind = texts.schema["id"].dataType.simpleString()
    lows = F.from_json(F.lit(json.dumps(firsts)), f"array<{kind}>")
    # Binary search for the last range that starts at or before the id.
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(max(len(firsts) - 1, 1).bit_length()))))
    block = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(lows, at + step) <= F.col("id"), at + step).otherwise(at))
    place = lambda number, guest: F.struct(number.alias("block"), F.lit(guest).alias("guest"))
    own, before = place(F.col("block"), False), place(F.pmod(F.col("block") - 1, F.lit(max(len(firsts), 1))), True)
    is_first = F.col("id").eqNullSafe(F.get(lows, F.col("block")))
    placed = texts.withColumn("block", block)
    return placed.withColumn("place", F.explode(F.when(is_first, F.array(own, before)).otherwise(F.array(own)))).select("id", "text", "place.*")


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprint every text, the text with its second half replaced, and the next text, and compare them.

    The last half of the characters, rounded down, gives way to as many from the
    start of the next document in order of ids; after the last comes the first.
    Returns ``id_column, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited`` and ``near_next``, the likeness of the
    text's fingerprint to that of the edited text and of the next document.

    Null texts count as empty, and texts without words are alike.  A null id
    counts as the smallest; rows with equal ids follow each other by text; a
    single document is its own next one; an empty table gives an empty result;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    in_order = Window.partitionBy("block").orderBy("guest", "id", "text")
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next", F.lit(1), half))
    rows = (
        _in_ranges(texts)
        .withColumns({"next": F.lead("text").over(in_order), "row": F.row_number().over(in_order)})
        .select("block", "row", "guest", "id", n_chars.alias("n_chars"), F.explode(F.array(
            F.struct(F.lit(0).alias("edited"), F.col("text").alias("text")), F.struct(F.lit(1).alias("edited"), edited.alias("text"))
        )).alias("version"))
        .select("block", "row", "guest", "id", "n_chars", "version.*")
        .where((F.col("edited") == 0) | ~F.col("guest"))
        .withColumn("sha256", F.when(F.col("edited") == 1, F.sha2("text", 256)))
    )
    found = with_fingerprints(rows, ["block", "row", "edited", "guest", "id", "n_chars", "sha256"], samples)
    versions = Window.partitionBy("block").orderBy("row", "edited")
    after = lambda name, steps: F.lead(name, steps).over(versions)
    beside = found.withColumns({"edited_sha256": after("sha256", 1), "edited_samples": after("samples", 1), "next_samples": after("samples", 2)})
    return beside.where((F.col("edited") == 0) & ~F.col("guest")).select(
        F.col("id").alias(id_column), F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        as_text(F.col("samples")).alias("fingerprint"), as_text(F.col("edited_samples")).alias("edited_fingerprint"),
        likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"),
        likeness(F.col("samples"), F.col("next_samples")).alias("near_next"),
    )


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, set beside those of edited and of neighbouring texts."""
    return compare_with_edits(load(spark, data_dir, "documents"))
