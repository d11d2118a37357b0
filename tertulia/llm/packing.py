"""Pack tokenized documents into as few fixed-size training sequences as possible."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tertulia.llm.encoders import read_definition, word_ids
from tertulia.llm.packing_plan import plan_sequences
from tertulia.llm.words import slices, text_buffer
from tertulia.session import new_run_dir
from tertulia.sources.tables import load

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Place every document, followed by ``end_id``, in sequences of at most ``capacity`` tokens.

    The tokenizer must drop white space and never join words across it.  Only
    documents longer than ``capacity`` are cut, into full pieces and a rest.

    Returns one row for each piece: ``id_column, piece`` (from 0), ``start``
    (the document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset``.  Sequences
    have no gaps.  Null and empty texts are the end token alone; repeated rows
    are packed each; an empty table gives an empty result; other columns are
    ignored.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(read_definition(tokenizer_path)[0])
    path = new_run_dir(spark, "packing")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ids = texts.schema["id"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches):
        words = word_ids(shipped.value)
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_buffer(part.column("text"))
                text, rows = data.tobytes(), []
                for row in range(part.num_rows):
                    coded = b"".join(map(words.__getitem__, text[offsets[row] : offsets[row + 1]].split())) + end
                    for at in range(0, len(coded), 4 * capacity):
                        piece = coded[at : at + 4 * capacity]
                        rows.append((row, at // (4 * capacity), at // 4, len(piece) // 4, zlib.crc32(piece)))
                row, *columns = map(np.array, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )

    pieces = f"id {ids}, piece int, start long, length long, ids_crc32 long"
    texts.mapInArrow(cut, pieces).write.parquet(path)

    # Pieces of one length are numbered in salted groups, so that a common length is no single group.
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = spark.read.schema(pieces).parquet(path).withColumn("salt", F.pmod(F.xxhash64("id", "piece"), F.lit(salts)))
    counts = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    plan = plan_sequences(histogram, capacity)
    before = np.cumsum(plan.counts) - plan.counts
    opens = np.searchsorted(plan.lengths, plan.lengths)
    first = before - before[opens]
    places = spark.sparkContext.broadcast(((plan.lengths << 44) + first, first, plan.sequences, plan.offsets))

    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    own = Window.partitionBy("length", "salt").orderBy("id", "piece", "ids_crc32")
    ranked = salted.join(bases, ["length", "salt"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.row_number().over(own) - 1).alias("rank")
    )

    def place(batches):
        keys, first, sequences, offsets = places.value
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            slot = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[slot] + rank - first[slot]), pa.array(offsets[slot])],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return ranked.mapInArrow(place, f"{pieces}, sequence_id long, offset long").withColumnRenamed("id", id_column)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(load(spark, data_dir, "documents"), path)
