"""Count each text's tokens, encoding only texts that no earlier run has counted.

Counts are stored in a cache table under the digests of the text and of the
tokenizer definition.  A run joins its texts' digests to the cache, encodes
each distinct miss once, appends the new counts, and reads every document's
count back by digest.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.llm.encoders import read_definition, token_counter
from tertulia.llm.words import slices
from tertulia.session import new_run_dir
from tertulia.sources.tables import load

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

_CACHE = "digest binary, n_tokens long, tokenizer string"

# A byte-level tokenizer never joins what precedes a space with the space, unless white space precedes it.
_BREAK = re.compile(r"(?<=\S) ")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_dir: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokens of every whole text, as the byte-level tokenizer in ``tokenizer_path`` splits it.

    No begin or end tokens are added and nothing is cut off; special strings
    inside a text count as the library treats them by default.  ``cache_dir``
    names a table that every node can reach; it is made when missing, and one
    job at a time may append to it.

    Returns ``id_column, n_bytes, n_tokens``.  A null text is empty, with 0
    bytes and 0 tokens; repeated texts are encoded once and each row gets the
    count; an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    definition, version = read_definition(tokenizer_path)
    shipped = spark.sparkContext.broadcast(definition)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")

    spark.createDataFrame([], _CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache_dir)
    stored = lambda: spark.read.schema(_CACHE).parquet(cache_dir).where(F.col("tokenizer") == version).drop("tokenizer")

    def encode(batches):
        counts = token_counter(shipped.value)
        for batch in batches:
            for part in slices(batch, "text"):
                found = []
                for text in part.column("text").to_pylist():
                    first, *rest = _BREAK.split(text)
                    found.append(counts.encode(first) + sum(map(counts.__getitem__, [" " + word for word in rest])))
                yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(found, pa.int64())], ["digest", "n_tokens"])

    # Copies meet inside each task first, so a text that fills the corpus is sent once by each.
    distinct = texts.select(digest, "text").groupBy("digest").agg(F.first("text").alias("text"))
    misses = distinct.join(stored(), "digest", "left_anti")
    misses.mapInArrow(encode, "digest binary, n_tokens long").withColumn("tokenizer", F.lit(version)).write.mode(
        "append"
    ).partitionBy("tokenizer").parquet(cache_dir)
    return (
        texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), digest)
        .join(stored(), "digest")
        .select(F.col("id").alias(id_column), "n_bytes", "n_tokens")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of 512 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = count_tokens(load(spark, data_dir, "documents"), path, new_run_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
