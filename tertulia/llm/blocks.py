"""Count keys that are as many as the corpus has words, without a row for each key.

Documents are grouped into blocks of a few megabytes.  A block sorts its own
distinct 64-bit keys and sends each range of key space to the shard that owns
it, as one packed row.  A shard merges what all blocks sent and answers every
block with one value for each key it asked about, in the order asked.  A key
that one passage or word makes common costs one entry for each block, never
one for each occurrence, and every group holds a bounded share of the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def in_blocks(
    docs: DataFrame, id_column: str, text_column: str, block_bytes: int = BLOCK_BYTES, **more: Column
) -> tuple[DataFrame, int]:
    """The id and text columns, and ``more``, with a ``block`` number; and how many blocks there are.

    Blocks hold about ``block_bytes`` of text; there are at least as many as
    shuffle partitions, so that small inputs use every core too.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    count = max(-(-size // block_bytes), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    text = F.col(text_column)
    return docs.select(
        F.col(id_column).alias("id"),
        text.alias("text"),
        *(column.alias(name) for name, column in more.items()),
        F.pmod(F.xxhash64(id_column, text_column), F.lit(count)).cast("int").alias("block"),
    ), count


def shard_edges(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range begins in sorted ``keys``, with the end added."""
    lows = np.array([(s << 64) // shards for s in range(shards)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, lows), len(keys))


def pack(keys: np.ndarray) -> bytes:
    """Integers as byte planes: sorted keys share their high bytes, which then compress well."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(len(keys), keys.itemsize).T).tobytes()


def unpack(data: bytes, kind: type = np.uint64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, dtype=np.uint8).reshape(size, len(data) // size)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)
