"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension shipped whole to every task: rows, and bytes as the optimizer estimates them.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate for ``df`` (from file sizes for a scan); no job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def checked_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> tuple[DataFrame, bool]:
    """Hint ``df`` for broadcast only when it is at most ``max_bytes`` and ``max_rows`` rows.

    Meant for stored dimension tables: the byte estimate comes from file
    sizes without running anything, and the row count, read only when the
    bytes pass, is answered by Parquet footers.  Above either limit the frame
    is returned unhinted and Spark plans a shuffle join (adaptive execution
    may still broadcast it when its runtime size turns out small).  Returns
    the frame and whether it was hinted.
    """
    if estimated_bytes(df) > max_bytes:
        return df, False
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df), True
    return df, False
