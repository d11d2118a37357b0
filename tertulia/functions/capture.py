"""Capture time carried by a document id: its first eight hex digits are epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capture_seconds(doc_id: Column) -> Column:
    return F.conv(F.substring(doc_id, 1, 8), 16, 10).cast("long")


def capture_time(doc_id: Column) -> Column:
    return F.timestamp_seconds(capture_seconds(doc_id))
