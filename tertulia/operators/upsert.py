"""Keep one current row per post id as new captures arrive."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tertulia.functions.capture import capture_seconds
from tertulia.operators import POST_COLUMNS
from tertulia.schemas import POSTS

# Parts of a stored post table; large tables need more.
PARTS = 64
# Slices of each part, which may go to as many tasks; each writes files of its own.
SLICES = 4
_PLACE = StructType().add("version", "integer").add("part", "integer")


def latest_per_post(rows: DataFrame, *dealt_by: str) -> DataFrame:
    """The row with the latest capture per id, ties to the greatest ``_id``; exact copies collapse.

    Rows already dealt out by columns that follow from the id, ``dealt_by``,
    stay where they are, and the result keeps these columns.  Others are
    shuffled by id, and repeated captures of a popular post are reduced before.
    """
    order = F.struct(capture_seconds(F.col("_id")).alias("c"), F.col("_id"))
    row = F.struct(*[F.col(c) for c in POST_COLUMNS])
    latest = rows.groupBy(*dealt_by, "id").agg(F.max_by(row, order).alias("r"))
    return latest.select(*dealt_by, *[F.col(f"r.{c}").alias(c) for c in POST_COLUMNS])


def merge_batch(current: DataFrame | None, batch: DataFrame, **dealt_by: Column) -> DataFrame:
    """Merge a batch into current rows: a row is replaced only by a later capture.

    The result depends only on the rows seen, never on how they were split
    into batches or on their order, and merging the same batch again changes
    nothing.  With ``dealt_by``, columns that follow from the id, the rows are
    shuffled by these and the result has them too.
    """
    rows = batch.select(*POST_COLUMNS)
    if current is not None:
        rows = current.select(*POST_COLUMNS).unionByName(rows)
    if dealt_by:
        rows = rows.withColumns(dealt_by).repartition(*dealt_by)
    return latest_per_post(rows, *dealt_by)


def _stored(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of every part of the table, with its ``part``; older versions are not read."""
    rows = spark.read.schema(StructType([*POSTS.fields, *_PLACE.fields])).parquet(table_dir)
    newest = {}
    # Folder names tell which versions there are, so no row is read for it.
    for file in rows.inputFiles():
        version, part = map(int, re.search(r"/version=(\d+)/part=(\d+)/[^/]*$", file).groups())
        newest[part] = max(version, newest.get(part, 0))
    return rows.where(F.concat_ws("/", "part", "version").isin([f"{part}/{version}" for part, version in newest.items()])).drop("version")


def _touched(batch: DataFrame, part: Column, parts: int) -> list[int]:
    """The parts that ``batch`` has posts in.  The first rows of a large batch are nearly always in all of them."""
    numbers, most = batch.select(part.alias("part")), 16 * parts
    first = numbers.take(most)
    touched = {r.part for r in first}
    if len(first) == most and len(touched) < parts:
        touched = {r.part for r in numbers.distinct().collect()}
    return sorted(touched)


def upsert(spark: SparkSession, batch: DataFrame, table_dir: str, version: int, parts: int = PARTS) -> DataFrame:
    """Merge ``batch`` into the table at ``table_dir`` as its next ``version`` (0 starts a table); returns the table.

    Posts lie in ``parts`` parts by a hash of their id.  Only parts that the
    batch touches are read and written again; nothing stored is changed or
    deleted.  ``parts`` must stay the same for a table.
    """
    number = F.xxhash64("id")
    part = F.pmod(number, F.lit(parts)).cast("int")
    current = None
    if version:
        current = _stored(spark, table_dir).where(F.col("part").isin(_touched(batch, part, parts)))
    # One shuffle serves both the merge and the files.
    merged = merge_batch(current, batch, part=part, slice=F.pmod(F.shiftright(number, 32), F.lit(SLICES)))
    merged.drop("slice").write.partitionBy("part").parquet(f"{table_dir}/version={version}")
    return _stored(spark, table_dir).select(*POST_COLUMNS)


POSTS_LATEST_UPSERT_SQL = """
SELECT _id, id, created_at, lang, text, "user", retweeted_status, place FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ('0x' || substr(_id, 1, 8))::BIGINT DESC, _id DESC) AS rn
  FROM posts)
WHERE rn = 1
"""
