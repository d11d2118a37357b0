"""Catalog helpers: register inputs as views, list what is visible, describe a stored schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tertulia.plans.influence import user_influence
from tertulia.schemas import TABLES
from tertulia.sources.tables import load


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as ``name``, replacing a view of that name but never dropping a table."""
    df.createOrReplaceTempView(name)
    return df


def register_inputs(spark: SparkSession, data_dir: str) -> list[str]:
    """Register every input table found in ``data_dir`` as a temporary view of the same name."""
    for name in TABLES:
        register_view(load(spark, data_dir, name), name)
    return list(TABLES)


def list_tables(spark: SparkSession) -> DataFrame:
    """Persistent tables and temporary views visible to the session (``SHOW TABLES``)."""
    return spark.sql("SHOW TABLES")


def schema_leaves(schema: T.StructType) -> list[tuple[str, str, int]]:
    """(path, SQL type, 1-based depth-first position) of every non-struct field."""
    leaves: list[tuple[str, str, int]] = []

    def walk(struct: T.StructType, prefix: str) -> None:
        for field in struct.fields:
            path = f"{prefix}{field.name}"
            if isinstance(field.dataType, T.StructType):
                walk(field.dataType, path + ".")
            else:
                leaves.append((path, field.dataType.simpleString(), len(leaves) + 1))

    walk(schema, "")
    return leaves


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per leaf field of ``df``'s schema: path, data_type, position."""
    return spark.createDataFrame(schema_leaves(df.schema), "path string, data_type string, position int")


def describe_posts_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf fields of the stored posts table, as its files declare them."""
    return describe_schema(spark, spark.read.parquet(f"{data_dir.rstrip('/')}/posts.parquet"))


def list_tables_after_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the inputs, run the influence job (views ``user_agg`` and ``user_influence``), then list."""
    register_inputs(spark, data_dir)
    user_influence(spark, data_dir)
    return list_tables(spark)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A persistent table or temporary view by name."""
    return spark.table(name)


def small_to_pandas(df: DataFrame, max_rows: int = 100_000):
    """Hand a small result (a report, not raw data) to pandas, refusing anything over ``max_rows``.

    The row check reads at most ``max_rows + 1`` rows, so an unexpectedly
    large frame fails fast instead of being pulled into the driver.
    """
    if df.limit(max_rows + 1).count() > max_rows:
        raise ValueError(f"result has more than {max_rows} rows; write it out instead of collecting it")
    return df.toPandas()
