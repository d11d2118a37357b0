"""Prepare a document corpus for training, one written table after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.llm.decontamination import find_test_items
from tertulia.llm.near_duplicates import group_near_duplicates
from tertulia.llm.packing import TOKENIZER, pack_documents
from tertulia.llm.surrogates import replace_personal_data
from tertulia.llm.toxicity import labelled_texts, learn_toxicity, score_toxicity
from tertulia.session import new_run_dir
from tertulia.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as the labels of this corpus teach.

    Labels of one kind only, or none, teach nothing, and all documents stay.
    """
    model = learn_toxicity(labelled_texts(docs, load(spark, data_dir, "labels")))
    return score_toxicity(docs, model).where(F.col("score") < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; those without an id come last.

    Texts without words are no duplicates of each other and all stay.
    """
    nameless = F.col("doc_id").isNull() & F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    docs = docs.where(~nameless).unionByName(docs.where(nameless).dropDuplicates(["text"]))
    # A hash of the text, above all usual ids, tells documents without an id apart.
    stand_in = F.shiftrightunsigned(F.xxhash64("text"), 1).bitwiseOR(F.lit(1 << 62))
    keyed = docs.withColumn("key", F.coalesce("doc_id", stand_in))
    kept = group_near_duplicates(keyed, id_column="key").where("kept").select("key")
    return keyed.join(kept, "key", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_test_items(docs, load(spark, data_dir, "benchmark"))
    return found.where(F.size("passages") == 0).select(docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return replace_personal_data(docs, spark.conf.get("spark.tertulia.surrogate.key", "tertulia")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents, each reading what the one before it wrote."""
    docs = load(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
