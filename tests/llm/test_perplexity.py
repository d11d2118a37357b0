"""The smoothed model as a probability distribution, and its verdicts on labelled documents."""

import time
from pathlib import Path

import numpy as np
import pytest

from pyspark.sql import functions as F

from tertulia.llm.perplexity import END, START, judge_by_perplexity, learn_model, log_probabilities, perplexity_verdicts, score_perplexity
from tertulia.llm.words import FOLDED, find_words, text_buffer
from tertulia.session import freed_shuffles

import pyarrow as pa


def hashes(text):
    return find_words(*text_buffer(pa.array([text])), FOLDED).hashes


def test_probabilities_add_up_to_one(spark):
    texts = ["a b c a b d", "a b c", "B a", "c c c c a", "", None, "d a b c e"]
    model = learn_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = np.append(np.unique(hashes(" ".join(t for t in texts if t))), [END, hashes("unseen")[0]])
    for context in ([START, START], [START, *hashes("a")], hashes("a b"), hashes("c c"), hashes("e unseen"), hashes("unseen d")):
        columns = [np.full(len(words), c, dtype=np.uint64) for c in context] + [words]
        assert (10.0 ** log_probabilities(model, columns)).sum() == pytest.approx(1, abs=1e-5)
    chance = lambda text: log_probabilities(model, [h[None] for h in hashes(text)])[0]
    assert chance("a b c") > chance("a b d") > chance("a b a")


def test_small_cases(spark):
    model = learn_model(spark.createDataFrame([("the cat sat on the mat",), ("the dog sat on the mat",)], "text string"))
    texts = {1: "the cat sat on the mat", 2: None, 3: "", 4: " \n", 5: "zq " * 50000, 6: "The dog sat", 7: "The dog sat"}
    docs = spark.createDataFrame([(k, "en" if k < 6 else None, t, 1.0) for k, t in texts.items()], "doc_id long, lang string, text string, perplexity double")
    scores = score_perplexity(docs, model)
    got = {r.doc_id: r for r in scores.collect()}
    assert [got[k].n_tokens for k in texts] == [7, 1, 1, 1, 50001, 4, 4]
    assert got[1].perplexity < got[6].perplexity == got[7].perplexity < got[5].perplexity
    assert got[2].perplexity == got[3].perplexity == got[4].perplexity
    ids = lambda *keys: spark.createDataFrame([(k,) for k in keys], "id long")
    kept = lambda trusted: {r.doc_id for r in judge_by_perplexity(scores, trusted).where("kept").collect()}
    assert kept(ids(6)) == {k for k in texts if got[k].perplexity <= got[6].perplexity}
    assert kept(ids().limit(0)) == set(texts)
    assert not score_perplexity(docs.limit(0), model).collect()
    empty = learn_model(docs.select("text").limit(0))
    assert {r.perplexity for r in score_perplexity(docs, empty).collect()} == {1.0}


def test_every_language_has_its_own_threshold(spark):
    scores = spark.range(12000).selectExpr("id AS doc_id", "concat('l', id) AS lang", "double(id) AS perplexity")
    assert judge_by_perplexity(scores, spark.range(12000)).where("threshold != perplexity").isEmpty()


def test_labelled_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = perplexity_verdicts(spark, folder)
    assert rows.count() == 10000
    share = {r.quality: r.kept for r in rows.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.3


def test_small_table_drops_bad_documents(spark, sf001):
    rows = perplexity_verdicts(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    share = {r.quality: r.kept for r in rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.95 and share[0] < 0.3


def test_model_counts_every_trusted_document(spark, tmp_path):
    word = lambda i: f"concat('w', pmod(hash(id, {i}), 60 * {i}))"
    docs = spark.range(6000).selectExpr("id AS doc_id", "'en' AS lang", f"concat_ws(' ', {', '.join(word(i) for i in range(1, 9))}) AS text")
    docs = docs.union(spark.createDataFrame([(None, None, None), (7000, None, ""), (7001, "en", "w1 W1 w1 unseen"), (7001, "en", "w1")], "doc_id long, lang string, text string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(5500).selectExpr("id AS doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    model = learn_model(docs.where((F.col("doc_id") < 5500) & (F.pmod(F.xxhash64("doc_id"), F.lit(5)) != 0)))
    ordered = lambda rows: sorted((r.doc_id or -1, r.n_tokens, r.perplexity) for r in rows.collect())
    got, expected = ordered(perplexity_verdicts(spark, str(tmp_path))), ordered(score_perplexity(docs, model))
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in expected], rel=1e-4)


def test_shuffle_files_are_freed(spark, tmp_path):
    folders = [Path(str(d)) for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    files = lambda: {f.name for folder in folders for f in folder.rglob("shuffle_*.data")}
    before = files()
    with freed_shuffles(spark):
        spark.range(2000).repartition(3, "id").write.parquet(f"{tmp_path}/rows")
    deadline = time.monotonic() + 10  # Spark deletes files in the background
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not files() - before
