"""Importance resampling against plain-Python weights and a full sort."""

import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tertulia.llm.importance import kth_key, resample, resampled_documents


def features(text, max_run):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, max_run=1, buckets=10_000, percent=10, min_words=20):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    found = {key: features(text, max_run) for key, text in docs.items()}
    s = Counter(bucket(f) for _, own in found.values() for f in own)
    t = Counter(bucket(f) for text in target for f in features(text, max_run)[1])
    raw, aim = s.total() + buckets, t.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * float(raw) / ((s[b] + 1) * float(aim))))
    out = {}
    for key, (words, own) in found.items():
        weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        out[key] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    fit = [key for key, (words, _) in found.items() if len(words) >= min_words]
    order = sorted(fit, key=lambda key: (-out[key][2], key))[: len(fit) * percent // 100]
    ranks = {key: i for i, key in enumerate(order, 1)}
    return {key: (*row, ranks.get(key)) for key, row in out.items()}


def as_dict(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in df.collect()}


def test_odd_texts_and_word_runs(spark):
    texts = {
        1: None, 2: "", 3: " ..!\n", 4: "One TWO three", 5: "é" * 5000 + " ñ", 6: "a " * 40000, 7: "Ünder-ground 3x",
        **{key: " ".join(f"w{key * i % 17}" for i in range(key)) for key in range(10, 80)},
    }
    docs = spark.createDataFrame([(k, v, 1, 2) for k, v in texts.items()], "doc_id long, text string, id int, score int")
    target = spark.createDataFrame([("w1 w2 w3 one two",), (None,), ("",)], "text string")
    for run, buckets, percent in ((1, 10_000, 10), (3, 50, 50), (2, 100, 100)):
        got = as_dict(resample(docs, target, percent, max_run=run, buckets=buckets))
        assert got == brute_force(texts, ["w1 w2 w3 one two"], run, buckets, percent)
    assert not resample(docs.limit(0), target).collect()
    assert as_dict(resample(docs, target.limit(0))) == brute_force(texts, [])


def test_repeated_rows_and_rows_without_an_id(spark):
    rows = [(None, "x " * 30)] * 3 + [(7, "x " * 30)] * 40 + [(8, "y " * 30)] * 7
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = resample(docs, docs.limit(0), drawn_percent=50).collect()
    assert len(got) == 50
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 26))


def test_kth_key_equals_a_full_sort(spark):
    keys = spark.range(5000).select(F.struct((F.xxhash64("id") % 97).alias("a"), (F.col("id") % 13).alias("b")).alias("key"))
    ordered = sorted(tuple(r.key) for r in keys.collect())
    for k in (1, 2500, 5000):
        assert tuple(kth_key(keys, k, pivots=3)) == ordered[k - 1]


def test_whole_table(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    target = [r.text for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    assert as_dict(resampled_documents(spark, odd)) == brute_force(texts, target)
