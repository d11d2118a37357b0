"""Quality rules against plain-Python counts."""

import re
from collections import Counter

import pytest

from tertulia.llm.quality_rules import BUCKETS, apply_quality_rules, bucket_weights, quality_verdicts


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if seen[run] > 1:
            covered.update(range(i, i + 8))
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_small_cases(spark):
    texts = {
        1: None, 2: "", 3: " \n\t", 4: "a b\na b\n\n \n \na b ", 5: "one two three four five six seven eight " * 3, 6: "é# *x* | <b>&$%",
        7: " ".join(map(str, range(300))), 8: " ".join(map(str, [*range(40), *range(30, 60)])), 9: "z " * 60000, 10: "a b",
    }
    docs = spark.createDataFrame([(*t, 1, 1) for t in texts.items()], "doc_id long, text string, hashes int, kept int")
    got = {r.doc_id: r for r in apply_quality_rules(docs, [0.5] * BUCKETS).collect()}
    for key, text in texts.items():
        want = counts(text)
        assert tuple(got[key])[1:7] == want, key
        assert got[key].log_ratio == (pytest.approx(0.5) if want[0] else None)
        assert got[key].kept == (not want[5])
    assert not any(r.kept for r in apply_quality_rules(docs, [-0.5] * BUCKETS).collect())
    assert not apply_quality_rules(docs.limit(0), [0.0] * BUCKETS).collect()


def test_whole_table(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = quality_verdicts(spark, odd).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {key: counts(text) for key, text in texts.items()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    good = [r.kept for r in rows if labels.get(r.doc_id) == 1 and not r.base_failed]
    bad = [r.kept for r in rows if labels.get(r.doc_id) == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.1 * len(bad)


def test_plain_rules_decide_without_trusted_text(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i * j}" for j in range(30))) for i in range(1, 9)], "id long, text string")
    weights = bucket_weights(docs, docs.select("id").limit(0))
    assert all(r.kept for r in apply_quality_rules(docs, weights, id_column="id").collect())
