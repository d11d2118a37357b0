"""Repeated-passage removal against a brute-force count of every word run."""

import hashlib
import re
from collections import Counter

from tertulia.llm.repeated_passages import remove_repeated_passages, repeated_passages


def brute_force(texts, width):
    words = {key: re.findall(r"[^\x20\x09-\x0D]+", text or "") for key, text in texts.items()}
    runs = Counter(tuple(w[i : i + width]) for w in words.values() for i in range(len(w) - width + 1))
    out = {}
    for key, w in words.items():
        drop = set()
        for i in range(len(w) - width + 1):
            if runs[tuple(w[i : i + width])] > 1:
                drop.update(range(i, i + width))
        out[key] = (len(w), len(drop), " ".join(x for i, x in enumerate(w) if i not in drop))
    return out


def test_small_cases(spark):
    texts = {
        0: "a b c d e", 1: "x a b c y", 2: None, 3: "", 4: "p q p q p q", 5: "a\tb\n c", 6: "lone", 7: "same row here",
        8: "same row here", 9: "é a b b c d", 10: "w " * 3000, 11: "1 2 3 4 1 2 3 x 2 3 4",
    }
    rows = [(k, v, "clash", 0) for k, v in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, shard int")
    got = {r.doc_id: r for r in remove_repeated_passages(docs, width=3).collect()}
    for key, (n_words, n_removed, kept) in brute_force(texts, 3).items():
        row = got[key]
        assert (row.n_words, sum(b - a for a, b in row.removed), row.kept_text) == (n_words, n_removed, kept), key
    assert not remove_repeated_passages(docs.limit(0)).collect()


def test_whole_table(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    want = {
        key: (n_words, n_removed, hashlib.sha256(kept.encode()).hexdigest())
        for key, (n_words, n_removed, kept) in brute_force(texts, 35).items()
    }
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(spark, odd).collect()}
    assert got == want
