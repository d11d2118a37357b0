"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np

from tertulia.llm import lexical_search
from tertulia.llm.lexical_search import best_documents, index_documents, search


def terms(text):
    return [t.lower() if t.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), t)
            for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_force(docs, items, top=20):
    counted = [(key, Counter(terms(text))) for key, text in docs if key is not None]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
    out = []
    for item, text in items:
        asked, scores = Counter(terms(text)), []
        for key, own in counted:
            if asked.keys() & own.keys():
                m = 75 + 25 * own.total() * n_docs // n_terms
                score = sum(n * weight(t) * (1000000000 * own[t] // (1000 * own[t] + 12 * m)) for t, n in asked.items() if t in own)
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(s for s in scores if s[0])[:top], 1)]
    return sorted(out, key=str)


def test_random_texts_with_ties(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lexical_search, "OPENED", 4)
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)]
    text = lambda: " ".join(rng.choice(words, rng.integers(0, 40), p=np.arange(60, 0, -1) / 1830))
    docs = [(int(i), text()) for i in rng.permutation(400)]
    docs += [(1000 + i, docs[0][1]) for i in range(50)] + [(2000, None), (2001, ""), (None, "w1 w2"), (2002, "W1-w2 É é"), (2003, "w5 " * 50000)]
    items = [(i, text()) for i in range(12)] + [(20, docs[0][1]), (21, None), (22, "absent"), (23, "É w1 w1 W1"), (None, "w3")]
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, ids int, score int").repartition(3)
    index = index_documents(table, str(tmp_path / "index"))
    queries = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int")
    for top in (3, 20):
        assert sorted(map(tuple, search(index, queries, top).collect()), key=str) == brute_force(docs, items, top)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 500)
    assert sorted(map(tuple, search(index, queries).collect()), key=str) == brute_force(docs, items)
    assert not search(index, queries.limit(0)).collect()
    assert not search(index_documents(table.limit(0), str(tmp_path / "none")), queries).collect()


def test_whole_table(spark, odd):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{odd}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, best_documents(spark, odd).collect()), key=str) == brute_force(docs, items)
