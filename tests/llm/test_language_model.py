"""Language-model scores against counts made in plain Python, and the trie against a dictionary."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from tertulia.llm.language_model import PRIOR, language_model_scores, score_texts
from tertulia.llm.ngram_trie import EliasFano, NgramTrie, quantise, restore


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def expected(texts, learn):
    single, pair = Counter(), Counter()
    for key, text in texts:
        if learn(key):
            t = tokens(text)
            single.update(t)
            pair.update(zip(["<start>", *t], t))
    total, distinct = sum(single.values()), len(single)
    single["<start>"] = single[None]
    out = {}
    for key, text in texts:
        t = tokens(text)
        plain = [(single[x] + 1) / (total + distinct + 1) for x in t]
        model = [(pair[a, b] + PRIOR * p) / (single[a] + PRIOR) for a, b, p in zip(["<start>", *t], t, plain)]
        out[key] = (len(t), sum(single[x] > 0 for x in t), total, sum(map(math.log10, plain)), sum(map(math.log10, model)))
    return out


def test_elias_fano_finds_every_value():
    rng = np.random.default_rng(5)
    for universe in (1, 300, 10**6, 1 << 64):
        values = np.unique(rng.integers(0, universe, 500, dtype=np.uint64))
        coded = EliasFano(values, universe)
        assert (coded.get(np.arange(len(values))) == values).all()
        assert (coded.find(values) == np.arange(len(values))).all()
        missing = np.setdiff1d(rng.integers(0, universe, 500, dtype=np.uint64), values)
        assert (coded.find(missing) == -1).all()
    assert (EliasFano(np.zeros(0, np.uint64), 9).find(np.arange(3, dtype=np.uint64)) == -1).all()


def test_trie_answers_like_a_dictionary():
    rng = np.random.default_rng(6)
    pairs = sorted({(int(a), int(b)) for a, b in zip(rng.integers(0, 40, 900), rng.integers(0, 90, 900))})
    contexts, successors = np.array(pairs).T
    counts = rng.integers(1, 10**7, len(pairs))
    trie = NgramTrie(contexts.astype(np.uint64), successors.astype(np.uint32), counts)
    known = dict(zip(pairs, quantise(counts)))
    asked = [(a, b) for a in range(45) for b in range(95)]
    got = trie.codes_of(*(np.array(x, dtype=k) for x, k in zip(zip(*asked), (np.uint64, np.uint32))))
    assert [known.get(pair, 0) for pair in asked] == got.tolist()
    assert restore(quantise(counts)) == pytest.approx(counts, rel=6e-4)


def test_small_cases(spark):
    texts = [(0, "The cat sat"), (1, "the CAT ran"), (2, None), (3, ""), (4, "unseen words"), (5, "the cat sat"),
             (6, "É a a a a"), (7, " \n"), (None, "the end")]
    learn = lambda key: key is not None and key != 4
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], "doc_id long, text string, learn int, block string")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") != 4).collect()}
    for key, want in expected(texts, learn).items():
        assert tuple(got[key])[1:] == pytest.approx(want, rel=1e-9), key
    assert not score_texts(docs.limit(0), F.lit(True)).collect()
    assert {(r.base_score, r.score) for r in score_texts(docs, F.lit(False)).collect()} == {(0.0, 0.0)}


def test_whole_table(spark, odd):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    held = lambda key: zlib.crc32(str(key).encode()) % 7 == 2
    want = expected(texts, lambda key: not held(key))
    rows = language_model_scores(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.held_out == held(r.doc_id)
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert r.base_score == pytest.approx(want[r.doc_id][3], rel=1e-9)
        assert r.score == pytest.approx(want[r.doc_id][4], rel=1e-3)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
