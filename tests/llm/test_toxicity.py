"""Toxicity scores on held-out labels, and the tagger against sums over all tag sequences."""

from itertools import product

import numpy as np
import pytest

from tertulia.llm.chain_tagger import Chain, gap_powers, marginals
from tertulia.llm.toxicity import learn_toxicity, score_toxicity, toxicity_scores


def test_marginals_equal_sums_over_all_sequences():
    rng = np.random.default_rng(2)
    chain = Chain(rng.normal(size=4), rng.normal(size=(2, 2)))
    for places in ([0], [2], [7], [0, 1, 7], [1, 4, 5], list(range(8))):
        kinds = rng.integers(1, 4, len(places)).tolist()
        all_kinds = np.zeros(8, dtype=int)
        all_kinds[places] = kinds
        total, toxic = 0.0, np.zeros(8)
        for tags in product((0, 1), repeat=8):
            weight = np.exp(sum(chain.words[k] for k, t in zip(all_kinds, tags) if t) + sum(chain.steps[a, b] for a, b in zip(tags, tags[1:])))
            total += weight
            toxic += weight * np.array(tags)
        assert marginals(chain, gap_powers(chain), 8, places, kinds) == pytest.approx((toxic / total)[places].tolist())


def test_small_cases(spark):
    # Invented texts; "zork" and "blarg" stand for insults.
    word = lambda i: "".join("abcdefghij"[int(d)] for d in str(i))
    clean = [(f"{word(i)} and {word(i + 1)} of the {word(i % 7)}", 0) for i in range(120)]
    rude = [(f"{word(i)} zork, {word(i + 3)} BLARG the {word(i % 5)}", 1) for i in range(40)]
    model = learn_toxicity(spark.createDataFrame(clean + rude, "text string, label int"))
    assert {b"zork", b"blarg"} <= set(model.markers)
    texts = {1: None, 2: "", 3: "...", 4: "what a zork", 5: "a fine day", 6: "É zork!", 7: "fine " * 50000 + "zork blarg", 8: "what a zork"}
    docs = spark.createDataFrame([(*t, "x") for t in texts.items()], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert {k for k, r in got.items() if r.score >= 0.5} == {4, 6, 7, 8}
    assert [texts[k][s.begin : s.end] for k in (4, 6, 7) for s in got[k].toxic_spans] == ["zork", "zork", "zork", "blarg"]
    assert got[1].score == got[2].score == got[3].score == got[5].score
    assert not score_toxicity(docs.limit(0), model).collect()
    for one_sided in ([], clean, rude):
        untaught = learn_toxicity(spark.createDataFrame(one_sided, "text string, label int"))
        assert all(0 < r.score < 0.01 for r in score_toxicity(docs, untaught).collect())


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = toxicity_scores(spark, folder).collect()
    assert len(rows) == len({r.doc_id for r in rows}) == 10000
    seen = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    hits = sum(a == b == 1 for a, b in seen)
    print("precision", hits / sum(b for _, b in seen), "recall", hits / sum(a for a, _ in seen))
    assert hits >= 0.8 * sum(a for a, _ in seen)
    assert hits >= 0.95 * sum(b for _, b in seen)
