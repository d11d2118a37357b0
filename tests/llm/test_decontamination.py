"""Test-item search against a brute-force comparison of every run of words."""

import hashlib
import re

from tertulia.llm.decontamination import contaminated_documents, find_test_items


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(texts, items, width):
    runs = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - width, 0) + 1 if w else 0):
            runs.setdefault(tuple(w[i : i + width]), set()).add(item)
    sizes = {len(r) for r in runs}
    out = {}
    for key, text in texts.items():
        w, hit, who = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if own := runs.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    who |= own
        out[key] = (len(w), len(hit), sorted(who))
    return out


def test_small_cases(spark):
    texts = {
        1: "The QUICK, brown fox; jumps", 2: None, 3: "", 4: "quick brown", 5: "a b a b a b", 6: "éa Éa b", 7: "... !!",
        8: "quick brown fox jumps over", 9: "Yes", 10: "yesterday yes-man",
    }
    items = [("10", "quick brown fox jumps"), ("9", "brown fox jumps over"), ("a", "a b a"), ("s", "yes"), ("e", ""), ("n", None), ("a", "b a b")]
    docs = spark.createDataFrame([(*t, "own") for t in texts.items()], "doc_id long, text string, items string")
    tests = spark.createDataFrame(items, "item_id string, text string")
    want = brute_force(texts, items, 3)
    for limit in (1 << 20, 20):  # one automaton, and several in turn
        for r in find_test_items(docs, tests, width=3, automaton_bytes=limit).collect():
            assert (r.n_words, sum(p["last"] - p["first"] for p in r.passages), r["items"]) == want[r.doc_id]
            for p in r.passages:
                assert words(r.text[p["begin"] : p["end"]]) == words(r.text)[p["first"] : p["last"]]
    assert not find_test_items(docs.limit(0), tests).collect()
    assert all(r.passages == [] for r in find_test_items(docs, tests.limit(0)).collect())


def test_whole_table(spark, odd):
    read = lambda name: spark.read.parquet(f"{odd}/{name}.parquet").collect()
    texts = {r.doc_id: r.text for r in read("documents")}
    want = brute_force(texts, [(str(r.item_id), r.text) for r in read("benchmark")], 10)
    got = contaminated_documents(spark, odd).collect()
    assert len(got) == len(texts) and any(r.contaminated for r in got)
    for r in got:
        n_words, n_hit, items = want[r.doc_id]
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n_words, n_hit, len(items), digest, n_hit > 0)
