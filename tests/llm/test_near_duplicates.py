"""Near-duplicate groups against a brute-force comparison of shingle sets."""

import random
import re
from collections import defaultdict
from itertools import combinations

from tertulia.llm.near_duplicates import group_near_duplicates, near_duplicate_groups


def brute_force(texts):
    sets, owners = {}, defaultdict(list)
    for key, text in texts.items():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
        for shingle in sets[key]:
            owners[shingle].append(key)
    pairs = {p for keys in owners.values() for p in combinations(sorted(keys), 2)}
    label = {key: key for key in texts}

    def find(key):
        while label[key] != key:
            key = label[key]
        return key

    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            label[high] = low
    return {key: (len(sets[key]), find(key), find(key) == key) for key in texts}


def test_small_cases(spark):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(200)]
    texts = {1: "one", 2: "ONE", 3: None, 4: "", 5: " \n", 6: "a b c d", 7: "a b  c\td", 8: "a b c d e", 9: "long " * 9000, 10: "x y"}
    for key in range(20, 220):  # a crowd of texts alike, each with its own few changes
        words = base[:]
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(200)] = f"new{rng.random()}"
        texts[key] = " ".join(words)
    docs = spark.createDataFrame([(k, t, 0, b"") for k, t in texts.items()], "doc_id long, text string, node int, digest binary")
    got = {r.doc_id: tuple(r)[1:] for r in group_near_duplicates(docs).collect()}
    assert got == brute_force(texts)
    assert not group_near_duplicates(docs.limit(0)).collect()


def test_crowd_of_texts_at_the_limit(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for key in range(400):  # most pairs are a little less alike than a link needs
        words = base[:]
        for place in rng.sample(range(150), rng.randrange(2, 7)):
            words[place] = f"new{rng.randrange(3)}"
        texts[key] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = brute_force(texts)
    assert 1 < len({component for _, component, _ in expected.values()}) < 400
    for block_rows in (2_000, 90):
        got = {r.doc_id: tuple(r)[1:] for r in group_near_duplicates(docs, block_rows=block_rows).collect()}
        assert got == expected


def test_pages_of_one_template(spark):
    rng = random.Random(12)
    template, texts = [f"t{i}" for i in range(110)], {}
    for key in range(0, 600, 2):  # every tenth page has a near copy
        own = [f"own{rng.random()}" for _ in range(90)]
        texts[key] = " ".join(template + own)
        if key % 20 == 0:
            texts[key + 1] = " ".join(template + own[:-3])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in group_near_duplicates(docs, block_rows=50).collect()}
    assert got == brute_force(texts)


def test_whole_table(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicate_groups(spark, odd).collect()} == brute_force(texts)
