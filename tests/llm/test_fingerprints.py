"""Fingerprints against exact similarities of word counts."""

import hashlib
from collections import Counter

from tertulia.llm.fingerprints import compare_with_edits, fingerprint, fingerprinted_documents


def similarity(one, other):
    a, b = Counter(one.split()), Counter(other.split())
    return (a & b).total() / (a | b).total() if a or b else 1.0


def edits(docs):
    """For each (id, text) in order: the edited text and the next one."""
    docs = [(key, text or "") for key, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or ""))]
    for (key, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        half = len(text) // 2
        yield key, text, text[: len(text) - half] + following[:half], following


def check(rows, docs, worst, mean):
    expected = list(edits(docs))
    rows = sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.n_chars))
    off = []
    for row, (key, text, edited, following) in zip(rows, expected, strict=True):
        assert (row.doc_id, row.n_chars) == (key, len(text))
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        off += [row.near_edited - similarity(text, edited), row.near_next - similarity(text, following)]
    assert max(map(abs, off)) < worst
    assert abs(sum(off) / len(off)) < mean


def test_likeness_of_weighted_texts(spark):
    docs = [(i, " ".join(f"w{i * j % 23} " * (j % 4) for j in range(60))) for i in range(40)]
    docs += [(50, None), (51, ""), (52, " \t\n"), (53, "one"), (54, "one"), (None, "x y z"), (60, "é" * 20001), (61, "a b " * 30000), (62, docs[3][1])]
    table = spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, id int, block int").repartition(3)
    check(compare_with_edits(table, samples=256).collect(), docs, worst=0.2, mean=0.02)
    prints = {r.doc_id: r.fingerprint for r in fingerprint(table).collect()}
    assert len(prints) == len(docs)
    assert prints[3] == prints[62] and prints[50] == prints[51] == prints[52] and prints[53] == prints[54] != prints[50]
    assert prints == {r.doc_id: r.fingerprint for r in compare_with_edits(table).collect()}


def test_one_document_repeated_rows_and_none(spark):
    one = spark.createDataFrame([(7, "a b c d")], "doc_id long, text string")
    row = compare_with_edits(one).first()
    assert row.near_next == 1.0
    assert compare_with_edits(one.union(one).union(one)).count() == 3
    assert not compare_with_edits(one.limit(0)).collect()


def test_whole_table(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    check(fingerprinted_documents(spark, odd).collect(), docs, worst=0.35, mean=0.01)
