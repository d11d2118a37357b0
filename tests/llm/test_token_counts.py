"""Token counts against the tokenizer library itself, and the cache against a second run."""

import os

import pytest
from tokenizers import Tokenizer

from tertulia.llm.token_counts import TOKENIZER, count_tokens, token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def cached_files(folder):
    return {p for p in folder.rglob("*.parquet")}


def test_small_cases_and_cache(spark, path, tmp_path):
    texts = [
        "", None, " ", "  two  spaces ", "a\n b\n\n c \t d", "it's we'll 12 345", "x  y　z   w", "café \U0001f600 !!",
        "<|endoftext|> in <|endoftext|>text", "it's we'll 12 345", "long" * 5000, " lead", "trail ", "a \x1c b",
    ]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, digest string, n_tokens int")
    library = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    cache = tmp_path / "cache"
    read = lambda d: {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(d, path, str(cache)).collect()}
    assert read(docs.limit(0)) == {}
    assert read(docs) == want
    assert spark.read.parquet(str(cache)).count() == len({t or "" for t in texts})
    more = docs.union(spark.createDataFrame([(99, "one new text", "", 0)], docs.schema))
    assert read(more)[99][1] == 3
    assert spark.read.parquet(str(cache)).count() == len({t or "" for t in texts}) + 1


def test_whole_table(spark, odd, path):
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(spark, odd).collect()}
    sizes = [len(e.ids) for e in library.encode_batch(list(texts.values()), add_special_tokens=False)]
    assert got == {key: (len(t.encode()), n, n > 512) for (key, t), n in zip(texts.items(), sizes)}
