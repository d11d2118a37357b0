"""Packed sequences against the tokenizer library, and their number against the lower bound."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tertulia.llm.encoders import word_ids
from tertulia.llm.packing import TOKENIZER, pack_documents, packed_sequences
from tertulia.llm.packing_plan import plan_sequences


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def check(rows, texts, library, capacity):
    """Every piece is there once, with the library's ids, and sequences have no gap or overlap."""
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for key, text in texts.items():
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        cuts = range(0, len(ids), capacity)
        assert sorted(pieces[key]) == [
            (i, at, len(ids[at : at + capacity]), zlib.crc32(ids[at : at + capacity].tobytes())) for i, at in enumerate(cuts)
        ]
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), sum(n for own in sequences.values() for _, n in own)


def test_small_cases(spark, path):
    texts = {1: "Two words", 2: None, 3: "", 4: "x " * 40, 5: "<|endoftext|>It's  12 ΟΔΟΣ", 6: "é ́a", 7: "Two words", 8: " \n "}
    docs = spark.createDataFrame([(*t, 1) for t in texts.items()], "doc_id long, text string, length int")
    check(pack_documents(docs, path, capacity=16).collect(), texts, Tokenizer.from_file(path), 16)
    assert not pack_documents(docs.limit(0), path).collect()


def test_whole_table(spark, odd, path):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    count, tokens = check(packed_sequences(spark, odd).collect(), texts, Tokenizer.from_file(path), 2048)
    assert count <= 1.02 * tokens / 2048 + 1


def test_plan_places_every_document():
    rng = np.random.default_rng(3)
    histogram = np.bincount(np.minimum(rng.lognormal(6, 1, 20000).astype(int) + 1, 2048), minlength=2049)
    plan = plan_sequences(histogram, 2048)
    assert (np.bincount(plan.lengths, plan.counts, 2049) == histogram).all()
    fill = np.zeros(int((plan.sequences + plan.counts).max()), dtype=int)
    for length, count, first in zip(plan.lengths, plan.counts, plan.sequences):
        fill[first : first + count] += length
    assert fill.min() > 0 and fill.max() <= 2048
    assert len(fill) <= np.ceil(fill.sum() / 2048) * 1.005 + 1


def test_words_in_pieces_have_the_ids_of_the_library(path):
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    library, words = Tokenizer.from_str(definition), word_ids(definition)
    odd = ["İstanbul's", "'sword", "ß.", "<|endoftext|>", "a<|b", "x\x1cy", "a\u00a0b", "日本語", "Σας", "ｅ", "don't", "it'LL!?", "1234", "½", "ªá", "é\u0301", "ǅ", "_a_", "soft\u00adly"]
    for word in [*odd, *("".join(pair) for pair in zip(odd, odd[1:]))]:
        assert words[word.encode()] == np.array(library.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes(), word
