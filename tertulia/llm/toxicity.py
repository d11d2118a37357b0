"""Find toxic passages and score documents for toxicity.

Labels are given for documents, and the tagger needs them for tokens.  Words
that stand in far more contexts in toxic texts than in others are taken as
markers; in toxic texts they carry the toxic tag.  A linear-chain conditional
random field learns from these tokens, and its marginals give each text the
offending offsets and a score.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tertulia.llm import chain_tagger
from tertulia.llm.words import slices, text_buffer
from tertulia.sources.tables import load

# Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 10_000
# The score's weights when nothing could be learned: every text is almost surely fine.
UNTAUGHT = (-7.0, 0.0, 0.0)
# A marker stands in so many different contexts in toxic texts, and so many times more often than elsewhere.
MIN_CONTEXTS = 5
MIN_RATIO = 20.0

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


class ToxicityModel(NamedTuple):
    """Marker words by kind, the tagger, and the weights from its marginals to a score."""

    markers: dict[bytes, int]
    chain: chain_tagger.Chain
    score: np.ndarray


def _texts(part: pa.RecordBatch) -> list[bytes]:
    data, offsets = text_buffer(part.column("text"))
    text = data.tobytes()
    return [text[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def _contexts(batches):
    """Each word with what stands before it, once for every batch and label: copies of a text add nothing."""
    for batch in batches:
        for part in slices(batch, "text"):
            seen = set()
            for text, label in zip(_texts(part), part.column("label").to_pylist()):
                words = text.translate(_LETTERS).split()
                seen.update(zip(words, [b"", *words], [label] * len(words)))
            words, before, labels = zip(*seen) if seen else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(before, pa.binary()), pa.array(labels, pa.int32())], ["word", "before", "label"]
            )


def _marked(words: list[bytes], markers: dict[bytes, int]) -> tuple[list[int], list[int]]:
    kinds = list(map(markers.get, words))
    places = [i for i, kind in enumerate(kinds) if kind]
    return places, [kinds[i] for i in places]


def _features(chances: list[float]) -> list[float]:
    """Whether any token is toxic, and how many are, as the marginals have it."""
    return [1.0, 1.0 - float(np.prod([1.0 - p for p in chances])), float(np.log1p(sum(chances)))]


def _fit_score(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-features @ weights))
        bend = (features * (chance * (1 - chance))[:, None]).T @ features + np.eye(len(weights))
        weights += np.linalg.solve(bend, features.T @ (labels - chance) - weights)
    return weights


def learn_toxicity(texts: DataFrame) -> ToxicityModel:
    """Learn from rows of ``text`` and ``label`` (1: toxic, 0: not); the caller bounds their number.

    Without examples of both kinds there is nothing to tell them apart by, and
    the model takes no text for toxic.
    """
    contexts = texts.mapInArrow(_contexts, "word binary, before binary, label int").distinct()
    sides = contexts.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("other"))
    totals = contexts.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    ratio = (F.col("toxic") + 0.5) / (F.col("other") + 0.5) * ((totals[1] + 1) / (totals[0] + 1))
    found = sides.where((F.col("toxic") >= MIN_CONTEXTS) & (ratio >= MIN_RATIO)).select("word").collect()
    markers = {bytes(word): kind for kind, word in enumerate(sorted(r["word"] for r in found), 1)}

    def mark(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text in _texts(part):
                    words = text.translate(_LETTERS).split()
                    rows.append((len(words), *_marked(words, markers)))
                counts, places, kinds = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.array(counts, pa.int64()), pa.array(places, pa.list_(pa.int64())), pa.array(kinds, pa.list_(pa.int64()))],
                    ["label", "n_words", "places", "kinds"],
                )

    marked = [tuple(r) for r in texts.mapInArrow(mark, "label int, n_words long, places array<long>, kinds array<long>").collect()]
    if len({row[0] for row in marked}) < 2:
        return ToxicityModel({}, chain_tagger.Chain(np.zeros(1), np.zeros((2, 2))), np.array(UNTAUGHT))
    chain = chain_tagger.fit(*chain_tagger.training_windows(marked), len(markers) + 1)
    powers = chain_tagger.gap_powers(chain)
    chances = [chain_tagger.marginals(chain, powers, *row[1:]) if row[2] else [] for row in marked]
    score = _fit_score(np.array([_features(c) for c in chances]), np.array([row[0] for row in marked], dtype=float))
    return ToxicityModel(markers, chain, score)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans`` to the columns of ``docs``, replacing columns of these names.

    ``toxic_spans`` holds the ``begin`` and ``end`` character of each word that
    is more likely toxic than not, and its ``chance``.  A null, empty or wordless
    text has no span and gets the score of a text without markers; equal texts
    score alike; an empty table gives an empty result.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "toxic_spans")
    spans = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())]))

    def tag(batches):
        markers, chain, weights = shipped.value
        powers = chain_tagger.gap_powers(chain)
        value = lambda chances: float(1 / (1 + np.exp(-np.dot(weights, _features(chances)))))
        clean = value([])
        for batch in batches:
            for part in slices(batch, text_column):
                scores, found = [clean] * part.num_rows, [[]] * part.num_rows
                for row, text in enumerate(_texts(part.select([text_column]).rename_columns(["text"]))):
                    words = text.translate(_LETTERS).split()
                    if markers.keys().isdisjoint(words):
                        continue
                    places, kinds = _marked(words, markers)
                    chances = chain_tagger.marginals(chain, powers, len(words), places, kinds)
                    scores[row] = value(chances)
                    at = [m.span() for m in _WORD.finditer(text.decode())]
                    found[row] = [
                        {"begin": at[i][0], "end": at[i][1], "chance": p} for i, p in zip(places, chances) if p >= 0.5
                    ]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores), pa.array(found, spans)], [*part.schema.names, "score", "toxic_spans"]
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(tag, f"{fields}, score double, toxic_spans array<struct<begin:long,end:long,chance:double>>")


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` documents of ``docs``, picked from ``labels`` by a hash of their id."""
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where(F.col("label").isNotNull())
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, learning from labels outside a held-out fifth."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(labelled_texts(docs, load(spark, data_dir, "labels").where(~held_out)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans"
    )
