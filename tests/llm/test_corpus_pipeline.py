"""The corpus pipeline from documents to training sequences."""

import corpus_pipeline
from tertulia.llm.decontamination import find_test_items


def test_stages_keep_columns_and_take_effect(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, sf001)
        assert out.schema.names == docs.schema.names
        out.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.6 * counts[0]
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    assert find_test_items(docs, items).where("size(passages) > 0").isEmpty()


def test_run_packs_what_is_left(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    sizes = packed.groupBy("sequence_id").sum("length").collect()
    assert sizes and max(r[1] for r in sizes) <= 2048


def test_documents_without_an_id_stay_unless_they_repeat_another(spark, sf001):
    texts = [" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc"]
    rows = [(1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2]), (None, None), (None, None), (None, "")]
    docs = spark.createDataFrame([*rows, (None, texts[2]), (None, texts[2])], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()
    assert {tuple(r) for r in kept} == {rows[0], *rows[2:]} and len(kept) == 6


def test_no_labels_drop_no_document(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()
