from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import SCHEMA, made_up_text, rows_of


def test_stages_keep_the_columns_of_documents(spark, small_folder, odd_documents):
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd_documents.columns, name
    assert docs.count() > 0


def test_run_packs_what_the_stages_keep(spark, small_folder):
    packed = corpus_pipeline.run(spark, small_folder)
    assert packed.count() > 100 and packed.where("length > 4096").count() == 0


def test_one_document_of_each_group_stays_where_ids_repeat_or_are_missing(spark):
    texts = [made_up_text(i, 60) for i in range(4)]
    ids = [7, 7, None, None, 9, 7, None]
    docs = spark.createDataFrame(rows_of([*texts, texts[0], texts[0], texts[2]], ids), SCHEMA)
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)
    assert next(r["doc_id"] for r in kept if r["text"] == texts[0]) == 7


def test_stages_take_columns_with_clashing_names(spark, odd_documents):
    names = ("text_key", "group_key", "component_id", "fingerprint", "size", "taken", "line", "host", "kept", "copy", "r_id")
    docs = odd_documents.select("*", *[F.lit(1).alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "")
        assert out.count() > 0, name
