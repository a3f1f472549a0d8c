"""The corpus pipeline from documents to ids."""

import os

from corpus_pipeline import STAGES, run
from flightlake.llm import pieces
from flightlake.llm.queries import piece_model
from flightlake.session import written


def test_stages_keep_columns_and_shrink_the_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in STAGES[:-1]:
        kept = written(stage(spark, docs, folder), "pipeline_test")
        assert kept.columns == docs.columns
        now = {r.doc_id for r in kept.select("doc_id").collect()}
        assert now < ids
        docs, ids = kept, now


def test_ids_stand_for_the_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found, model = run(spark, folder).collect(), pieces.load_model(piece_model())
    assert found and all(r.decoded == texts[r.doc_id] and r.ids == model.encode(texts[r.doc_id]) for r in found)
