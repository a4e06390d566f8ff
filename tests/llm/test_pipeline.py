"""The whole pipeline over small tables."""

import corpus_pipeline
from careroute.sources.tables import read_table
from tests.conftest import data_dir


def test_pipeline_keeps_most_and_shards_all(spark):
    folder = data_dir("sf0.001")
    docs = read_table(spark, folder, "documents")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "size", "shard", "slot"]
    kept = out.select("doc_id").distinct()
    assert 0.5 * docs.count() < kept.count() < docs.count()
    assert kept.join(docs, "doc_id", "left_anti").isEmpty()
