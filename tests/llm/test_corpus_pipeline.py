from __future__ import annotations

import corpus_pipeline
from rows import documents


def test_token_files_keep_the_training_order(spark, scratch):
    texts = [f"word{i} and more" for i in range(300)]
    docs = documents(spark, texts, ["a", "b", "c"] * 100)
    corpus_pipeline.mix_sources(spark, docs, "").write.option("maxRecordsPerFile", 20).parquet(f"{scratch}/mix")
    order = [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    index = corpus_pipeline.write_tokens(spark, spark.read.parquet(f"{scratch}/mix"), "").orderBy("start").collect()
    assert [r.doc_id for r in index] == order != sorted(order)
