import os

import corpus_pipeline
from rentwatch.llm.storage import table


def test_stages_keep_the_columns_and_take_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = table(spark, folder, "documents")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.columns == docs.columns
        sizes.append((docs.count(), after.count()))
        docs = after
    assert sizes[0][1] < sizes[0][0] and sizes[1][1] < sizes[1][0] and sizes[2][1] == sizes[2][0]
    final = corpus_pipeline.encode_and_decode(spark, docs, folder)
    assert final.columns == ["doc_id", "ids", "text"] and final.count() == docs.count()


def test_stages_take_odd_rows(spark, odd_docs, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    once = corpus_pipeline.keep_one_of_each_group(spark, odd_docs, folder).collect()
    assert sorted(str(r["doc_id"]) for r in once) == ["1", "3", "4", "5", "6", "7", "8", "9", "None"]
    mixed = corpus_pipeline.mix_sources(spark, odd_docs, folder)
    assert mixed.columns == odd_docs.columns
