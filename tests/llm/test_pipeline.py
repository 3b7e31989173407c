"""The corpus pipeline over small documents."""

import corpus_pipeline
from rows import frame, odd_texts, prose


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    shared, item = prose(70, 50), prose(71, 30)
    texts = {k: prose(k, 150) for k in range(10)} | {20: prose(3, 150), 30: f"{prose(80, 60)} {shared}", 31: f"{shared} {prose(81, 60)}", 40: f"{prose(82, 90)} {item}"}
    docs = frame(spark, texts, "en").unionByName(frame(spark, {100 + k: prose(k, 90, "fr") for k in range(5)}, "fr")).unionByName(frame(spark, odd_texts()))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, found, str(tmp_path))
        assert found.columns == docs.columns
    kept = {r["doc_id"]: r["text"] for r in found.collect()}
    assert set(range(10)) | {30, 31} | set(range(100, 105)) <= set(kept) and not {20, 40, 900, 901} & set(kept)
    assert shared[:40] not in kept[30] and kept[1] == texts[1]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept)
