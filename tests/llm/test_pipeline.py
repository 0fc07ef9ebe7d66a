import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder, str(tmp_path / "out"))
    kept = {name: spark.read.parquet(str(tmp_path / "out" / name)) for name, _ in corpus_pipeline.STAGES}
    assert all(df.columns == docs.columns for name, df in kept.items() if name != "packing")
    counts = [docs.count(), *(df.count() for df in kept.values())]
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] == counts[4] > 0.5 * counts[0]
    masked = kept["personal_data"]
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in masked.collect()}
    assert masked.where("n_chars != length(text)").count() == 0


def test_odd_documents(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string"
    english = "the cat sat on the mat and looked at the dog {} while it was raining outside the old house"
    rows = [(i, english.format(i), "en", "a", 0, "k") for i in range(9)]
    rows += [(20, None, "en", None, None, None), (21, "", "en", "a", 0, "k"), (3, english.format(3), None, None, 0, "k")]
    rows.append((30, " ".join(f"{english.format(i)} by the river" for i in range(10_000)), "en", "b", 0, "k"))
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
            assert out.columns == docs.columns
            assert out.count() <= docs.count()
            if name in ("benchmark", "personal_data"):
                assert {r.doc_id for r in out.collect()} == {r.doc_id for r in docs.collect()}
        corpus_pipeline.pack_sequences(spark, docs, "").collect()
