"""Stages one after another on small made-up documents."""

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    item = "which of these seven rivers runs through the old town of the story"
    plain = " ".join(f"word{i} and" for i in range(60))
    rows = [(1, plain, "en"), (2, plain + " more", "en"), (3, "12 34 %", "en"), (4, f"{plain[:80]} xx {item} yy", "en"),
            (5, "write to ann@mail.example about the fine harvest", "en"), (6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    assert "ann@" not in docs.where("doc_id = 5").first().text
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 5}


def test_texts_without_language_labels_are_kept(spark):
    rows = [(1, "some plain words", None), (2, "été 7", None), (3, "12 34 %", None), (4, None, None), (5, "中文", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_identified(spark, docs, "").collect()} == {1, 2, 5}


def test_rows_with_missing_or_repeated_ids_are_judged_alone(spark, tmp_path):
    item = "which of these seven rivers runs through the old town of the story"
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("one", "two", "three")]
    rows = [(7, texts[0]), (7, texts[0]), (3, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[2]), (None, f"so {item}"), (8, f"now {item}"),
            (8, "a clean text of its own"), (9, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    kept = [tuple(r) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()]
    want = [(3, texts[0]), (7, texts[1]), (None, texts[2]), (8, "a clean text of its own"), (9, None), (9, None)]
    assert sorted(kept, key=str) == sorted(want, key=str)


def test_columns_of_any_name_stay(spark, tmp_path):
    names = ["doc_id", "text", "lang", "score", "lang_pred", "row", "count", "component_id", "id", "n_replaced"]
    rows = [(i, f"{chr(97 + i) * 5} text number {i} of its own", "en", *range(7)) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{n} long" for n in names[3:]))
    spark.createDataFrame([(1, "nothing of it is in these short texts")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == names
    assert sorted(tuple(r) for r in docs.collect()) == rows
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == len(rows)
