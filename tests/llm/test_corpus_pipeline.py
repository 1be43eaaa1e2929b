import os

import corpus_pipeline


def test_stages_on_documents_with_odd_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).persist()
        counts.append(docs.count())
        if name != "encoding":
            assert docs.columns == columns
    assert 0.95 * counts[0] < counts[1] <= counts[0]
    assert 0.8 * counts[1] < counts[2] < counts[1]
    assert counts[3] == counts[2] and counts[5] == counts[4]
    assert docs.filter("size(token_ids) = 0").count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_extra_columns_stay(spark):
    names = ["score", "private", "lang_pred", "doc", "row"]
    rows = [(i, f"write to a{i}@example.com in some plain words of text {i}", "en", *names) for i in range(30)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {', '.join(n + ' string' for n in names)}")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mask_private_data):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns and {tuple(r[3:]) for r in got.collect()} == {tuple(names)}


def test_near_duplicates_from_80_percent(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:-10] + [f"x{i}" for i in range(10)])), (3, " ".join(words[:-13] + [f"y{i}" for i in range(13)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")  # 90 and 87 of 100 shingles are those of the first
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_repeated_ids_are_judged_by_row(spark):
    one, other = "one two three four five six seven", "a clean text of its own words"
    rows = [(1, one), (2, one), (2, other), (3, "delivered twice"), (3, "delivered twice"), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got) == [(1, one), (2, other), (3, "delivered twice")]


def test_copies_of_a_document_are_split_differently(spark):
    docs = spark.createDataFrame([(1, "some international words " * 20, "en", "web")] * 6, "doc_id long, text string, lang string, source string")
    assert len({tuple(r.token_ids) for r in corpus_pipeline.encode(spark, docs, "").collect()}) == 6
