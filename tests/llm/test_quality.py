import os

from kiroku.llm import quality


def test_held_out_documents_are_ranked(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    got = [r for r in quality.document_quality(spark, root).join(labels, "doc_id").collect() if r.held_out]
    good, bad = [r.score for r in got if r.quality], [r.score for r in got if not r.quality]
    assert len(good) > 30 and len(bad) > 3
    assert sum(g > b for g in good for b in bad) > 0.95 * len(good) * len(bad)
    assert sum(r.predicted == r.quality for r in got) > 0.9 * len(got)


def test_neighbours_match_plain_cosines(spark):
    # Made-up texts of two kinds.
    rows = [(i, f"plain words of text {i} here." if i % 2 else f"### {i} ### buy ### now") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(None, 1), (77, None)], "doc_id long, quality int")
    voters = quality.learn_quality(docs, labels)
    text = "other words of text here."
    own = voters.placed([quality.terms(text)])[0]
    near = sorted(((float(own @ v), label) for v, label in zip(voters.vectors, voters.labels)), reverse=True)[: quality.NEIGHBOURS]
    votes = [(max(s, 1e-6) ** 4, label) for s, label in near]
    assert abs(voters.scores([text])[0] - sum(v * label for v, label in votes) / sum(v for v, _ in votes)) < 1e-3
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "word " * 300_000, "a"), (4, text, "a")], "doc_id long, text string, score string")
    got = [r.score for r in quality.score_quality(odd, voters).collect()]
    assert all(0 <= s <= 1 for s in got) and got[0] == got[1] and got[3] > 0.9
    assert quality.score_quality(odd.limit(0), voters).count() == 0


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    voters = quality.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.score_quality(docs, voters).collect()] == [0.5]


def test_repeated_ids_teach_once(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE", 10)
    docs = spark.createDataFrame([(i % 8, f"words of a text {i}") for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i % 8, i % 2) for i in range(20)], "doc_id long, quality int")
    assert len(quality.learn_quality(docs, labels).labels) <= 8
