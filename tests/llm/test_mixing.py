from collections import Counter

import numpy as np

from kiroku.llm.mixing import evened_weights, mix_sources


def test_shares_follow_weights_and_draws_are_poisson(spark):
    docs = spark.range(60_000).selectExpr("id doc_id", "case when id % 10 < 7 then 'a' when id % 10 < 9 then 'b' when id % 100 = 9 then null else 'c' end source", "id _copies")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 2.0), ("c", 0.0), ("gone", 5.0)], "source string, weight double")
    got = mix_sources(docs, weights, rows=80_000, seed=3)
    assert got.columns == docs.columns
    rows = got.collect()
    sources = Counter(r.source for r in rows)
    assert set(sources) == {"a", "b", None}
    for source, share in (("a", 0.25), ("b", 0.25), (None, 0.5)):
        assert abs(sources[source] / 80_000 - share) < 0.015
    times = np.bincount(np.bincount([r.doc_id for r in rows if r.source == "b"])[[i for i in range(60_000) if i % 10 in (7, 8)][:-1]], minlength=4)
    mean = 20_000 / 12_000
    assert np.allclose(times[:3] / 12_000, [np.exp(-mean) * x for x in (1, mean, mean**2 / 2)], atol=0.02)
    places = [r.doc_id for r in rows[:5000]]
    assert abs(np.corrcoef(places, range(5000))[0, 1]) < 0.1


def test_same_seed_same_rows_whatever_the_partitions(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "'s' || id % 3 source")
    weights = evened_weights(docs)
    one, two, other = (Counter(r.doc_id for r in mix_sources(d, weights, seed=s).collect()) for d, s in ((docs, 1), (docs.repartition(7), 1), (docs, 2)))
    assert one == two != other


def test_extra_columns_with_any_name(spark):
    names = ["_source", "_times", "_copy", "_place", "id", "times", "copy", "place", "doc"]
    docs = spark.range(50).selectExpr("id doc_id", "'a' source", *[f"id + {i} as `{n}`" for i, n in enumerate(names)], "map('k', id) m")
    rows = mix_sources(docs, evened_weights(docs)).collect()
    assert rows and all([r[n] for n in names] == [r.doc_id + i for i in range(len(names))] and r.m == {"k": r.doc_id} for r in rows)


def test_large_rates_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", None), (1, "a", None), (None, "b", "x")], "doc_id long, source string, text string")
    rows = mix_sources(docs, evened_weights(docs), rows=9000).collect()
    assert abs(len(rows) - 9000) < 600
    assert mix_sources(docs, evened_weights(docs).limit(0)).count() == 0
    assert mix_sources(docs.limit(0), evened_weights(docs)).count() == 0
