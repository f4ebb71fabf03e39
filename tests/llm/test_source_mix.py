import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar.llm.source_mix import mix_sources, mixed_documents

WORD = re.compile("[^\x20\x09-\x0d]+")


def slow_targets(sizes, weights=(5, 2, 1), epochs=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(epochs * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: float(epochs * sizes[s]) if s in full else rest * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and target[s] > epochs * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("counts", [{"a": 300, "b": 30, "Z": 3, "é": 1, None: 20}, {"a": 1, "b": 100}, {"x": 5}, {"a": 3, "b": 3, "c": 300, "d": 2}])
def test_sources_reach_their_targets(spark, counts):
    rng = np.random.default_rng(4)
    docs = [(1000 * k + i, s, " ".join(["word"] * rng.integers(0, 40))) for k, (s, n) in enumerate(counts.items()) for i in range(n)]
    docs += [(9001, "none", None), (9002, "none", " \n ")]
    sizes: dict = {}
    for _, s, text in docs:
        sizes[s] = sizes.get(s, 0) + len(WORD.findall(text or ""))
    frame = spark.createDataFrame([(*row, 5) for row in docs], "doc_id long, source string, text string, size int")
    out = {r.doc_id: r for r in mix_sources(frame.repartition(4)).collect()}
    target = slow_targets(sizes)
    assert len(out) == len(docs)
    taken: dict = {}
    for doc_id, s, text in docs:
        r = out[doc_id]
        assert (r.size, r.source_size) == (len(WORD.findall(text or "")), sizes[s]) and np.isclose(r.target, target[s]) and 0 <= r.taken <= 3 * r.size
        taken[s] = taken.get(s, 0) + r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert out == {r.doc_id: r for r in mix_sources(frame.repartition(7)).collect()}


def test_mixed_texts_have_the_words_taken(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 5 == 0], f" one  two\nthree{i} ", "y") for i in range(40)] + [(99, "a", None, "y")],
                                 "doc_id long, source string, text string, _words string")
    taken = mix_sources(docs)
    mixed = mixed_documents(docs, taken)
    words = lambda df: {r.doc_id: r.n for r in df.collect()}
    assert mixed.columns == docs.columns
    assert words(mixed.groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n"))) == words(
        taken.where("taken > 0").select("doc_id", F.col("taken").alias("n")))


def test_no_rows_and_no_words(spark):
    docs = spark.createDataFrame([(1, "a", ""), (1, None, None)], "doc_id long, source string, text string")
    assert mix_sources(docs.limit(0)).collect() == []
    assert [(r.target, r.taken) for r in mix_sources(docs).collect()] == [(0, 0), (0, 0)]
