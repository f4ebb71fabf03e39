import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from shopstar.llm import importance

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def buckets(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def slow(docs, target, percent):
    s, t = np.zeros(10_000), np.zeros(10_000)
    for counts, texts in ((s, [text for _, text in docs]), (t, target)):
        for text in texts:
            for b in buckets(text)[0]:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.sum() + 10_000) / ((s[b] + 1) * (t.sum() + 10_000)))) for b in range(10_000)]
    out = []
    for doc_id, text in docs:
        found, n_words = buckets(text)
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    able = sorted((row for row in out if row[-1] >= 20), key=lambda row: (-row[3], row[0]))
    ranks = {row[0]: k + 1 for k, row in enumerate(able[:percent * len(able) // 100])}
    return {row[0]: (*row[1:4], ranks.get(row[0])) for row in out}


@pytest.mark.parametrize("chunk", [importance.CHUNK, 3])
def test_runs_of_words_stay_within_their_text(monkeypatch, chunk):
    monkeypatch.setattr(importance, "CHUNK", chunk)
    texts = ["", "One two, THREE four", "x", "?!", "É tude W", "q" * 100 + " " + "z" * 5000 + " e", "1 2 3 4 5 6 7", ""]
    got = [(int(i), int(b)) for _, where, bucket in importance.hashed_runs([t.encode() for t in texts]) for i, b in zip(where, bucket)]
    assert sorted(got) == sorted((i, b) for i, text in enumerate(texts) for b in buckets(text)[0])


def test_same_as_brute_force(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(80)]
    docs = [(i, " ".join(rng.choice(words, rng.integers(15, 60)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "only two"), (1004, "Long " * 50_000), (1005, docs[7][1]), (1006, docs[7][1])]
    target = [" ".join(words[:30]), None, "w1 w2 w3", ""]
    frame = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, rank int").repartition(4)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    out = importance.importance_ranks(frame, items, percent=30).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in out} == slow(docs, target, 30)
    drawn = importance.resample(frame, items, percent=30).collect()
    assert {r.doc_id for r in drawn} == {r.doc_id for r in out if r["rank"]} and {r["rank"] for r in drawn} == {7}


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a " * 30), (1, "a " * 30), (None, "b " * 30)], "doc_id long, text string")
    assert importance.importance_ranks(docs.limit(0), docs).collect() == []
    out = importance.importance_ranks(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in out) == [1, 2, 3]
