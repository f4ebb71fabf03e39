"""Each stage of the corpus pipeline on odd rows, and all of them in turn."""

import hashlib
import os

import numpy as np
import pytest

import corpus_pipeline as corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rules string, removed int, bits string, _own string"
WORDS = [f"{a}{b}{c}e" for a in "bdfgklm" for b in "aeiou" for c in "nrst"]


def prose(seed, n=150):
    """Sentences made up for the test: common words between rarer ones."""
    rng = np.random.default_rng(seed)
    words = [str(rng.choice(["the", "of", "and", "to"])) if i % 2 else "".join(rng.choice(WORDS, 2)) for i in range(n)]
    return ". ".join(" ".join(words[i:i + 10]) for i in range(0, n, 10)) + "."


def table(spark, texts):
    rows = [(i, text, "en", None, None if text is None else len(text), "mine", 7, "b", "o") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def kept(stage, spark, texts, data_dir=None):
    """Texts by id after a stage; every other column must still be the caller's."""
    docs = table(spark, texts)
    out = stage(spark, docs, data_dir)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all((r.rules, r.removed, r.bits, r._own) == ("mine", 7, "b", "o") for r in rows)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


@pytest.fixture()
def with_benchmark(spark, scratch_dir):
    spark.createDataFrame([("q1", prose(900, 60)), (None, None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_quality_rules_drop_only_poor_texts(spark):
    good = [(i, prose(i)) for i in range(20)] + [(None, prose(50)), (3, prose(3)), (21, prose(21, 30_000))]
    poor = [(30, None), (31, ""), (32, "too short"), (33, "again and again " * 60)]
    assert kept(corpus.keep_ordinary_text, spark, good + poor) == sorted(good, key=str)


def test_one_of_near_duplicates_stays(spark):
    text = prose(1, 400)
    rows = [(5, text), (9, text), (7, text + " end"), (8, prose(2)), (10, None), (11, ""), (12, None), (None, text)]
    assert [i for i, _ in kept(corpus.keep_one_of_near_duplicates, spark, rows)] == [10, 11, 12, 5, 8, None]


def test_repeated_passages_are_cut(spark):
    passage = prose(3, 60)
    rows = [(1, f"First words. {passage}"), (2, f"Other words. {passage}"), (3, None), (4, ""), (None, passage)]
    assert dict(kept(corpus.cut_repeated_passages, spark, rows)) == dict(rows) | {2: "Other words. "}


def test_benchmark_copies_go(spark, with_benchmark):
    item = prose(900, 60)
    rows = [(1, prose(4)), (2, f"{prose(5)} {item}"), (3, None), (4, ""), (5, f"{prose(6, 20_000)} {item}")]
    assert [i for i, _ in kept(corpus.drop_benchmark_copies, spark, rows, with_benchmark)] == [1, 3, 4, 5]


def test_all_stages(spark, with_benchmark):
    passage = prose(700, 60)
    texts = {i: prose(i) for i in range(100, 130)}
    texts |= {1: texts[100], 2: f"{prose(2)} {passage}", 3: f"{prose(3)} {passage}", 4: None, 5: "short", 6: f"{prose(6)} {prose(900, 60)}"}
    table(spark, texts.items()).write.parquet(f"{with_benchmark}/documents.parquet")
    out = {r.doc_id: r for r in corpus.run(spark, with_benchmark).collect()}
    assert set(out) == {1, 2, 3, *range(101, 130)}
    assert out[2].text == texts[2] and passage not in out[3].text and texts[3].startswith(out[3].text)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    from shopstar.llm.byte_bpe import decode_ids, read_ranks
    tokens = spark.createDataFrame([(i, r.token_ids) for i, r in out.items()], "doc_id long, ids array<int>")
    decoded = tokens.select("doc_id", decode_ids(spark, "ids", read_ranks(ranks)).alias("text")).collect()
    assert all(hashlib.sha256(bytes(r.text)).digest() == hashlib.sha256(out[r.doc_id].text.encode()).digest() for r in decoded)


def test_no_documents(spark, with_benchmark):
    table(spark, []).write.parquet(f"{with_benchmark}/documents.parquet")
    assert corpus.run(spark, with_benchmark).collect() == []
