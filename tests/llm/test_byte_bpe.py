import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstar.llm import byte_bpe

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = ["", " ", "\n\n  \t x", "it's they'll I'D", "a" * 5000, "ab" * 3000, "naïve Ünïcödé 日本語 \U0001f600‍", "x\x1cy\x85z\xa0  w",
       "<|endoftext|>", "1234567 ٣٤ ½", "\x00\x01", "!!!! ???? $$$", "é İ", None]


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(RANK_FILE)


@pytest.fixture(scope="module")
def expected(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder(tokens):
    return byte_bpe.Encoder(tokens, byte_bpe.sentencepiece_model(tokens))


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs", "Cn"]), st.sampled_from("aeinst 'THE\n")), max_size=80))
def test_same_ids_as_tiktoken(encoder, expected, text):
    assert encoder.encode(text).tolist() == expected.encode_ordinary(text)


def test_columns_round_trip(spark, tokens, expected):
    rows = [(i, text, "kept") for i, text in enumerate([*ODD, "twice", "twice"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    out = byte_bpe.tokenize(docs, RANK_FILE)
    out = out.withColumn("decoded", byte_bpe.decode_ids(spark, "token_ids", tokens)).collect()
    assert len(out) == len(rows) and {r.n_tokens for r in out} == {"kept"}
    for row in out:
        assert row.token_ids == expected.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.tokenize(empty, RANK_FILE).collect() == []


def test_digests_of_a_table(spark, sf001, expected):
    out = {r.doc_id: r for r in byte_bpe.token_digests(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    assert len(out) == len(docs)
    for doc in docs:
        ids = expected.encode_ordinary(doc.text or "")
        assert out[doc.doc_id].n_tokens == len(ids)
        assert out[doc.doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert out[doc.doc_id].decoded_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()
