"""Byte-level BPE through a sentencepiece model built from a rank file.

A rank file (base64 token and rank on each line) is all a byte-level BPE
vocabulary needs. It is turned into a sentencepiece BPE model: every byte
becomes one character, every token one piece whose score is its negative
rank, and normalisation is the identity, so sentencepiece merges in rank
order. Texts are split by the vocabulary's pattern and each distinct piece is
merged once per task. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import read

#: How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Merged pieces a task remembers, in characters, before it starts afresh.
CACHE_CHARS = 20_000_000

#: Byte b is written as character 256 + b: printable, never white space.
_BYTE_CHARS = {b: chr(256 + b) for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in rank order; ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def _as_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_CHARS)


def _field(number: int, value: int | float | str | bytes) -> bytes:
    """One protocol-buffer field: varint, 32-bit float or length-delimited."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    data = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(data)) + data


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Serialise a sentencepiece BPE model whose piece ids are the tokens' ranks.

    Fields of a piece: 1 text, 2 score, 3 type (1 normal, 2 unknown). Of the
    trainer: 3 model type (2 is BPE), 4 size, 40-43 ids of the unknown, start,
    end and padding pieces. Of the normaliser: 1 name, 3 leading space, 4
    collapse spaces, 5 escape spaces.
    """
    pieces = [_field(1, _as_chars(token)) + _field(2, float(-rank)) + _field(3, 1) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, "<unk>") + _field(2, 0.0) + _field(3, 2))
    absent = (1 << 64) - 1  # -1 as a varint
    trainer = (_field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
               + _field(41, absent) + _field(42, absent) + _field(43, absent))
    normaliser = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normaliser)


class Encoder:
    """Encode texts by a list of tokens in rank order."""

    def __init__(self, tokens: list[bytes], model: bytes, pattern: str = SPLIT_PATTERN):
        from sentencepiece import SentencePieceProcessor

        self.merge = SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern)
        self.whole = {token: [rank] for rank, token in enumerate(tokens)}
        self.known: dict[str, list[int]] = {}
        self.chars = 0

    def encode(self, text: str) -> np.ndarray:
        pieces = self.split.findall(text)
        new = [piece for piece in set(pieces) if piece not in self.known]
        if new:
            self._learn(new, pieces)
        return np.fromiter(chain.from_iterable(map(self.known.__getitem__, pieces)), np.int32)

    def _learn(self, new: list[str], pieces: list[str]) -> None:
        if self.chars > CACHE_CHARS:
            self.known, self.chars = {}, 0
            new = list(set(pieces))
        self.chars += sum(map(len, new))
        merge = []
        for piece in new:
            # A piece that is a token itself is never merged from parts.
            if ids := self.whole.get(piece.encode()):
                self.known[piece] = ids
            else:
                merge.append(piece)
        if merge:
            ids = self.merge.encode([_as_chars(piece.encode()) for piece in merge], num_threads=1)
            self.known.update(zip(merge, ids, strict=True))


def encode_text(spark: SparkSession, text: Column | str, tokens: list[bytes]) -> Column:
    """Token ids of each whole text as ``array<int>``; null and empty texts give an empty array."""
    shared = spark.sparkContext.broadcast((tokens, sentencepiece_model(tokens)))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(*shared.value)
        for texts in batches:
            ids = [encoder.encode(text.as_py() or "") for text in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))

    return encode(text)


def decode_ids(spark: SparkSession, ids: Column | str, tokens: list[bytes]) -> Column:
    """The bytes that token ids stand for, as ``binary``; null gives no bytes."""
    shared = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = shared.value.__getitem__
        for rows in batches:
            yield pa.array([b"".join(map(of, row.values.to_pylist())) if row.is_valid else b"" for row in rows], pa.binary())

    return decode(ids)


def tokenize(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``token_ids`` to documents; all other columns and rows stay as they are."""
    return docs.withColumn("token_ids", encode_text(docs.sparkSession, "text", read_ranks(rank_file)))


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Tokenize every document, decode it again and fingerprint both.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (SHA-256 of the decimal ids
    joined by one space) and ``decoded_sha256`` (of the decoded bytes, which
    equals the text's own digest). A null text counts as an empty one.
    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = tokenize(read(spark, data_dir, "documents").select("doc_id", "text"), rank_file)
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode_ids(spark, "token_ids", read_ranks(rank_file)), 256).alias("decoded_sha256"),
    )
