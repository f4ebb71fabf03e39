"""Draw the documents that look most like a target text collection.

A document is described by its runs of one to three words, hashed to buckets. A
bucket's gain is the log ratio of its share in the target to that in the
documents, and the sum of gains is the log importance weight. Adding Gumbel
noise and taking the highest sums draws documents without replacement, with
chances that follow their weights.

A batch's texts are joined, so that one regular expression pass finds all their
words. Where a word stands tells its document, and runs that cross from one
document into the next are masked out before counting.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.running_totals import with_totals_before
from shopstar.llm.tables import read
from shopstar.session import ScratchTables

#: On UTF-8 bytes: digits, a-z and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Between two texts; no word holds it.
SEPARATOR = b"\n"
BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
#: Words taken from a batch at once.
CHUNK = 1 << 18

_FOUND = np.dtype([("start", np.int64), ("length", np.int64), ("crc", np.uint32)])


def _zero_bytes() -> tuple[np.ndarray, np.ndarray]:
    """What zero bytes do to a CRC-32, as tables by its four bytes: for 0 to 63 of them, and for 64, 128 and so on."""
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    few = [np.arange(256, dtype=np.uint32)[None] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(64):
        few.append(few[-1] >> np.uint32(8) ^ step[few[-1] & np.uint32(255)])
    many = [few.pop()]
    for _ in range(33):
        many.append(_shifted(many[-1], many[-1]))
    return np.stack(few), np.stack(many)


def _shifted(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of two strings after each other, from theirs and the length of the second."""
    few, many = _TABLES
    low = length & 63
    out = few[low, 0, left & 255] ^ few[low, 1, left >> 8 & 255] ^ few[low, 2, left >> 16 & 255] ^ few[low, 3, left >> 24]
    for k in range(int(length.max(initial=0) >> 6).bit_length()):
        on = (length >> 6 + k & 1).astype(bool)
        out[on] = _shifted(out[on], many[k])
    return out ^ right


_TABLES = _zero_bytes()


def hashed_runs(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every run of words within a text: number of words, and by run the text's position and the bucket."""
    joined = SEPARATOR.join(texts).lower()  # on bytes, touches A-Z only
    offsets = np.cumsum([0, *(len(text) + len(SEPARATOR) for text in texts[:-1])])
    found, words = WORD.finditer(joined), np.empty(0, _FOUND)
    space = np.uint32(zlib.crc32(b" "))
    while True:
        seen = len(words)
        more = np.fromiter(((m.start(), m.end() - m.start(), zlib.crc32(m[0])) for m in islice(found, CHUNK)), _FOUND)
        if not len(more):
            return
        words = np.concatenate([words, more])
        text = np.searchsorted(offsets, words["start"], "right") - 1
        spaced = joined_crc(np.full(len(words), space), words["crc"], words["length"])
        crc = words["crc"]
        for n in range(1, LONGEST_RUN + 1):
            if n > 1:
                crc = joined_crc(crc[:-1], spaced[n - 1:], words["length"][n - 1:] + 1)
            # Runs that end among the words seen before have been given already.
            first = max(0, seen - n + 1)
            within = text[first:len(words) - n + 1] == text[first + n - 1:]
            yield n, text[first + n - 1:][within], crc[first:][within] % BUCKETS
        words = words[1 - LONGEST_RUN:]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket; so many sums come to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, bucket in hashed_runs(_texts(batch)):
                counts += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents, rounded down."""
    s, t = counts.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs of words) and ``weight`` (sum of their gains) of every document."""
    spark = docs.sparkSession
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch)
            words, features, weights = np.zeros((3, len(texts)), np.int64)
            for n, text, bucket in hashed_runs(texts):
                runs = np.bincount(text, minlength=len(texts))
                features += runs
                words += runs if n == 1 else 0
                # Sums of whole numbers below 2^53, so exact in doubles.
                weights += np.bincount(text, gains.value[bucket], len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (words, features, weights))], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The draw of ``percent`` per cent of the documents, by likeness to ``target``.

    ``doc_id``, ``n_features``, ``weight``, ``score`` (weight plus noise, which
    depends on ``seed`` and ``doc_id`` alone) and ``rank`` (1 for the highest
    score, ties to the smaller ``doc_id``; null if not drawn). Every row of
    ``docs`` has one, in which only documents of ``MIN_WORDS`` words or more
    count and can be drawn. A null text has no words; a null ``doc_id`` counts
    as an empty one. ``target`` needs ``text`` only.
    """
    scratch = ScratchTables(docs.sparkSession, "importance")
    drawn_by = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(drawn_by, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    scored = importance_weights(docs, target).select(
        "doc_id", "n_features", "weight", (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score"),
        (F.col("n_words") < MIN_WORDS).cast("long").alias("short"), F.lit(1).cast("long").alias("row"))
    # Written first: ordering reads its rows twice, the texts' words are found once.
    ranked = with_totals_before(scratch.put(scored, "scored"), [F.desc("score"), F.asc("doc_id")], ["row"], "short", scratch, "ranked")
    size = ranked.where("short = 0").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(
        (F.col("short") == 0) & (F.col("row_before") < size), F.col("row_before") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The drawn documents themselves, with all their columns; ``doc_id`` names one document."""
    drawn = importance_ranks(docs, target, percent, seed).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for a corpus that resembles the benchmark, and the draw."""
    return importance_ranks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
