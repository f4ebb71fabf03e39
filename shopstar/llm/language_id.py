"""Language identification by interpolated Kneser-Ney character models.

Each language gets a model of four-letter sequences counted over all its
training text. A text belongs to the language whose model gives it the lowest
cross-entropy per character. A text that even this model finds much stranger
than its own language's usual text is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.labelled import held_out
from shopstar.llm.tables import read, unused_name

ORDER = 4
#: How many deviations from a language's usual text are too strange.
DEVIATIONS = 6.0
#: How fast the score grows with the gap to the next language, in bits.
SHARPNESS = 8.0
_SPACE = 32


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def grams(text: str, letters: np.ndarray) -> np.ndarray:
    """Keys of all four-character sequences; empty for a text without a letter.

    Text is in lower case, and every run of other characters counts as one
    space. A key holds 16 bits of each character.
    """
    points = np.frombuffer(f"   {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters[points]
    if not is_letter.any():
        return np.empty(0, np.uint64)
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    codes = np.where(is_letter, points & 0xFFFF, _SPACE)[keep].astype(np.uint64)
    codes = np.concatenate([np.full(ORDER - 1, _SPACE, np.uint64), codes])
    return codes[:-3] << np.uint64(48) | codes[1:-2] << np.uint64(32) | codes[2:-1] << np.uint64(16) | codes[3:]


class Level(NamedTuple):
    """One order of a model, as sorted keys with their values."""

    keys: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    left: np.ndarray  # share of each context that goes to the order below


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels from single characters up, from the counts of the longest sequences.

    Below the highest order a sequence counts once for every character seen
    before it.
    """
    order = np.argsort(keys)
    tables = [(keys[order], counts[order].astype(float))]
    for size in range(ORDER - 1, 0, -1):
        tables.append(tuple(np.unique(tables[-1][0] & np.uint64((1 << 16 * size) - 1), return_counts=True)))
    levels: list[Level] = []
    for keys, counts in reversed(tables):
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, which, followers = np.unique(keys >> np.uint64(16), return_inverse=True, return_counts=True)
        totals = np.bincount(which, counts)
        left = discount * followers / totals
        below = chance(levels, keys) if levels else 1 / (len(keys) + 1)
        levels.append(Level(keys, (counts - discount) / totals[which] + left[which] * below, contexts, left))
    return levels


def chance(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """The chance of each sequence's last character after the ones before it."""
    result = np.full(len(keys), 1 / (len(levels[0].keys) + 1))
    for size, level in enumerate(levels, 1):
        own = keys & np.uint64((1 << 16 * size) - 1)
        context, known = _find(level.contexts, own >> np.uint64(16))
        result = np.where(known, result * level.left[context], result)
        place, seen = _find(level.keys, own)
        result = np.where(seen, level.chances[place], result)
    return result


class Model(NamedTuple):
    """Languages with their levels, and the cross-entropy above which a text is rejected."""

    languages: list[str]
    levels: list[list[Level]]
    limits: list[float]


def cross_entropies(texts: list[str | None], models: list[list[Level]], letters: np.ndarray) -> np.ndarray:
    """Bits per character of each text under each language; infinite without a letter."""
    found = [grams(text or "", letters) for text in texts]
    sizes = np.array([len(f) for f in found], np.int64)
    keys, which = np.unique(np.concatenate(found), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), sizes)
    result = np.full((len(texts), len(models)), np.inf)
    if len(keys):
        for k, levels in enumerate(models):
            bits = -np.log2(chance(levels, keys))
            sums = np.bincount(owner, bits[which], len(texts))
            result[sizes > 0, k] = sums[sizes > 0] / sizes[sizes > 0]
    return result


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``n`` over every text whose ``lang`` is known."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                by_lang: dict = {}
                for text, lang in zip(*(column.to_pylist() for column in part.columns), strict=True):
                    by_lang.setdefault(lang, []).append(grams(text, letters))
                for lang, found in by_lang.items():
                    keys, counts = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    return known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame) -> Model:
    """Learn every language that ``lang`` names, from ``doc_id``, ``text`` and ``lang``.

    Every counted sequence is kept, as the rare ones decide the discount. The
    driver and each Python worker hold the whole model, some tens of bytes per
    sequence.
    """
    table = count_grams(docs).toArrow()
    # Codes instead of a Python string per sequence.
    lang = table["lang"].combine_chunks().dictionary_encode()
    code, names = lang.indices.to_numpy(), lang.dictionary.to_pylist()
    gram, n = table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy()
    languages = sorted(names)
    levels = [kneser_ney(gram[rows], n[rows]) for rows in (code == names.index(name) for name in languages)]
    model = Model(languages, levels, [np.inf] * len(languages))
    if not languages:
        return model
    # How strange a language's own texts are to its model, over all of them.
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int")
    own = docs.where("text is not null and lang is not null").select(number.alias("number"), entropies(docs.sparkSession, "text", model).alias("bits"))
    # Rounded, so that an exact median holds few values however many texts there are.
    own = own.select("number", F.round(F.element_at("bits", F.col("number")), 3).alias("bits")).where(F.col("bits") < float("inf"))
    usual = {row["number"]: row for row in own.groupBy("number").agg(F.median("bits").alias("median"), F.stddev_pop("bits").alias("spread")).collect()}
    limits = [usual[k]["median"] + DEVIATIONS * max(0.05, usual[k]["spread"]) if k in usual else np.inf for k in range(1, len(languages) + 1)]
    return model._replace(limits=limits)


def entropies(spark: SparkSession, text: Column | str, model: Model) -> Column:
    """Bits per character of each whole text under each language of the model."""
    # Plain tuples: workers unpickle broadcasts without this package.
    shared = spark.sparkContext.broadcast([[tuple(level) for level in levels] for levels in model.levels])

    @F.arrow_udf("array<double>")
    def bits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = letter_table()
        models = [[Level(*level) for level in levels] for levels in shared.value]
        for texts in batches:
            rows: list = []
            for start in range(0, len(texts), 200):
                rows += cross_entropies(texts[start:start + 200].to_pylist(), models, letters).tolist()
            yield pa.array(rows, pa.list_(pa.float64()))

    return bits(text)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to documents.

    ``lang_pred`` is ``und`` with score 0 for texts that are null or have no
    letter, and for all texts when the model knows no language. ``score`` is
    the best language's share of all languages' likelihoods per character.
    Other columns stay; those of these three names are replaced.
    """
    each = unused_name(docs, "bits")
    bits = F.array_min(each)
    names, limits = F.array(*map(F.lit, model.languages)).cast("array<string>"), F.array(*map(F.lit, model.limits)).cast("array<double>")
    best = F.array_position(each, bits).cast("int")
    usable = F.coalesce(bits < float("inf"), F.lit(False))
    total = F.aggregate(each, F.lit(0.0), lambda s, b: s + F.pow(F.lit(2.0), (bits - b) * SHARPNESS))
    found = docs.withColumn(each, entropies(docs.sparkSession, "text", model))
    return found.withColumns({
        "lang_pred": F.when(usable, F.try_element_at(names, best)).otherwise("und"),
        "score": F.when(usable, 1 / total).otherwise(0.0),
        "rejected": F.when(usable, bits > F.try_element_at(limits, best)).otherwise(True),
    }).drop(each)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = fit(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
