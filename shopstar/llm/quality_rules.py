"""Quality rules from how far a text's make-up strays from its language's.

Each document is described by two histograms: the classes of its characters
and the common words it uses. Both are compared with the same histograms of
its own language and of every widespread one by Jensen-Shannon distance; a
text far from all of them (symbol noise, shouting, tables of terms, random
strings) is rejected.
Length guards keep histograms of too few characters or words from deciding.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import read, unused_name
from shopstar.session import ScratchTables

#: A word is a run of anything but ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"

#: Distances (0 to 1) up to which a text counts as ordinary.
MAX_CHAR_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.4
#: Fewer characters or words than these say nothing about a text's make-up.
MIN_CHARS = 200
MIN_WORDS = 50

#: A word is common when it makes up this share of its language's words, so a
#: language has at most 200 of them.
COMMON_SHARE = 0.005
#: Languages from this share of the corpus's words on are widespread: texts of
#: any language are compared with them. A rarer language is the reference of its
#: own texts only, so a few odd texts under one name can't excuse others.
LANGUAGE_SHARE = 0.001

CLASSES = ["lower", "upper", "digit", "space", "punctuation", "symbol", "other letter", "other"]


def _class_table() -> np.ndarray:
    """Class number of every code point below 65,536."""
    def of(char: str) -> int:
        kind = unicodedata.category(char)
        if char in SYMBOLS:
            return 5
        if char.isspace():
            return 3
        return {"Ll": 0, "Lu": 1, "Nd": 2}.get(kind, {"P": 4, "L": 6, "M": 6}.get(kind[0], 7))

    return np.array([of(chr(point)) for point in range(65536)], np.uint8)


def _class_counts(text: str, table: np.ndarray) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.bincount(table[np.where(points < 65536, points, 0xFFFF)], minlength=len(CLASSES))


def _plain(word: str) -> str:
    """A word as the common-word histogram counts it."""
    return word.lower().rstrip(".,;:!?")


def repeat_words(words: list[str]) -> int:
    """How many words lie in a three-word window that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    hit = np.fromiter((counts[window] > 1 for window in windows), bool, len(windows))
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:shift + len(hit)] |= hit
    return int(inside.sum())


def duplicate_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


class References(NamedTuple):
    """Histograms of the widespread languages, and a table with those of the rarer ones.

    The table has ``lang`` and ``own``, a struct of two maps: ``classes`` and ``words``.
    """

    widespread: list[dict]
    rare: DataFrame


def language_references(docs: DataFrame) -> References:
    """Character-class and common-word shares of each language, over all documents.

    Rows without text or ``lang`` add nothing. Common words are counted in
    full, so their shares don't depend on how rows are dealt to tasks.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _class_table()
        for batch in batches:
            classes: dict = defaultdict(lambda: np.zeros(len(CLASSES), np.int64))
            words: dict = defaultdict(Counter)
            for text, lang in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                classes[lang] += _class_counts(text, table)
                words[lang].update(map(_plain, WORD.findall(text)))
            found: list[list] = [[], [], [], [], []]

            def add(lang: str, kind: str, counts: dict[str, int], least: float) -> None:
                for column, values in zip(found, ([lang] * len(counts), [kind] * len(counts), counts, counts.values(), (n >= least for n in counts.values())), strict=True):
                    column.extend(values)

            for lang, ns in classes.items():
                total = words[lang].total()
                add(lang, "class", dict(zip(CLASSES, ns.tolist(), strict=True)), 0)
                add(lang, "words", {"": total}, 0)
                add(lang, "word", words[lang], total * COMMON_SHARE)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found, (pa.string(), pa.string(), pa.string(), pa.int64(), pa.bool_()))], ["lang", "kind", "key", "n", "common"])

    known = docs.select("text", "lang").where("text is not null and lang is not null")
    scratch = ScratchTables(docs.sparkSession, "languages")
    parts = scratch.put(known.mapInArrow(count, "lang string, kind string, key string, n long, common boolean"), "parts")
    # A word that is common in a language is common in some batch of it, so few words need their counts summed.
    candidates = scratch.put(parts.where("common").select("lang", "kind", "key").distinct(), "candidates")
    counts = scratch.put(parts.join(candidates, ["lang", "kind", "key"], "left_semi").groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")), "counts")
    sizes = counts.where("kind = 'words'").select("lang", F.col("n").alias("total"))
    corpus = sizes.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    shares = counts.join(sizes.where("total > 0"), "lang").where(f"kind = 'class' or kind = 'word' and n >= total * {COMMON_SHARE}")
    widespread = F.col("total") >= max(1, LANGUAGE_SHARE * corpus)
    # At most 1,000 languages with 200 words and 8 classes each come to the driver.
    rows = shares.where(widespread).collect()
    histogram = lambda kind: F.map_from_entries(F.collect_list(F.when(F.col("kind") == kind, F.struct("key", F.col("n") / F.col("total")))))
    rare = shares.where(~widespread).groupBy("lang").agg(F.struct(histogram("class").alias("classes"), histogram("word").alias("words")).alias("own"))
    # Written, so that its real size decides how it is joined to the documents.
    rare = scratch.put(rare, "rare")
    references = []
    for lang in sorted({r.lang for r in rows}):
        classes = {r.key: r.n for r in rows if r.lang == lang and r.kind == "class"}
        references.append({
            "lang": lang,
            "classes": [classes[name] / sum(classes.values()) for name in CLASSES],
            "words": {r.key: r.n / r.total for r in sorted(rows) if r.lang == lang and r.kind == "word"},
        })
    return References(references, rare)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of ``p`` to each row of ``q``."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        of = lambda x: np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=-1)
        return np.sqrt(np.clip((of(np.broadcast_to(p, q.shape)) + of(q)) / 2, 0, 1))


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "char_distance double, word_distance double")


def measure(references: list[dict]):
    """A column function from text and its language's own histograms, or null, to the struct ``MEASURES``.

    Distances are those to the nearest language, 0 when there is no
    reference or the text is under its length guard. Null counts as empty.
    """
    @F.arrow_udf(f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")
    def measures(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        table = _class_table()
        class_shares = np.array([r["classes"] for r in references]).reshape(-1, len(CLASSES))
        common = sorted({word for r in references for word in r["words"]})
        index = {word: i for i, word in enumerate(common)}
        word_shares = np.array([[r["words"].get(word, 0.0) for word in common] for r in references]).reshape(len(references), len(common))
        word_shares = np.hstack([word_shares, 1 - word_shares.sum(axis=1, keepdims=True)])

        def own_distances(classes: np.ndarray, words: list[str], own: dict) -> tuple[float, float]:
            usual, shares = (dict(own[name]) for name in ("classes", "words"))
            usual = np.array([usual[name] for name in CLASSES])
            counts = Counter(map(_plain, words))
            known = [*shares, *(word for word in counts if word in index and word not in shares)]
            found = np.array([counts[word] for word in known]) / max(1, len(words))
            expected = np.array([shares.get(word, 0.0) for word in known])
            with_rest = lambda part: np.append(part, max(0.0, 1 - part.sum()))
            return (float(distance(classes / max(1, classes.sum()), usual[None] / usual.sum())[0]),
                    float(distance(with_rest(found), with_rest(expected)[None])[0]))

        def row(text: str, own: dict | None) -> tuple:
            words = WORD.findall(text)
            classes = _class_counts(text, table)
            chars = words_off = 0.0 if own is None and not references else 1.0
            if len(text) < MIN_CHARS:
                chars = 0.0
            elif references:
                chars = distance(classes / classes.sum(), class_shares).min()
            if len(words) < MIN_WORDS:
                words_off = 0.0
            elif references:
                found = np.fromiter((index.get(_plain(word), len(common)) for word in words), np.int64, len(words))
                words_off = distance(np.bincount(found, minlength=len(common) + 1) / len(words), word_shares).min()
            if own is not None:
                own_chars, own_words = own_distances(classes, words, own)
                chars, words_off = min(chars, own_chars), min(words_off, own_words)
            return (len(words), sum(map(len, words)), int(classes[5]), duplicate_lines(text), repeat_words(words),
                    float(chars), float(words_off))

        names = [field.split()[0] for field in MEASURES.split(", ")]
        for texts, owns in batches:
            columns = list(zip(*(row(text.as_py() or "", own.as_py()) for text, own in zip(texts, owns, strict=True)))) or [[]] * len(names)
            yield pa.StructArray.from_arrays(
                [pa.array(c, pa.float64() if name.endswith("distance") else pa.int64()) for c, name in zip(columns, names, strict=True)], names)

    return measures


def judge(docs: DataFrame, references: References | None = None) -> DataFrame:
    """Add a struct ``rules`` with the measures, ``base_failed`` and ``kept`` to each document.

    A text fails the base rules with fewer than 50 words, or when over half
    of its words repeat in three-word windows. It is kept when it passes them
    and lies near its own or a widespread language. Null and empty texts fail. Repeated rows are
    judged alike. Other columns stay as they are, but one named ``rules`` is replaced.
    """
    references = language_references(docs) if references is None else references
    lang, own = unused_name(docs, "_lang"), unused_name(docs, "_own")
    rare = references.rare.select(F.col("lang").alias(lang), F.col("own").alias(own))
    measured = docs.join(rare, F.col("lang") == F.col(lang), "left").withColumn("rules", measure(references.widespread)("text", own)).drop(lang, own)
    failed = F.expr("rules.n_words < 50 or 100 * rules.n_repeat_words > 50 * rules.n_words")
    ordinary = F.expr(f"rules.char_distance <= {MAX_CHAR_DISTANCE} and rules.word_distance <= {MAX_WORD_DISTANCE}")
    return measured.withColumn("rules", F.col("rules").withField("base_failed", failed).withField("kept", ~failed & ordinary))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, one row each."""
    judged = judge(read(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", *(f"rules.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance")))
