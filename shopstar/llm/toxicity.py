"""Toxicity from a learned lexicon, misspellings included.

The lexicon holds words that several labelled toxic documents use, each in a
context of its own, and others hardly use. Its terms form a trie; a Levenshtein automaton
run along the trie recognises a term with one edit, so a misspelled insult
still counts, unless harmless documents use that very spelling as a word of
its own. Endings that several terms share a beginning for make that beginning
a stem, which matches with any ending. The words around a match tell abuse from quotation: inside
quotation marks a term counts for little.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.labelled import fit_sigmoid, held_out, training_rows
from shopstar.llm.tables import read

#: A word may hold digits and signs that stand in for letters.
WORD = re.compile(r"[^\W_](?:[\w@$*]*\w)?")
QUOTES = "\"'“”„‘’‚«»‹›"
#: So many toxic documents use a term, and others are at most this share of
#: all that use it.
MIN_DOCUMENTS, MAX_CLEAN_SHARE = 4, 0.1
#: A term's weight allows for so many other documents not seen, so rare terms count less.
DOUBT = 2
#: A stem has so many letters, begins so many terms, and others are at most this
#: share of its contexts.
MIN_STEM, STEM_TERMS, MAX_CLEAN_STEM_SHARE = 4, 4, 0.3
#: Marks a stem in the lexicon.
ANY_ENDING = "*"
#: Shorter terms must be spelled correctly.
MIN_FUZZY = 5
#: Words on either side of a match that may hold its quotation marks.
CONTEXT = 6
QUOTED_WEIGHT, MISSPELLED_WEIGHT = 0.2, 0.6
#: The lexicon is learned from at most so many labelled documents.
MAX_SAMPLE = 50_000
#: In texts well beyond this length a match counts less, as more arise by chance.
USUAL_CHARS = 150


class Lexicon:
    """A trie of terms and the Levenshtein automaton that walks it.

    A state is the set of trie nodes that the letters so far can have led to,
    each with its fewest edits (0 or 1). States and their transitions are made
    when first needed and remembered.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: dict[int, str] = {}
        self.stem: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term.removesuffix(ANY_ENDING):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            (self.stem if term.endswith(ANY_ENDING) else self.term)[node] = term
        self.start = self._closed({0: 0})
        self.next: dict[tuple, frozenset] = {}

    def _closed(self, nodes: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving out one letter of a term."""
        for node in [node for node, edits in nodes.items() if edits == 0]:
            for child in self.children[node].values():
                nodes.setdefault(child, 1)
        return frozenset(nodes.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        nodes: dict[int, int] = {}
        for node, edits in state:
            child = self.children[node].get(letter)
            if child is not None:
                nodes[child] = min(edits, nodes.get(child, 1))
            if edits == 0:
                for other in (node, *self.children[node].values()):
                    nodes.setdefault(other, 1)
        return self._closed(nodes)

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` spells with the fewest edits, and their number.

        A stem needs an ending and correct spelling; it comes after an exactly
        spelled term and before a misspelled one.
        """
        state, stem = self.start, None
        for letter in word:
            stem = next((self.stem[node] for node, edits in state if edits == 0 and node in self.stem), stem)
            key = state, letter
            state = self.next.get(key)
            if state is None:
                if len(self.next) > 200_000:
                    self.next = {}
                state = self.next[key] = self._step(*key)
            if not state:
                break
        found = [(edits, self.term[node]) for node, edits in state if node in self.term and (edits == 0 or len(self.term[node]) >= MIN_FUZZY)]
        if stem and (0, word) not in found:
            return stem, 0
        return min(found)[::-1] if found else None


def learn_terms(rows: DataFrame) -> dict[str, float]:
    """Terms and their weights (0 to 1) from ``doc_id``, ``text`` and ``label``, over all rows.

    A context is the word before, and counts for the first document that has
    it. So neither copies of one text nor a text that repeats itself make their
    words look toxic.
    """
    kind = rows.schema["doc_id"].dataType.simpleString()

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict = {}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = [w.lower() for w in WORD.findall(text or "")]
                for pair in set(zip(words, ["", *words])):
                    first[pair] = min(doc_id, first.get(pair, doc_id))
            word, before = zip(*first) if first else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(word, pa.string()), pa.array(before, pa.string()), pa.array(first.values(), batch.column(0).type)], ["word", "before", "doc_id"])

    contexts = lambda label: rows.where(F.col("label") == label).select("doc_id", "text").mapInArrow(pairs, f"word string, before string, doc_id {kind}")
    documents = lambda found, name: found.groupBy("word", "before").agg(F.min("doc_id").alias("doc_id")).select(
        "word", "doc_id").distinct().groupBy("word").agg(F.count("*").alias(name))
    toxic = documents(contexts(1), "toxic").where(F.col("toxic") >= MIN_DOCUMENTS)
    # Toxic documents also hold ordinary words; other documents tell which.
    clean = documents(contexts(0).join(toxic.select("word"), "word", "left_semi"), "clean")
    terms = toxic.join(clean, "word", "left").fillna(0, ["clean"]).where(
        (F.col("clean") <= MAX_CLEAN_SHARE * (F.col("toxic") + F.col("clean"))) & (F.length("word") >= 3))
    return {r.word: r.toxic / (r.toxic + r.clean + DOUBT) for r in terms.collect()}


def learn_stems(rows: DataFrame, terms: dict[str, float]) -> dict[str, float]:
    """Stems that several terms share, with their weights, over all rows.

    They are weighed by contexts: the words before them, with the word itself.
    """
    begins = Counter(term[:k] for term in terms for k in range(MIN_STEM, len(term)))
    stems = {stem for stem, n in begins.items() if n >= STEM_TERMS}
    if not stems:
        return {}

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text, label in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words = [w.lower() for w in WORD.findall(text or "")]
                for word, before in set(zip(words, ["", *words])):
                    if word[:MIN_STEM] in fronts:
                        found.update((word[:k], word, before, label) for k in range(MIN_STEM, len(word)) if word[:k] in stems)
            columns = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["stem", "word", "before", "label"])

    fronts, kinds = {stem[:MIN_STEM] for stem in stems}, [pa.string()] * 3 + [pa.int32()]
    counts = rows.select("text", "label").mapInArrow(pairs, "stem string, word string, before string, label int").distinct().groupBy("stem").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
    good = {r.stem: r.toxic / (r.toxic + r.clean + DOUBT) for r in counts.where(F.col("clean") <= MAX_CLEAN_STEM_SHARE * (F.col("toxic") + F.col("clean"))).collect()}
    # The shortest stem stands for the longer ones that begin with it.
    return {stem + ANY_ENDING: weight for stem, weight in good.items() if not any(stem[:k] in good for k in range(MIN_STEM, len(stem)))}


def _quoted(text: str, words: list[re.Match], k: int) -> bool:
    """Whether word ``k`` stands between quotation marks within its context window."""
    before = text[words[max(0, k - CONTEXT)].start() - 1 if k > CONTEXT else 0:words[k].start()]
    after = text[words[k].end():words[min(len(words) - 1, k + CONTEXT)].end() + 1]
    # An apostrophe inside a word is no quotation mark.
    before, after = (re.sub(r"(?<=\w)['’](?=\w)", "", side) for side in (before, after))
    opened = re.search(rf"(?:^|[\s(])[{QUOTES}][^{QUOTES}]*$", before)
    return bool(opened and re.search(rf"^[^{QUOTES}]*[{QUOTES}](?:\W|$)", after))


def matches(text: str, terms: dict[str, float], lexicon: Lexicon, known: dict) -> list[dict]:
    """Every lexicon match: offsets, the term meant, edits, whether quoted, and its weight."""
    found, words, spellings = [], None, set(WORD.findall(text))
    if len(known) > 250_000:
        known.clear()
    for key in spellings:
        if key not in known:
            known[key] = lexicon.match(key.lower())
    hits = {key for key in spellings if known[key] and terms[known[key][0]] > 0}
    for word in WORD.finditer(text) if hits else ():
        key = word[0]
        if key in hits:
            if words is None:
                words = list(WORD.finditer(text))
                place = {w.start(): i for i, w in enumerate(words)}
            term, edits = known[key]
            quoted = _quoted(text, words, place[word.start()])
            weight = terms[term] * (MISSPELLED_WEIGHT if edits else 1) * (QUOTED_WEIGHT if quoted else 1)
            found.append({"start": word.start(), "end": word.end(), "term": term, "edits": edits, "quoted": quoted, "weight": weight})
    return found


class Model(NamedTuple):
    """Terms with weights (0 for harmless words close to one), and slope and offset from a text's strength to its score."""

    terms: dict[str, float]
    slope: float
    offset: float


MATCHES = "array<struct<start:int,end:int,term:string,edits:int,quoted:boolean,weight:double>>"
_MATCH = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("term", pa.string()),
                             ("edits", pa.int32()), ("quoted", pa.bool_()), ("weight", pa.float64())]))


def toxic_matches(spark: SparkSession, text: Column | str, terms: dict[str, float]) -> Column:
    """The lexicon matches of each whole text; none for null."""
    shared = spark.sparkContext.broadcast(terms)

    @F.arrow_udf(MATCHES)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon, known = Lexicon(sorted(shared.value)), {}
        for texts in batches:
            yield pa.array([matches(text.as_py() or "", shared.value, lexicon, known) for text in texts], _MATCH)

    return find(text)


def strength(found: Column | str, text: Column | str) -> Column:
    """The summed weight of a text's matches against its length; from 5 on more adds nothing."""
    total = F.aggregate(found, F.lit(0.0), lambda total, m: total + m.weight)
    return F.least(F.lit(5.0), total / F.sqrt(1 + F.coalesce(F.length(text), F.lit(0)) / USUAL_CHARS))


def harmless_lookalikes(rows: DataFrame, terms: dict[str, float]) -> dict[str, float]:
    """Words one edit from a term that documents labelled 0 use, each with weight 0."""
    found = rows.where("label = 0").select("text", F.explode(toxic_matches(rows.sparkSession, "text", terms)).alias("m"))
    words = found.where("m.edits > 0").select(F.expr("lower(substring(text, m.start + 1, m.end - m.start))").alias("word")).distinct()
    return {r.word: 0.0 for r in words.collect()}


def fit(rows: DataFrame) -> Model:
    """Learn from ``doc_id``, ``text`` and ``label`` (0 or 1), over all rows.

    Without rows the lexicon is empty and every score one half.
    """
    terms = learn_terms(rows)
    terms = learn_stems(rows, terms) | terms
    terms = harmless_lookalikes(rows, terms) | terms
    # 101 strengths for either label.
    bins = rows.select("label", F.round(strength(toxic_matches(rows.sparkSession, "text", terms), "text") * 20).alias("twentieths")).groupBy(
        "label", "twentieths").agg(F.count("*").alias("n")).toPandas()
    return Model(terms, *fit_sigmoid(bins["twentieths"].to_numpy(float) / 20, bins["label"].to_numpy(float), bins["n"].to_numpy(float)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the matches it rests on.

    Learned from the labelled documents that are not held out.
    """
    model = fit(training_rows(spark, data_dir, "toxic", MAX_SAMPLE))
    docs = read(spark, data_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), "text", toxic_matches(spark, "text", model.terms).alias("matches"))
    chance = 1 / (1 + F.exp(-(F.lit(model.slope) * strength("matches", "text") + F.lit(model.offset))))
    return docs.withColumn("score", chance).select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "matches")
