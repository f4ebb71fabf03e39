"""Models learned from documents: quality and language."""

import os

import numpy as np
import pytest

from shopstar.llm import language_id, quality_classifier
from shopstar.llm.labelled import held_out


def test_quality_scores_separate(spark):
    rows = [(i, f"note {i}: a careful report on rivers and rain", 1) for i in range(30)]
    rows += [(100 + i, f"{i} click here $$$ buy buy now", 0) for i in range(30)] + [(200, None, 0), (201, "", 0), (0, rows[0][1], 1)]
    model = quality_classifier.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    texts = spark.createDataFrame([(1, "a report on rain"), (2, "click here now $$$"), (3, None), (4, ""), (5, "rain " * 50_000)], "doc_id long, text string")
    found = {r.doc_id: r.s for r in texts.select("doc_id", quality_classifier.score(spark, "text", model).alias("s")).collect()}
    assert found[1] > 0.5 > found[2] and found[3] == found[4] and all(0 <= s <= 1 for s in found.values())


def test_quality_without_labels(spark):
    model = quality_classifier.fit(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert [r.s for r in spark.createDataFrame([("a",), (None,)], "text string").select(quality_classifier.score(spark, "text", model).alias("s")).collect()] == [0.5, 0.5]


def test_character_chances_sum_to_one():
    letters = language_id.letter_table()
    keys, counts = np.unique(language_id.grams("the theatre is there, other than that 7 thin threads", letters), return_counts=True)
    levels = language_id.kneser_ney(keys, counts)
    # All known characters and one that was never seen.
    characters = np.append(levels[0].keys, np.uint64(0xFFFF))
    for context in np.unique(keys >> np.uint64(16)):
        assert language_id.chance(levels, context << np.uint64(16) | characters).sum() == pytest.approx(1)


def test_languages_of_odd_texts(spark):
    rows = [(i, "the cat and the dog went over there", "en") for i in range(5)] + [(10 + i, "el gato y el perro se fueron por ahí", "es") for i in range(5)]
    rows += [(20, None, "en"), (21, "", "es"), (22, "the unknown", None), (0, rows[0][1], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    texts = spark.createDataFrame([(1, "THE DOG and cat"), (2, "el perro"), (3, None), (4, " 12 !"), (5, "the dog " * 50_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.identify(texts, model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "es", "und", "und", "en"]
    assert found[3].score == found[4].score == 0 and found[3].rejected and 0.5 < found[1].score <= 1
    unknown = language_id.identify(texts, language_id.fit(docs.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}


def test_model_keeps_every_sequence(spark):
    # Made-up text of a language with many letters, among many small languages.
    text = "".join(map(chr, np.random.default_rng(3).integers(0x4E00, 0x9000, 12_000)))
    rows = [(i, f"word {i}", f"l{i:03}") for i in range(300)] + [(300, text, "zz")]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    expected = np.unique(language_id.grams(text, language_id.letter_table()))
    assert len(model.languages) == 301 and np.array_equal(model.levels[model.languages.index("zz")][-1].keys, expected)


def test_every_text_sets_the_limit(spark):
    # Made-up texts: one language has two kinds, and the rarer kind comes late in any order.
    rows = [(i, "the cat and the dog " * (1 + i % 3) + "qxzj" * (i % 7), "en") for i in range(6_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    bits = language_id.cross_entropies([text for _, text, _ in rows], model.levels, language_id.letter_table())[:, 0]
    assert model.limits == [pytest.approx(np.median(bits) + language_id.DEVIATIONS * max(0.05, bits.std()), abs=1e-3)]


def test_held_out_documents_are_recognised(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("text rlike '[a-z]{3}' and lang is not null")
    languages = language_id.document_languages(spark, sf001).where("held_out").join(documents.select("doc_id", "lang"), "doc_id")
    right = languages.selectExpr("avg(cast(lang = lang_pred as int))").first()[0]
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).where(held_out())
    quality = quality_classifier.quality_scores(spark, sf001).join(labels, "doc_id").where("quality is not null")
    assert right > 0.95 and quality.selectExpr("avg(cast(quality = predicted as int))").first()[0] > 0.85
