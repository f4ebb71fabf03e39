import itertools
import random

import pytest

from shopstar.llm.toxicity import Lexicon, fit, learn_terms, matches, strength, toxic_matches

# Invented insults and filler words.
INSULTS = ["grumbolt", "snarfel", "wexling", "dratsock"]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    terms = ["abcab", "bacca", "ccabb"]
    lexicon = Lexicon(terms)
    for length in range(4, 7):
        for word in map("".join, itertools.product("abc", repeat=length)):
            least = min(edits(word, term) for term in terms)
            found = lexicon.match(word)
            assert (found is None) == (least > 1) and (found is None or found[1] == least == edits(word, found[0]))


def test_stems_need_an_ending():
    lexicon = Lexicon(["grum*", "grumbolt"])
    assert [lexicon.match(w) for w in ("grum", "grumxyz", "grumbolt", "agrum")] == [None, ("grum*", 0), ("grumbolt", 0), None]


def test_quotation_counts_less():
    terms = dict.fromkeys(INSULTS, 1.0)
    find = lambda text: matches(text, terms, Lexicon(INSULTS), {})
    plain, quoted = find("you grumbolt you"), find('she wrote "you grumbolt you" there')
    assert not plain[0]["quoted"] and quoted[0]["quoted"] and quoted[0]["weight"] < plain[0]["weight"]
    assert find("she wrote \"I don't like you grumbolt\" there")[0]["quoted"] and not find("I don't like you grumbolt, it's true")[0]["quoted"]
    assert find("grumbollt")[0]["edits"] == 1 and find("gr") == []


@pytest.fixture(scope="module")
def rows(spark):
    toxic = [(i, f"word{i} {INSULTS[i % 4]} other{i} {INSULTS[(i + 1) % 4]} end{i}", 1) for i in range(40)]
    clean = [(100 + i, f"word{i} quiet other{i} friendly end{i}", 0) for i in range(40)]
    return spark.createDataFrame(toxic + clean + [(200, None, 0), (201, "", 1), (0, toxic[0][1], 1)], "doc_id long, text string, label int")


def test_learned_terms_separate(spark, rows):
    model = fit(rows)
    assert set(INSULTS) <= set(model.terms) and "quiet" not in model.terms
    texts = spark.createDataFrame([(1, "new grumbolt text snarfel"), (2, "new friendly text"), (3, None), (4, "")], "doc_id long, text string")
    found = {r.doc_id: r.s for r in texts.select("doc_id", strength(toxic_matches(spark, "text", model.terms), "text").alias("s")).collect()}
    assert found[1] > 1 and found[2] == found[3] == found[4] == 0


def test_every_qualifying_term_is_learned(spark):
    # Invented words, in another order in each document.
    words = [f"insult{i}" for i in range(6_000)]
    texts = [(i, " ".join(random.Random(i).sample(words, len(words))), 1) for i in range(8)]
    assert set(learn_terms(spark.createDataFrame(texts, "doc_id long, text string, label int"))) == set(words)


def test_nothing_to_learn_from(rows):
    model = fit(rows.limit(0))
    assert model.terms == {} and model.offset == 0
