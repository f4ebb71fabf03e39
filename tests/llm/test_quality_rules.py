import numpy as np
import pytest

from shopstar.llm import quality_rules as rules


def slow_repeats(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


@pytest.mark.parametrize("text", ["", "a", "a b c", "a b c a b c", "a a a a", "x a b c y a b c z q", "a b a b a b"])
def test_repeat_words(text):
    assert rules.repeat_words(text.split()) == slow_repeats(text.split())


def test_duplicate_lines_need_a_word():
    assert rules.duplicate_lines("a\n\n\nb\na\n \n \na ") == 1


def test_distance_is_zero_for_equal_and_one_for_disjoint():
    p = np.array([0.5, 0.5, 0, 0])
    assert rules.distance(p, np.array([[0.5, 0.5, 0, 0], [0, 0, 0.5, 0.5]])).tolist() == [0, 1]


def test_verdicts(spark):
    # Made-up prose: common words between rarer ones.
    rng = np.random.default_rng(1)
    common, rare = ["the", "of", "and", "to"], [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}e" for i in range(600)]
    prose = lambda: " ".join(str(rng.choice(common if i % 2 else rare)) for i in range(120)) + "."
    rows = [(i, prose(), "en", "x") for i in range(60)]
    odd = {100: None, 101: "", 102: "too short", 103: " ".join(f"{w}$$$%%%" for w in rare[:120]), 104: "again and again " * 60, 105: prose()}
    rows += [(i, text, None, "x") for i, text in odd.items()] + [(105, odd[105], None, "x")]
    out = rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")).collect()
    assert len(out) == len(rows) and {r.kept for r in out} == {"x"}
    kept = {r.doc_id: r.rules.kept for r in out}
    assert all(kept[i] for i in range(60)) and kept[105]
    assert not any(kept[i] for i in range(100, 105))
    failed = {r.doc_id: r.rules.base_failed for r in out}
    assert failed[100] and failed[102] and failed[104] and not failed[103]


def test_texts_of_a_rare_language_are_kept(spark):
    # Made-up texts: much English and two short ones from a list of Arabic words.
    rng = np.random.default_rng(2)
    english = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}e" for i in range(600)]
    arabic = ("في من على إلى هذا كان البيت المدينة الكتاب الولد النهر السماء الشمس القمر الطريق "
              "المدرسة الصباح المساء الماء الخبز الشجرة البحر الجبل الباب النافذة السوق الصديق اللغة الحديقة الزهرة").split()
    rows = [(i, " ".join(rng.choice(english, 8_000)), "en") for i in range(20)]
    rows += [(100 + i, " ".join(rng.permutation(arabic * 2)), "ar") for i in range(2)]
    rows += [(200, " ".join(f"{w}$$$%%%" for w in english[:120]), "ar")]
    judged = {r.doc_id: r.rules for r in rules.judge(spark.createDataFrame(rows[:-1], "doc_id long, text string, lang string")).collect()}
    assert len(judged) == 22 and all(r.kept for r in judged.values())
    # Noise under a rare language's name stays noise, and a language may have no words.
    references = rules.language_references(spark.createDataFrame([*rows[:-1], (300, "", "xx")], "doc_id long, text string, lang string"))
    assert not rules.judge(spark.createDataFrame(rows[-1:], "doc_id long, text string, lang string"), references).first().rules.kept


def test_no_rows(spark):
    assert rules.judge(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_references_do_not_depend_on_batches(spark):
    # Made-up texts; the common word of each is rare in most others.
    rows = [(i, " ".join([f"Often{i % 10},"] * (i % 7) + [f"x{i}y{k}" for k in range(30)] + ["and"] * 3), "en" if i % 3 else "de") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = [rules.language_references(docs.repartition(parts)).widespread for parts in (1, 23)]
    assert found[0] == found[1]
    for reference in found[0]:
        words = [word.lower().rstrip(",") for _, text, lang in rows if lang == reference["lang"] for word in text.split()]
        assert reference["words"] == {w: words.count(w) / len(words) for w in set(words) if words.count(w) >= rules.COMMON_SHARE * len(words)}
        assert len(reference["words"]) > 5
