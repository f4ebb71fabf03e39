import re

import pytest

from shopstar.llm import decontamination
from shopstar.llm.decontamination import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def slow(docs, items, width=13):
    windows = {}
    split = lambda text: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - width + 1) if words and item else 0):
            windows.setdefault(tuple(words[i:i + width]), set()).add(item)
    out = {}
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= of
        out[doc_id] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return out


@pytest.mark.parametrize("broadcast", [decontamination.BROADCAST_WINDOWS, 0])
def test_same_as_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast)
    passage = " ".join(f"word{i % 17}" for i in range(30))
    items = [("a", passage), ("b", "short item"), ("c", None), ("d", "!!"), (None, "lost"), ("e", passage), ("f", "x x x x"), ("g", "É tude")]
    docs = [(1, f"before {passage} after"), (2, "SHORT, item! short item"), (3, None), (4, ""), (5, "?!"), (6, "x x x x x x"), (7, "é tude É-tude"),
            (8, passage.upper() + " pad" * 900), (9, " ".join(passage.split()[3:15])), (10, "item short"), (11, f"{passage} {passage}")]
    out = contamination(spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, items string"),
                        spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in out} == slow(docs, items)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{key} long, text string") for key in ("doc_id", "item_id"))
    assert contamination(docs.limit(0), items).collect() == []
    assert [r.n_hit for r in contamination(docs, items.limit(0)).collect()] == [0]
