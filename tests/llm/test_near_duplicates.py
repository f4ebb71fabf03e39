import numpy as np
import pytest

from shopstar.llm import near_duplicates
from shopstar.llm.near_duplicates import Shingler, estimate, links_across, near_duplicate_groups, registers, spanning_pairs


def slow_groups(rows, width):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_same_groups_as_all_pairs(spark, width):
    rng = np.random.default_rng(3)
    rows, n = [], 0
    for family in range(12):
        # Chains of edits: far ends are linked only through the middle.
        words = [f"f{family}w{k}" for k in range(int(rng.integers(30, 90)))]
        for _ in range(12):
            rows.append((n, " ".join(words)))
            n += 1
            words[int(rng.integers(len(words)))] = f"e{n}"
    rows += [(500, None), (501, ""), (502, " \n "), (503, "one"), (504, "ONE"), (505, "É x"), (506, "é x"), (507, rows[0][1].upper()), (508, "long " * 20000)]
    order = rng.permutation(len(rows))
    docs = spark.createDataFrame([(rows[i][0], rows[i][1], "x") for i in order], "doc_id long, text string, component_id string")
    out = near_duplicate_groups(docs, width=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == slow_groups(rows, width)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_odd_rows(spark):
    same = "a b c d e f g"
    docs = spark.createDataFrame([(None, same), (1, same), (1, same), (2, same)], "doc_id long, text string")
    out = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()), key=repr)
    assert out[1:] == [(1, 1, True), (1, 1, True), (2, 1, False)] and out[0][0] == 0 and out[0][2]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_registers_merge_and_estimate():
    shingles = Shingler(1)
    a, b = shingles(b" ".join(b"w%d" % i for i in range(900))), shingles(b" ".join(b"w%d" % i for i in range(100, 1000)))
    assert (registers(np.union1d(a, b)) == np.maximum(registers(a), registers(b))).all()
    x, y = registers(a), registers(b)
    guess = estimate(np.array([(x > y).sum()]), np.array([(x < y).sum()]), np.array([900]), np.array([900]))[0]
    assert abs(guess - 0.8) < 0.08


def joined(n, pairs):
    group = np.arange(n)
    for a, b in pairs:
        group[group == group[b]] = group[a]
    return {tuple(np.nonzero(group == g)[0]) for g in group}


def test_few_pairs_connect_what_all_do():
    rng = np.random.default_rng(5)
    for share in (0.0, 0.03, 0.1, 1.0):
        near = rng.random((40, 30)) < share
        rows, columns = spanning_pairs(near)
        assert near[rows, columns].all() and len(rows) < 70
        assert joined(70, zip(rows, columns + 40)) == joined(70, [(a, b + 40) for a, b in zip(*np.nonzero(near))])


def test_links_between_parts():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 12, 12)).astype(np.uint64) for _ in range(40)]
    component, first = np.arange(40) // 2, np.arange(40) < 25
    own = [(i, i + 1) for i in range(0, 40, 2)]
    for second in (first, ~first):
        linked = [(a, b) for a in np.nonzero(first)[0] for b in np.nonzero(second)[0]
                  if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
        found = links_across(sets, component, first, second, 80)
        assert len(found) < 20 and joined(40, own + found) == joined(40, own + linked)


def test_large_group_below_the_threshold(spark, monkeypatch):
    # Made-up texts that share three quarters of their words: nearly all pairs are close, few are linked.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 5_000)
    rows = [(i, " ".join([f"w{k}" for k in range(85)] + [f"t{i}x{k}" for k in range(14)])) for i in range(300)]
    rows += [(1000 + i, rows[i][1] + " more") for i in range(0, 300, 50)]
    made, put = {}, near_duplicates.ScratchTables.put

    def counted(self, df, name):
        table = put(self, df, name)
        made[name] = table.count()
        return table

    monkeypatch.setattr(near_duplicates.ScratchTables, "put", counted)
    out = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=1).collect()}
    assert out == {i: i - 1000 if i >= 1000 else i for i, _ in rows}
    assert max(made["candidates-all"], made["links-all"]) < near_duplicates.BANDS * len(rows)
