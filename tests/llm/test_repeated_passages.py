from shopstar.llm.repeated_passages import drop_repeated_passages, units

PASSAGE = "This passage, made up for the test, runs on for a while. It has several parts; each is cut apart. " \
          "No part alone is long enough to go, but all of them together are more than long enough."


def test_units_cover_the_text():
    for text in ["", "a", "a. b\n\nc!  d", "\n\n", "no end", "é, ü. \n x"]:
        assert "".join(text[start:end] for start, end, _, _ in units(text)) == text


def test_later_copies_go(spark):
    rows = [(3, f"Start. {PASSAGE} End three."), (1, f"First words here. {PASSAGE}"), (2, f"Two {PASSAGE.upper()}\nThanks."), (4, "Thanks."),
            (5, f"Own text. {PASSAGE}"), (6, f"Once new here is a line that will be said {PASSAGE[::-1]}\n" * 2), (7, None), (8, ""), (9, PASSAGE), (None, PASSAGE)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, removed_at string")
    out = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    before = dict(rows)
    assert len(out) == len(rows)
    assert out[1].text == before[1] and out[None].text == PASSAGE and out[4].text == "Thanks."
    assert out[3].text == "Start. End three." and out[5].text == "Own text. " and out[9].text == ""
    assert out[7].text is None and out[8].text == ""
    assert out[6].text == before[6][:len(before[6]) // 2]
    # The first part runs on from other words, so only the rest repeats.
    assert out[2].text.endswith("Thanks.") and len(out[2].text) < 50
    for i, row in out.items():
        if before[i]:
            rest, at = "", 0
            for span in row.removed:
                rest, at = rest + before[i][at:span.start], span.end
            assert rest + before[i][at:] == row.text


def test_no_rows(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
