import itertools

import pytest

from shopstar.llm.page_text import common_subsequence, extract_text, page_blocks

# Pages made up for these tests.
ARTICLE = """<html><head><title>Site</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="sidebar"><p>Offers</p></div>
<article><h1>Tea &amp; cake</h1><p>First  <b>bold</b>
 line.</p><script>var x = "<p>no</p>";</script><ul><li>one<li>two</ul>
<section class="comments"><p>Great!</p></section></article><footer>(c)</footer></body></html>"""


def plain(*lines):
    return "<body><div>Shop of tea</div>" + "".join(f"<p>{line}</p>" for line in lines) + "<div>Call us</div></body>"


@pytest.fixture(scope="module")
def texts(spark):
    rows = [
        (1, "http://a.example/x", ARTICLE, "old"), (2, "http://a.example/y", None, None), (3, None, "", "old"),
        (4, "http://b.example/t/1", plain("Green tea is fresh"), None), (5, "http://b.example/t/2", plain("Black tea", "is strong"), None),
        (5, "http://b.example/t/2", plain("Black tea", "is strong"), None), (6, "http://c.example/", plain("Alone"), None),
        (None, "http://[bad", plain("No id"), None), (7, "http://[bad", "a < b &lt;p&gt; <p", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(pages)
    assert found.columns == pages.columns
    return sorted((row.page_id or 0, row.text) for row in found.collect())


def test_article_without_boilerplate(texts):
    assert texts[1] == (1, "Tea & cake\nFirst bold line.\none\ntwo")


def test_template_is_what_near_pages_share(texts):
    assert [t for i, t in texts if i in (4, 5)] == ["Green tea is fresh"] + ["Black tea\nis strong"] * 2
    # A host's only page has nothing to be compared with.
    assert dict(texts)[6] == "Shop of tea\nAlone\nCall us"


def test_every_copy_in_a_run_loses_the_template(spark):
    rows = [(i, f"http://d.example/tea?from={i}", plain("Green tea")) for i in range(5)] + [(9, "http://d.example/tin", plain("Tins"))]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((row.page_id, row.text) for row in found) == [(i, "Green tea") for i in range(5)] + [(9, "Tins")]


def test_comparison_around_marked_articles(spark):
    page = "<main><div>Shop of tea</div><h1>{0}</h1><article><p>{0} is fresh</p><p>Enjoy!</p></article><div>Call us</div></main>"
    rows = [(i, f"http://e.example/{i}", page.format(tea)) for i, tea in enumerate(("Green tea", "Black tea", "White tea"))]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    # What near pages share goes, but not a line that the authors repeat.
    assert {row.text for row in found} == {f"{tea}\n{tea} is fresh\nEnjoy!" for tea in ("Green tea", "Black tea", "White tea")}


def test_odd_pages(texts):
    found = dict(texts)
    assert found[2] == found[3] == "" and found[0] == "Shop of tea\nNo id\nCall us" and found[7].startswith("a < b <p>")


@pytest.mark.parametrize(("html", "text"), [
    ('<p>one <span class="ad">buy <span>now</span> more</span> two', ["one two"]),
    ('<p class="ad">buy<h2>Heading</h2><p>text', ["Heading", "text"]),
    ('<p class="ad">buy <b>now<p>text', ["text"]),
    ('<p id="share-prices">Prices<p class="lead search-term">Term', ["Prices", "Term"]),
    ('<p class="share">Share<div id="search-form">Find</div><p class="related posts">More<p class="reader-comments">Hi<p>text', ["text"]),
    ("<ul><li class=ad>buy <i>now<li>one</ul>", ["one"]),
    ("<p>a <b>b<i>c</i></b> d<script>x</script> e", ["a bc d e"]),
])
def test_marked_elements(html, text):
    assert [block for block, _ in page_blocks(html)] == text


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_common_subsequence_is_longest():
    def longest(a, b):
        subsets = (c for n in range(len(a), 0, -1) for c in itertools.combinations(a, n))
        return next((len(c) for c in subsets if all(x in rest for rest in [iter(b)] for x in c)), 0)

    for a in itertools.product("ab", repeat=4):
        for b in itertools.product("abc", repeat=3):
            places = common_subsequence(a, b)
            rest = iter(b)
            assert places == sorted(set(places)) and all(a[i] in rest for i in places) and len(places) == longest(a, b)
