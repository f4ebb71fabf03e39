"""Main text of web pages, by structure and by comparison with the nearest page.

A page is cut into blocks. Each page is aligned with the pages whose URL paths
come next to its own on the same host, by longest common subsequence of blocks,
and what they share is the site's template and goes. Markup has the last word
where it is clear: blocks that it names as boilerplate (menus, adverts,
comments) go and those in a marked article stay, as an author may repeat a line.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.tables import read, unused_name
from shopstar.session import ScratchTables

INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements without an end tag, and those whose end tag is often left out.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
#: Elements that are never main text; a header only outside an article.
DROPPED = frozenset("head nav footer aside form script style noscript template iframe button select textarea svg object dialog menu".split())
#: Elements that leave no trace in the line around them.
UNSEEN = frozenset("script style template noscript".split())
#: Elements that may stand in a paragraph; the start of any other ends it.
IN_PARAGRAPH = INLINE | VOID - {"hr"} | UNSEEN | frozenset("iframe button select textarea svg object".split())
#: Words in a class, id or role that mark boilerplate.
MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments commentlist complementary contentinfo "
                  "cookie cookies consent disqus footer menu modal nav navbar navigation newsletter popup promo replies "
                  "sharing sidebar sponsored subscribe widget".split())
#: Words that may also name what a text is about, as in "share-prices": they mark
#: boilerplate alone or with words of layout.
DOUBTFUL = frozenset("notice related search share social".split())
LAYOUT = frozenset("area articles bar block bottom box button buttons container field form global header icons inner input item items left "
                   "link links list main media page panel post posts primary results right secondary section site stories top wrap wrapper".split())


class Blocks(HTMLParser):
    """Collect a page's blocks as (text, level): 2 in an article, 1 in the main part, 0 elsewhere."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int]] = []
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]
        self.text: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.found.append((text, self.open[-1][2]))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE or tag in VOID:
            if tag not in INLINE:
                self.flush()
            elif tag == "br":
                self.text.append(" ")
            # Within boilerplate, inline elements count too, so that an end tag closes its own.
            if tag in VOID or not (self.open[-1][1] or self._marked(attrs)):
                return
        elif tag not in UNSEEN:
            self.flush()
        block = next(k for k in reversed(range(len(self.open))) if self.open[k][0] not in INLINE)
        if self.open[block][0] == "p" and tag not in IN_PARAGRAPH or tag in LOOSE and self.open[block][0] == tag:
            del self.open[block:]
        _, dropped, level = self.open[-1]
        if tag == "body":
            dropped = False
        else:
            dropped = dropped or tag in DROPPED or self._marked(attrs) or tag == "header" and level < 2
        level = max(level, 2 if tag == "article" else 1 if tag == "main" or ("role", "main") in attrs else 0)
        self.open.append((tag, dropped, level))

    def _marked(self, attrs: list) -> bool:
        def marks(word: str) -> bool:
            parts = set(re.findall("[a-z]+", word))
            return not MARKS.isdisjoint(parts) or not DOUBTFUL.isdisjoint(parts) and parts <= DOUBTFUL | LAYOUT

        return any(name == "hidden" or name in ("class", "id", "role") and any(map(marks, (value or "").lower().split())) for name, value in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE | UNSEEN:
            self.flush()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            # A stray end tag closes nothing beyond the element it stands in.
            if self.open[k][0] not in LOOSE and tag in LOOSE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, int]]:
    """The blocks that markup doesn't name as boilerplate, of the highest level the page has.

    An article comes with the rest of the main part around it, which may hold its heading.
    """
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    top = max((level for _, level in parser.found), default=0)
    return [block for block in parser.found if block[1] >= min(top, 1)]


def _row(a: Sequence, b: Sequence) -> list[int]:
    """Length of the longest common subsequence of ``a`` and every prefix of ``b``."""
    where: dict = {}
    for j, x in enumerate(b):
        where[x] = where.get(x, 0) | 1 << j
    full = ones = (1 << len(b)) - 1
    for x in a:
        hit = ones & where.get(x, 0)
        ones = (ones + hit | ones - hit) & full
    lengths = [0]
    for bit in reversed(f"{ones:0{len(b)}b}" if b else ""):
        lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def common_subsequence(a: Sequence, b: Sequence) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Rows are kept as the bits of one number, and halves are solved apart, so
    memory stays in proportion to the sequences.
    """
    if not a or not b:
        return []
    if len(a) == 1:
        return [0] if a[0] in b else []
    half = len(a) // 2
    ahead, back = _row(a[:half], b), _row(a[half:][::-1], b[::-1])[::-1]
    cut = max(range(len(b) + 1), key=lambda j: ahead[j] + back[j])
    return common_subsequence(a[:half], b[:cut]) + [half + i for i in common_subsequence(a[half:], b[cut:])]


def template_blocks(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``template``: digests of the blocks that a page shares with its nearest pages.

    A page with the very same blocks is a copy and tells nothing, so the first
    page of each block list on a host is compared for all its copies. These are
    range partitioned by host, path and id, so a host of any size spreads over
    tasks; the pages at partition edges are joined to their neighbours across
    it.
    """
    scratch = ScratchTables(pages.sparkSession, "pages")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                blocks = page_blocks(html)
                if blocks:
                    try:
                        parts = urlsplit(url)
                    except ValueError:
                        continue
                    digests = [_digest(text) for text, _ in blocks]
                    content = hashlib.blake2b(repr(digests).encode(), digest_size=16).digest()
                    rows.append((page_id, parts.netloc.lower(), parts.path, content, digests))
            columns = zip(*rows) if rows else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                batch.column(0).type, pa.string(), pa.string(), pa.binary(), pa.list_(pa.int64())), strict=True)], ["page_id", "host", "path", "content", "blocks"])

    kind = pages.schema["page_id"].dataType.simpleString()
    known = pages.select("page_id", "url", "html").where("page_id is not null and url is not null and html is not null")
    order = ["host", "path", "page_id"]
    described = scratch.put(known.mapInArrow(describe, f"page_id {kind}, host string, path string, content binary, blocks array<bigint>"), "described")
    distinct = described.groupBy("host", "content").agg(F.min(F.struct("path", "page_id", "blocks")).alias("first")).select("host", "content", "first.*")
    placed = scratch.put(distinct.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "placed")
    # One row per partition: its first and last page.
    page = F.struct(*order, "blocks")
    edges = Window.orderBy("part")
    edges = placed.groupBy("part").agg(F.min(page).alias("first"), F.max(page).alias("last")).select(
        "part", F.lag("last").over(edges).alias("page_before"), F.lead("first").over(edges).alias("page_after"))
    within = Window.partitionBy("part").orderBy(*order)
    near = placed.withColumns({"before": F.lag(page).over(within), "after": F.lead(page).over(within)}).join(F.broadcast(edges), "part")
    of_host = lambda p: F.when(p.host == F.col("host"), p.blocks)
    near = near.select("host", "content", "blocks", of_host(F.coalesce("before", "page_before")).alias("before"), of_host(F.coalesce("after", "page_after")).alias("after"))

    @F.arrow_udf("array<bigint>")
    def shared(blocks: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        rows = zip(blocks.to_pylist(), before.to_pylist(), after.to_pylist(), strict=True)
        return pa.array([sorted({own[i] for other in others if other for i in common_subsequence(own, other)}) for own, *others in rows], pa.list_(pa.int64()))

    # Written, so that their real sizes decide how they are joined to the copies and to the pages.
    shares = scratch.put(near.select("host", "content", shared("blocks", "before", "after").alias("template")).where("size(template) > 0"), "shares")
    return scratch.put(described.join(shares, ["host", "content"]).select("page_id", "template").dropDuplicates(["page_id"]), "template")


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to pages: their main blocks in page order, one per line.

    Character references are decoded, and white space inside a block is one
    space. Null, empty and textless pages give an empty text; every row and
    column stays. ``page_id`` names one page.
    """
    @F.arrow_udf("string")
    def text(html: pa.Array, template: pa.Array) -> pa.Array:
        out = []
        for page, shared in zip(html, template.to_pylist(), strict=True):
            out.append("\n".join(b for b, level in page_blocks(page.as_py()) if level == 2 or not shared or _digest(b) not in shared))
        return pa.array(out, pa.string())

    page, shared = unused_name(pages, "_page"), unused_name(pages, "_template")
    template = template_blocks(pages).select(F.col("page_id").alias(page), F.col("template").alias(shared))
    return pages.join(template, F.col("page_id") == F.col(page), "left").withColumn("text", text("html", shared)).select(
        *(c for c in pages.columns if c != "text"), "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page."""
    return extract_text(read(spark, data_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
