"""Extract the main text of web pages, without what a site repeats on its pages.

Each page's element subtrees are hashed. Spark counts the different pages of a host that a
subtree stands on; subtrees found on several are its template and are deleted. Copies of a
page count once. Elements made for navigation, notices, adverts or comments go by their tag or
class, unless they hold the article.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from millrace.session import scratch_path

#: A subtree on at least this many different pages of a host, or on all of them, is template.
MIN_PAGES = 5

# HTML elements without content, elements whose text is never shown as prose, and elements
# that run on within a line of text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("script style noscript template head title nav footer aside form button select textarea iframe svg object menu dialog".split())
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold an author's own words; in an article they are never template.
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table thead tbody tr td th figure figcaption".split())
#: Elements that a following element of the same kind ends.
SELF_ENDING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Class names, ids and roles of elements beside the article.
UNWANTED = set(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice popup modal sidebar menu navbar nav "
    "breadcrumb breadcrumbs comment comments disqus share sharing social related newsletter subscribe signup login footer masthead "
    "navigation complementary contentinfo search".split()
)


class _Element:
    __slots__ = ("tag", "digest", "number", "silent", "article", "beside")

    def __init__(self, tag: str, number: int, silent: bool, article: bool, beside: frozenset[int]):
        self.tag, self.number, self.silent, self.article = tag, number, silent, article
        #: Numbers of the elements around it, itself included, with an unwanted name.
        self.beside = beside
        self.digest = blake2b(tag.encode(), digest_size=8)


class PageBlocks(HTMLParser):
    """Blocks of text in page order, each with the subtrees that hold it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", 0, False, False, frozenset())]
        self.marks: list[int | None] = [None]
        self.blocks: list[tuple[str, list[int], bool, frozenset[int]]] = []
        #: By tag, the unwanted names around each article, main element or main heading.
        self.around: dict[str, list[frozenset[int]]] = {"article": [], "h1": []}
        self.words: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            holders = [e.number for e in self.open[1:] if e.tag not in INLINE]
            self.blocks.append((text, holders, self.open[-1].article, self.open[-1].beside))

    def _pop(self) -> None:
        element = self.open.pop()
        digest = element.digest.digest()
        own = element.tag in ("html", "body", "article", "main") or element.article and element.tag in PROSE
        self.marks[element.number] = None if own else int.from_bytes(digest, "little", signed=True)
        self.open[-1].digest.update(digest)

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "br":
                self.words.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            # A block ends an open paragraph, with the inline elements left open in it.
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == "p" or self.open[depth].tag in SELF_ENDING.get(tag, ()):
                    while len(self.open) > depth:
                        self._pop()
                elif self.open[depth].tag not in INLINE:
                    break
        above = self.open[-1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split()
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        article = above.article or tag in ("article", "main")
        silent = above.silent or tag in SILENT or hidden or tag == "header" and not article
        unwanted = tag not in ("html", "body", "main", "article") and not UNWANTED.isdisjoint(names)
        silent = silent or unwanted and tag in INLINE
        beside = above.beside | {len(self.marks)} if unwanted else above.beside
        if tag in ("article", "main", "h1") and not silent:
            self.around["h1" if tag == "h1" else "article"].append(beside)
        self.open.append(_Element(tag, len(self.marks), silent, article, beside))
        self.marks.append(None)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                while len(self.open) > depth:
                    self._pop()
                return
            if tag in INLINE and self.open[depth].tag not in INLINE:
                return

    def handle_data(self, data):
        self.open[-1].digest.update(data.encode("utf-8", "replace"))
        if not self.open[-1].silent:
            self.words.append(data)

    def result(self) -> list[dict]:
        self._end_block()
        while len(self.open) > 1:
            self._pop()
        # An unwanted name counts for nothing on an element that holds the page's only article.
        found = self.around["article"] or self.around["h1"]
        needed = frozenset() if frozenset() in found else frozenset().union(*found)
        blocks = [(text, holders, article) for text, holders, article, beside in self.blocks if beside <= needed]
        articles = any(article for *_, article in blocks)
        return [
            {"text": text, "marks": [self.marks[i] for i in holders if self.marks[i] is not None]}
            for text, holders, article in blocks
            if article or not articles
        ]


def page_blocks(html: str | None) -> list[dict]:
    """Candidate blocks of the main text; an article or main element, if any, holds them all."""
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    return parser.result()


def _surroundings(blocks: list[dict]) -> list[dict]:
    """Each subtree of a page with a hash of the text around it; mark NULL stands for no subtree."""
    total, inside = 0, {None: 0}
    for block in blocks:
        value = int.from_bytes(blake2b(block["text"].encode("utf-8", "replace"), digest_size=8).digest(), "little")
        total += value
        for mark in set(block["marks"]):
            inside[mark] = inside.get(mark, 0) + value
    return [{"mark": mark, "around": (total - value) % 2**64 - 2**63} for mark, value in inside.items()]


def _parsed(pages: DataFrame, html_col: str, name: str, kind: str, result: Callable[[list[dict]], list[dict]]) -> DataFrame:
    """`pages` with `result` of each page's blocks in column `name` instead of the html."""
    others = [c for c in pages.columns if c != html_col]
    schema = pages.select(*others).schema.add(name, _type(kind))
    arrow_kind = to_arrow_type(schema[name].dataType)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([result(page_blocks(h.as_py())) for h in batch.column(html_col)], arrow_kind)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), found], [*others, name])

    return pages.mapInArrow(work, schema)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """`pages` without the html column and with the main text, one line per block.

    White space in a block, line breaks included, becomes one space. A page without text,
    NULL html included, gives an empty string. Pages with a NULL url form one host. Repeated
    rows are kept. Columns named like the text column are replaced.

    Pages are parsed twice, first for their subtrees and then for their text, so that no text
    is stored in between.
    """
    spark = pages.sparkSession
    path = scratch_path(spark, "webtext")
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    keyed = pages.select(*kept, html_col).withColumns({"page_host": host, "page_key": F.xxhash64(html_col)})
    # Stored versions of one address, and one text under several addresses, are one page.
    address = F.when(F.col(url_col).isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64(url_col))
    hashed = keyed.select("page_host", "page_key", address.alias("address"), html_col)
    _parsed(hashed, html_col, "page_subtrees", "array<struct<mark:bigint,around:bigint>>", _surroundings).write.parquet(f"{path}/subtrees")
    subtrees = spark.read.parquet(f"{path}/subtrees").select("page_host", "page_key", "address", F.inline("page_subtrees"))
    different = F.least(F.count_distinct("address"), F.count_distinct("around"))
    found = subtrees.groupBy("page_host", "mark").agg(different.alias("found"))
    hosts = found.filter("mark is null").select("page_host", F.greatest(F.lit(2), F.least(F.lit(MIN_PAGES), "found")).alias("enough"))
    template = found.filter("mark is not null").join(hosts, "page_host").filter("found >= enough").select("page_host", "mark")
    marks = subtrees.filter("mark is not null").select("page_host", "page_key", "mark")
    gone = marks.join(template, ["page_host", "mark"]).groupBy("page_host", "page_key").agg(F.collect_set("mark").alias("gone"))
    # Stored, its size is known, and Spark sends it to the pages if it is small.
    gone.write.parquet(f"{path}/gone")
    gone = spark.read.parquet(f"{path}/gone")
    blocks = _parsed(keyed, html_col, "page_blocks", "array<struct<text:string,marks:array<bigint>>>", list)
    left = F.filter("page_blocks", lambda b: F.col("gone").isNull() | ~F.arrays_overlap(b["marks"], F.col("gone")))
    return blocks.join(gone, ["page_host", "page_key"], "left").select(*kept, F.array_join(F.transform(left, lambda b: b["text"]), "\n").alias(text_col))


def _type(text: str):
    from pyspark.sql.types import DataType

    return DataType.fromDDL(text)
