"""Main text of web pages, by removing what a site repeats on its pages.

Where a page marks its article, only the text in it counts. Menus, footers and
notices are the same on many pages of a host, while what a page is about is not. Every container element's subtree is hashed, and Spark
counts on how many different pages of a host each hash occurs. Subtrees that
recur are the site's template and are deleted. Containers whose tag, role or
class says that they are furniture go too, since a host with few pages shows
no repetition. An article element and the text blocks in it are never taken for
template, so passages that articles share stay. Sections inside an article are
template only if a large share of the host's pages hold them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64

from drivewatch.session import cut_lineage
from drivewatch.sources.files import read_table

RECURRING_PAGES = 5
# Template subtrees are on at least this share of a host's different pages.
RECURRING_SHARE = 0.001
RECURRING_SHARE_IN_ARTICLES = 0.5
MOST_BROADCAST = 1_000_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
FORMULA = frozenset("math semantics mrow mi mn mo ms mtext mstyle msup msub msubsup mfrac msqrt mroot mover munder munderover mtable mtr mtd annotation annotation-xml".split())
WITHIN_LINES = INLINE | FORMULA
UNSEEN = frozenset("head script style noscript template svg annotation annotation-xml iframe object canvas audio video".split())
FURNITURE = frozenset("nav footer aside form button select textarea dialog menu".split())
CONTENT = frozenset("ul ol dl table details figure".split())
CONTAINERS = frozenset("div section header center".split()) | FURNITURE | CONTENT
MAIN = frozenset(("article", "main"))
# A new one of these ends an open one of the same kind.
SELF_CLOSING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form alert alertdialog dialog".split())
# Whole class names, or ids of containers, that say what an element is for; an underscore counts as a hyphen.
FURNITURE_NAMES = frozenset(
    """
    ad ads advert adverts advertisement advertisements adsense ad-banner ad-container sponsor sponsored promo
    banner cookie cookies cookie-banner cookie-notice cookie-consent consent gdpr notice notices
    menu main-menu nav navbar navigation main-nav site-nav breadcrumb breadcrumbs sidebar side-bar
    footer site-footer page-footer masthead site-header page-header
    comment comments comment-list comments-area comment-section disqus disqus-thread respond replies reply
    share sharing share-buttons social social-links social-media related related-posts related-articles
    newsletter subscribe signup popup modal login
    """.split()
)


def _is_named_furniture(tag: str, inside_main: bool, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role names an element as furniture.

    Ids of headings and text blocks, and of sections in articles, are often
    made from their titles. Text blocks in an article are part of it, whatever
    their class.
    """
    for name, value in attrs:
        if name == "role" and value in FURNITURE_ROLES:
            return True
        is_container = tag in CONTAINERS or tag in MAIN
        if name == "class" and inside_main <= is_container or name == "id" and is_container and not inside_main:
            if not FURNITURE_NAMES.isdisjoint((value or "").lower().replace("_", "-").split()):
                return True
    return False


class _Element:
    __slots__ = ("tag", "digest", "first", "inside_main", "furniture", "inside_furniture")

    def __init__(self, tag: str, first: int, inside_main: bool, furniture: bool, inside_furniture: bool) -> None:
        self.tag, self.first, self.inside_main, self.furniture = tag, first, inside_main, furniture
        self.inside_furniture = inside_furniture
        self.digest = xxh64(tag.encode())


class PageReader(HTMLParser):
    """Collects a page's text parts and its container subtrees.

    ``parts`` holds text in page order, with a space at the border of each
    block. ``subtrees`` holds ``(hash, first part, end part)``, where odd
    hashes are those of subtrees inside an article. ``cuts`` holds the
    part ranges that are furniture or not text at all, ``marked`` those of the
    article and main elements outside them, and ``identity`` the hash of the
    article, or of the whole page if none is marked.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self.cuts: list[tuple[int, int]] = []
        self.marked: dict[str, list[tuple[int, int]]] = {tag: [] for tag in MAIN}
        self.main, self.main_parts = xxh64(), 0
        self.open: list[_Element] = [_Element("", 0, False, False, False)]
        self.open_tags: Counter[str] = Counter()
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end()
        whole = self.main if self.main_parts else self.open[0].digest
        self.identity = int.from_bytes(whole.digest(), "big", signed=True)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in WITHIN_LINES:
            self.parts.append(" ")
            for closed in SELF_CLOSING.get(tag, ()):
                self._close_within_container(closed)
        if tag in VOID:
            return
        above = self.open[-1]
        furniture = tag in UNSEEN or tag in FURNITURE or (tag == "header" and not above.inside_main)
        if attrs and not furniture and tag != "body" and tag != "html":
            furniture = _is_named_furniture(tag, above.inside_main, attrs)
        inside_main = above.inside_main or tag in MAIN
        self.open.append(_Element(tag, len(self.parts), inside_main, furniture, furniture or above.inside_furniture))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in WITHIN_LINES:
            self.parts.append(" ")
        if self.open_tags[tag]:
            while self.open[-1].tag != tag:
                self._end()
            self._end()

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        self.open[-1].digest.update(data.encode(errors="replace"))

    def _close_within_container(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                while len(self.open) > i:
                    self._end()
                return
            if self.open[i].tag in CONTAINERS or self.open[i].tag in MAIN:
                return

    def _end(self) -> None:
        element, end = self.open.pop(), len(self.parts)
        self.open_tags[element.tag] -= 1
        digest = element.digest.digest()
        self.open[-1].digest.update(digest)
        if element.tag in MAIN:
            self.main.update(digest)
            self.main_parts += 1
            if not element.inside_furniture:
                self.marked[element.tag].append((element.first, end))
        if element.tag in CONTAINERS and not (element.inside_main and element.tag in CONTENT):
            key = int.from_bytes(digest, "big", signed=True) & ~1 | element.inside_main
            self.subtrees.append((key, element.first, end))
        if element.furniture:
            self.cuts.append((element.first, end))

    def _outside_article(self) -> Iterator[tuple[int, int]]:
        """The part ranges outside the marked articles, or else outside the main element; none if neither is marked."""
        inside = sorted(self.marked["article"] or self.marked["main"])
        at = 0
        for first, end in inside:
            if first > at:
                yield at, first
            at = max(at, end)
        if inside:
            yield at, len(self.parts)

    def text(self, is_template: Collection[int]) -> str:
        """The article's text without furniture and template subtrees, white space reduced to single spaces."""
        cuts = [*self.cuts, *self._outside_article()]
        cuts += [(first, end) for digest, first, end in self.subtrees if digest in is_template]
        kept, at = [], 0
        for first, end in sorted(cuts):
            if first > at:
                kept += self.parts[at:first]
            at = max(at, end)
        return " ".join("".join(kept + self.parts[at:]).split())


def host_of(url: Column) -> Column:
    """The host of ``url`` in lower case, or an empty string."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def page_subtrees(pages: DataFrame) -> DataFrame:
    """``(row, host, subtree, page)``: the container subtrees of ``pages(row, host, html)`` and what each page is known by.

    Each page has one more row, with a null subtree, so that pages without containers count too.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, host, html in zip(*batch.columns):
                page = PageReader(html.as_py() or "")
                rows += [(row.as_py(), host.as_py(), digest, page.identity) for digest in {None, *(s[0] for s in page.subtrees)}]
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["row", "host", "subtree", "page"])

    return pages.mapInArrow(run, "row long, host string, subtree long, page long")


def site_templates(subtrees: DataFrame, recurring_pages: int = RECURRING_PAGES) -> DataFrame:
    """``(host, subtree)`` of the subtrees that recur on a host's different pages.

    They are on at least ``recurring_pages`` pages and on a share of all, which
    is larger for subtrees inside articles: a few articles of many may quote
    the same passage. Pages with the same article count as one, so an article
    published several times under one host does not become template.
    """
    seen = subtrees.select("host", "subtree", "page").distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n"))
    recurring = cut_lineage(seen.where(F.col("subtree").isNull() | (F.col("n") >= recurring_pages)))
    hosts = recurring.where(F.col("subtree").isNull()).select("host", F.col("n").alias("pages"))
    share = F.when(F.col("subtree").bitwiseAND(F.lit(1)) == 1, RECURRING_SHARE_IN_ARTICLES).otherwise(RECURRING_SHARE)
    found = recurring.where(F.col("subtree").isNotNull()).join(hosts, "host")
    return found.where(F.col("n") >= share * F.col("pages")).select("host", "subtree")


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    recurring_pages: int = RECURRING_PAGES,
    most_broadcast: int = MOST_BROADCAST,
) -> DataFrame:
    """``id, url, text`` per row of ``pages``.

    Character references are decoded, and white space between and within
    blocks is one space. Null and empty pages have an empty text. Pages
    without a host in their URL share a nameless one. Repeated rows are kept,
    other columns are ignored, and an empty table gives no rows.

    Up to ``most_broadcast`` template subtrees are sent to all tasks; beyond
    that, each page is joined with those it holds.
    """
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(url_column).alias("url"),
        host_of(F.col(url_column)).alias("host"), F.col(html_column).alias("html"),
    )
    subtrees = page_subtrees(rows.select("row", "host", "html"))
    templates = cut_lineage(site_templates(subtrees, recurring_pages))
    none = F.lit(None).cast("array<long>")
    if templates.count() <= most_broadcast:
        by_host: dict[str, set[int]] = {}
        for host, subtree in templates.toLocalIterator():
            by_host.setdefault(host, set()).add(subtree)
        shared = pages.sparkSession.sparkContext.broadcast(by_host)
        rows = rows.withColumn("templates", none)
    else:
        shared = None
        # Pages are joined by their row number, so they must be numbered only once.
        rows = cut_lineage(rows)
        held = page_subtrees(rows.select("row", "host", "html")).join(templates, ["host", "subtree"]).groupBy("row").agg(F.collect_set("subtree").alias("templates"))
        rows = rows.join(held, "row", "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for host, html, templates in zip(*map(batch.column, ("host", "html", "templates"))):
                found = shared.value.get(host.as_py(), ()) if shared else set(templates.as_py() or ())
                texts.append(PageReader(html.as_py() or "").text(found))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    return rows.select("id", "url", "host", "html", "templates").mapInArrow(
        run, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string"
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
