"""Main text of web pages: what is left once the template of a site is removed.

Menus, banners and footers come from a site's template, so they return on many
of its pages, while an article is on one.  Every element outside the article is
reduced to a hash of its tags, names and text; menus may change their entries,
so the texts of links are left out.  Spark counts on how many different pages of
a host each hash occurs, and the elements that recur are deleted with all they
hold.  Elements that say what they are (``nav``, ``form``, ``class="ad"``) go
also where a host has too few pages to tell.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.common import stored
from cellcast.llm.url_rules import url_host

# An element belongs to the template if so many different pages of the host have it, and such a share of them.
MIN_PAGES = 3
MIN_SHARE = 0.05
PARTS = 8  # of a key in the joins of elements and pages with templates

WHITE = re.compile(r"[\x20\x09-\x0D]+")
# A tag that the page's end cuts off is no text.
UNFINISHED = re.compile(r"</?[a-zA-Z]")
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose content is never shown as text.
SILENT = frozenset("head script style title noscript template svg iframe object audio video canvas select textarea button".split())
ARTICLE = frozenset(["article", "main"])
ROOT = frozenset(["html", "body"])
# Elements and roles that are no part of an article; a header is one only outside.
ASIDE = frozenset("nav footer aside form dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
# Names that sites give to such elements.
NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer form login "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar "
    "social sponsored subscribe widget".split()
)
# An element of the second set ends an open one of the first.
ENDED_BY = {"li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
            "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}
SCOPE = frozenset("ul ol dl table article main body html".split())


def _named(names: str) -> bool:
    """Whether a class or id names something beside the article: ``ad``, ``cookie-bar``, ``site-footer``."""
    for name in names.lower().split():
        first, *_, last = re.split(r"[-_]+", name) * 2
        if name in NAMES or first in NAMES or (last in NAMES and first not in ("no", "with", "without", "has")):
            return True
    return False


class PageElements(HTMLParser):
    """Blocks of text of one page, and the elements that hold them.

    ``found`` lists (hash, first block, end, declared) of each element that may be
    deleted.  Missing end tags are added where the next element or the end of
    the page needs them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.found: list[tuple[int, int, int, bool]] = []
        self.run: list[str] = []
        # tag, hash, last child's hash, first block, declared
        self.open: list[list] = []
        self.count: dict[str, int] = {}
        self.silent = self.articles = 0

    def end_block(self) -> None:
        if self.run:
            text = WHITE.sub(" ", "".join(self.run)).strip(" ")
            self.run.clear()
            if text:
                self.blocks.append(text)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if tag not in VOID and self.count.get("p"):
                self.end_element("p", SCOPE)
            if tag in ENDED_BY:
                for other in ENDED_BY[tag]:
                    self.end_element(other, SCOPE)
        if tag == "body":
            self.end_element("head", frozenset())
        if tag in VOID:
            return
        values = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        names = f"{values.get('class', '')} {values.get('id', '')}"
        declared = tag not in ROOT and (
            tag in ASIDE or "hidden" in values or values.get("role") in ROLES or tag != "main" and _named(names)
            or not self.articles and (tag == "header" or "header" in names.lower().split())
        )
        if declared and tag in INLINE:
            self.end_block()
        shared = tag in INLINE and self.open
        digest = self.open[-1][1] if shared else xxhash.xxh64(f"{tag} {names}")
        self.open.append([tag, digest, 0, len(self.blocks), declared])
        self.count[tag] = self.count.get(tag, 0) + 1
        self.silent += tag in SILENT
        self.articles += tag in ARTICLE

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.end_element(tag, frozenset() if tag in SCOPE else SCOPE)

    def end_element(self, tag: str, scope: frozenset[str]) -> None:
        """End the innermost open ``tag`` and all within it, unless an element of ``scope`` lies between."""
        if not self.count.get(tag):
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                while len(self.open) > at:
                    self.leave()
                return
            if self.open[at][0] in scope:
                return

    def leave(self) -> None:
        tag, digest, _, first, declared = self.open.pop()
        self.count[tag] -= 1
        self.silent -= tag in SILENT
        self.articles -= tag in ARTICLE
        if declared or tag not in INLINE:
            self.end_block()
        value = digest.intdigest() - (1 << 63)
        if self.open and tag not in INLINE:
            parent = self.open[-1]
            if value != parent[2]:  # equal neighbours, like the entries of a menu, count once
                parent[1].update(value.to_bytes(8, "little", signed=True))
                parent[2] = value
        template = not self.articles and tag not in ROOT | ARTICLE | INLINE
        if len(self.blocks) > first and (declared or template):
            self.found.append((value, first, len(self.blocks), declared))

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        self.run.append(data)
        if self.open and not self.count.get("a"):
            self.open[-1][1].update(data.encode())


def page_elements(html: str) -> PageElements:
    page = PageElements()
    page.feed(html)
    if UNFINISHED.match(page.rawdata):
        page.rawdata = ""
    page.close()
    while page.open:
        page.leave()
    page.end_block()
    return page


_ELEMENTS = "page long, hash array<long>, first array<int>, end array<int>"


def _elements(pages: pd.Series) -> pd.DataFrame:
    rows = []
    for html in pages:
        found = page_elements(html or "")
        hashes, firsts, ends, _ = zip(*found.found) if found.found else ((), (), (), ())
        rows.append((xxhash.xxh64_intdigest("\n".join(found.blocks)) - (1 << 63), hashes, firsts, ends))
    return pd.DataFrame(rows, columns=["page", "hash", "first", "end"])


def _main_text(pages: pd.Series, firsts: pd.Series, ends: pd.Series) -> pd.Series:
    """The blocks outside all declared elements and the given ranges, joined by a space."""
    texts = []
    for html, first, end in zip(pages, firsts, ends):
        page = page_elements(html or "")
        edges = np.zeros(len(page.blocks) + 1, dtype=np.int64)
        declared = [(a, b) for _, a, b, declared in page.found if declared]
        recurring = zip(first, end) if first is not None else ()
        for a, b in (*declared, *recurring):
            edges[a] += 1
            edges[b] -= 1
        texts.append(" ".join(b for b, depth in zip(page.blocks, np.cumsum(edges)) if not depth))
    return pd.Series(texts, dtype=object)


def site_templates(elements: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """(host, hash) of the elements that recur on a host, from rows of (host, page, hash).

    ``page`` is a hash of the page's text, so copies of a page count once and
    cannot turn an article into a template.
    """
    seen = elements.select("host", "page", "hash").distinct()
    sizes = seen.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    recurring = seen.groupBy("host", "hash").agg(F.count("*").alias("found")).where(F.col("found") >= min_pages)
    return recurring.join(sizes, "host").where(F.col("found") >= min_share * F.col("pages")).select("host", "hash")


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and its length ``n_chars`` in code points.

    Blocks are joined by one space, in page order; white space inside them is one
    space.  All other columns stay, but for input columns named like results.
    A null or empty page has an empty text.  Repeated rows and ids are separate
    pages, and pages without a host are only rid of declared elements.
    """
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    # Pages are parsed twice: their hashes are small to keep, their texts are not.
    content = F.xxhash64("html")
    hosted = pages.select(url_host(F.col("url")).alias("host"), content.alias("content"), "html").where("host <> ''")
    found = hosted.select("host", "content", F.pandas_udf(_elements, _ELEMENTS)("html").alias("found"))
    elements = stored(found.select("host", "content", "found.page", F.expr("inline(arrays_zip(found.hash, found.first, found.end))")), "page_elements")
    # A large host has very many elements, and a page may have very many copies: keys are dealt over parts.
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    templates = site_templates(elements, min_pages, min_share).select("*", parts)
    recurring = elements.withColumn("part", F.pmod("content", F.lit(PARTS)).cast("int")).join(templates, ["host", "hash", "part"])
    deleted = recurring.groupBy("host", "content").agg(F.collect_set(F.struct("first", "end")).alias("deleted")).select("*", parts)
    rows = pages.select(
        F.struct(*kept).alias("kept"), "html", url_host(F.col("url")).alias("host"), content.alias("content"),
        (F.monotonically_increasing_id() % PARTS).cast("int").alias("part"),
    ).join(deleted, ["host", "content", "part"], "left")
    text = F.pandas_udf(_main_text, "string")("html", "deleted.first", "deleted.end")
    return rows.select("kept.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
