"""Main text of web pages by site style trees.

Pages of one host share their template.  Merging their element trees shows for
each branch how many ways of presentation and how many contents it has: a
branch that looks and reads alike everywhere has low entropy and is template,
one that differs from page to page is content.  Element names and classes that
say what a branch is for (navigation, advert, comments, article) settle it
where the site has too few pages to tell.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcite.llm.batches import broadcast_if_small, slices, stored

#: Branches whose importance (0 to 1) is lower are left out, if at least so many different pages of the site have them.
LEAST_IMPORTANCE, LEAST_PAGES = 0.2, 5
#: Sites whose template branches are sent to all tasks, at most; a site has a few dozen.
BROADCAST_ROWS = 50_000

# Elements without text of their own, or that never hold the article.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
WITHOUT_TEXT = frozenset("head script style template iframe svg canvas audio video".split())
LEFT_OUT = frozenset(
    "head script style noscript template iframe svg nav header footer aside form button select textarea dialog menu object canvas audio video".split()
)
# Words that make up classes, ids and roles of branches that are not the article.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising sponsored sponsor promo banner cookie cookies consent notice notices nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar aside footer header masthead comment comments disqus reply replies share social related newsletter subscribe popup modal "
    "login search widget complementary contentinfo".split()
)
# Words that say where such a branch is, or how it is built.
PLACE_WORDS = frozenset("site bar list section container wrapper wrap inner box block area global top bottom left right".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup td th time tt u var wbr".split()
)
# Blocks of running text: parts of a branch, not branches of their own.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr blockquote pre figcaption hr".split())
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
BORDERS = frozenset("ul ol dl table article main section body html div".split())


# They hold the article, whatever their classes say of the page ("has-sidebar", "no-comments").
PAGE_PARTS = frozenset("html body main article".split())
HEADS_ARTICLE = frozenset("main article h1".split())


def _names_side(label: str) -> bool:
    """Whether a class, id or role names a side branch, as "ad", "cookie-notice" or "site-footer" do.

    One that has other words too ("post social-post") says too little;
    what the branch holds on the site's pages decides then.
    """
    words = re.findall("[^\\W\\d_]+", label.lower())
    named = set(words) - PLACE_WORDS
    return bool(named) and SIDE_WORDS.issuperset(named)


class Element:
    """An element with its style path: names and classes from the root down."""

    __slots__ = ("name", "path", "is_side", "parts")

    def __init__(self, name: str, path: str = "", is_side: bool = False):
        self.name, self.path, self.is_side, self.parts = name, path, is_side, []


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing elements that the page leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in CLOSES_PARAGRAPH:
            self._close(("p",))
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag])
        if tag in INLINE and tag not in ("td", "th"):
            if tag == "br":
                self.open[-1].parts.append(" ")
            return
        if tag in HEADS_ARTICLE:  # some sites wrap the whole page in a form
            for element in self.open:
                element.is_side &= element.name != "form"
        labels = [value for name, value in attrs if name in ("class", "id", "role") and value]
        is_side = tag in LEFT_OUT or tag not in PAGE_PARTS and any(map(_names_side, labels))
        element = Element(tag, f"{self.open[-1].path}/{tag}.{re.sub('[0-9]+', '', ' '.join(labels))}", is_side)
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def _close(self, names: tuple) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].name in names:
                del self.open[at:]
                return
            if self.open[at].name in BORDERS:
                return

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].name == tag:
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def parse(html: str) -> Element:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _articles(element: Element) -> list[Element]:
    """The outermost article or main elements that are not inside a side branch."""
    found = []
    for part in element.parts:
        if isinstance(part, Element) and not part.is_side:
            found += [part] if part.name in ("article", "main") else _articles(part)
    return found


def _has_title(element: Element) -> bool:
    """Whether a heading of the first order is in the element, outside its side branches."""
    return element.name == "h1" or any(_has_title(part) for part in element.parts if isinstance(part, Element) and not part.is_side)


def main_text(html: str, template: frozenset[str] = frozenset()) -> str:
    """Text of the page's article, without side branches and those whose style path is in ``template``.

    A page without an article element is read whole; of several articles the
    only one with a main heading is taken, as the others announce other pages.  White space inside a
    block becomes one blank, and blocks stand on lines of their own.
    """
    root = parse(html)
    blocks: list[list[str]] = [[]]

    def walk(element: Element) -> None:
        breaks = element.name not in INLINE
        if breaks:
            blocks.append([])
        for part in element.parts:
            if isinstance(part, str):
                blocks[-1].append(part)
            elif not part.is_side and part.path not in template:
                walk(part)
        if breaks:
            blocks.append([])
        else:
            blocks[-1].append(" ")

    articles = _articles(root) or [root]
    titled = [article for article in articles if _has_title(article)] if len(articles) > 1 else []
    for article in titled if len(titled) == 1 else articles:
        walk(article)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def branches(html: str) -> list[tuple[str, int, int]]:
    """Each style path of the page with hashes of its presentation (the parts' styles) and its content.

    Side branches are measured like others, but don't count as content of the branch they are in.
    """
    found: dict[str, list] = {}

    def walk(element: Element) -> str:
        styles, texts = [], []
        for part in element.parts:
            if isinstance(part, str):
                texts.append(part)
            elif part.is_side:
                if part.name not in WITHOUT_TEXT:
                    walk(part)
            else:
                texts.append(walk(part))
                if not styles or styles[-1] != part.path:
                    styles.append(part.path)
        text = " ".join(" ".join(texts).split())
        if element.path and element.name not in TEXT_BLOCKS and element.name not in INLINE:
            kept = found.setdefault(element.path, [[], []])
            kept[0] += styles
            kept[1].append(text)
        return text

    walk(parse(html))
    digest = xxhash.xxh3_64_intdigest
    return [(path, digest("\n".join(s)) >> 1, digest("\n".join(t)) >> 1) for path, (s, t) in found.items()]


def template_branches(pages: DataFrame) -> DataFrame:
    """Style paths of low importance for each host of ``pages`` (``host``, ``html``): ``host``, ``paths``.

    A branch's importance is the entropy of its presentations or of its
    contents over the pages that have it, whichever is larger, as a share of
    the most it could be.  Pages whose branches are all alike count as one:
    a page that is often repeated says nothing about the template.  Articles,
    and branches that hold them, stay.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = []
            for host, html in zip(*(batch.column(k).to_pylist() for k in ("host", "html"))):
                found = branches(html)
                page = xxhash.xxh3_64_intdigest(repr(found)) >> 1
                rows += [(host, page, *branch) for branch in found]
            types = pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()
            columns = [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, types)]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "page", "path", "style", "content"])

    seen = pages.mapInArrow(collect, "host string, page long, path string, style long, content long").distinct()
    kinds = F.explode(F.map_from_arrays(F.array(F.lit("style"), F.lit("content")), F.array("style", "content"))).alias("kind", "value")
    counts = seen.select("host", "path", kinds).groupBy("host", "path", "kind", "value").agg(F.count("*").alias("c"))
    sums = counts.groupBy("host", "path", "kind").agg(F.sum("c").alias("n"), F.sum(F.col("c") * F.ln("c")).alias("s"))
    entropy = (F.ln("n") - F.col("s") / F.col("n")) / F.ln("n")
    merged = sums.where(F.col("n") >= LEAST_PAGES).groupBy("host", "path").agg(F.max(entropy).alias("importance"))
    holds_article = F.col("path").rlike(r"/(article|main)\.[^/]*$")
    low = merged.where((F.col("importance") < LEAST_IMPORTANCE) & ~holds_article & F.col("path").rlike(r"/(body|article|main)\.[^/]*/"))
    return low.groupBy("host").agg(F.collect_list("path").alias("paths"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text``.

    Null or empty html gives an empty text; pages with a null url, or one
    without a host, form a site of their own.  Repeated rows stay.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)).alias("host")
    rows = pages.select("page_id", "url", host, F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    templates = broadcast_if_small(stored(template_branches(rows.select("host", "html")), "templates"), BROADCAST_ROWS)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            paths = [frozenset(p or ()) for p in batch.column("paths").to_pylist()]
            texts = [main_text(html, p) for html, p in zip(batch.column("html").to_pylist(), paths)]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])

    return rows.join(templates, "host", "left").drop("host").mapInArrow(extract, "page_id long, url string, text string")
