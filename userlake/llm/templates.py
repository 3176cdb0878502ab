"""Main text of web pages, with the site's template removed.

Every structural element is hashed with all that it holds. Spark counts on how many
pages of a host each hash occurs; what recurs on many pages is template and is
deleted. Elements that say what they are (menus, adverts, comments) go too, which
covers sites of few pages.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.settle import settle

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time u var wbr".split())
_STRUCTURE = frozenset("aside div dl footer form header menu nav ol section table ul".split())
_NEVER_TEXT = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split()
)
#: A start of one of these ends an open paragraph.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split()
)
#: Words in class, id and role that mark what isn't part of the article.
_MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu "
    "modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored subscribe".split()
)


_DEEPEST = 300


class Element:
    __slots__ = ("tag", "marks", "parts", "parent", "depth")

    def __init__(self, tag: str, marks: str = "", parent: Element | None = None):
        self.tag, self.marks, self.parent = tag, marks, parent
        self.parts: list[Element | str] = []
        self.depth: int = parent.depth + 1 if parent else 0


class _Tree(HTMLParser):
    """Elements as a tree. Unclosed ones end with their parent. As in browsers, elements
    nested deeper than ``_DEEPEST`` hold nothing, and what follows goes to their parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html")
        self.too_deep: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ENDS_PARAGRAPH:
            self._close("p", stop=_STRUCTURE | {"article", "main", "body"})
        elif tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
            self._close(tag, stop=_STRUCTURE)
        new = Element(tag, " ".join(v for k, v in attrs if v and k in ("class", "id", "role")), self.at)
        self.at.parts.append(new)
        if tag in _VOID:
            return
        if new.depth < _DEEPEST:
            self.at = new
        else:
            self.too_deep[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.too_deep[tag]:
            self.too_deep[tag] -= 1
        else:
            self._close(tag, stop=frozenset())

    def _close(self, tag: str, stop: frozenset[str]) -> None:
        found = self.at
        while found.parent and found.tag != tag:
            if found.tag in stop:
                return
            found = found.parent
        if found.parent:
            self.at = found.parent

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def parse(html: str | None) -> Element:
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return tree.root


def subtree_hashes(element: Element, found: dict[int, Element]) -> bytes:
    """Hashes ``element`` with all that it holds; adds the structural elements
    below it to ``found`` by their hash."""
    state = hashlib.blake2b(f"<{element.tag} {element.marks}>".encode("utf-8", "surrogatepass"), digest_size=8)
    for part in element.parts:
        state.update(part.encode("utf-8", "surrogatepass") if isinstance(part, str) else subtree_hashes(part, found))
    own = state.digest()
    if element.tag in _STRUCTURE:
        found[int.from_bytes(own, "little", signed=True)] = element
    return own


def _each(element: Element) -> Iterator[Element]:
    yield element
    for part in element.parts:
        if isinstance(part, Element):
            yield from _each(part)


def _outermost(element: Element, tag: str) -> Iterator[Element]:
    for part in element.parts:
        if isinstance(part, Element):
            if part.tag == tag:
                yield part
            else:
                yield from _outermost(part, tag)


def _articles_of(page: Element) -> dict[int, int]:
    """The hash of each structural element of the page, with that of the article (or main
    part, where there is no article) that holds it, or 0 outside."""
    found: dict[int, Element] = {}
    subtree_hashes(page, found)
    articles = dict.fromkeys(found, 0)
    for article in list(_outermost(page, "article")) or list(_outermost(page, "main")):
        inside: dict[int, Element] = {}
        own = int.from_bytes(subtree_hashes(article, inside), "little", signed=True)
        articles.update(dict.fromkeys(inside, own))
    return articles


def _is_marked(element: Element) -> bool:
    """Whether a name in the element's class, id or role consists of such words alone."""
    return any(_MARKS.issuperset(w for w in re.split(r"[^a-z]+", name) if w) and any(map(str.isalpha, name)) for name in element.marks.lower().split())


def main_text(page: Element, is_template: Callable[[int], bool]) -> str:
    """The text of the page's articles, or of its body where it has none.

    White space, in blocks and between them, becomes one space."""
    found: dict[int, Element] = {}
    subtree_hashes(page, found)
    roots = [e for e in _each(page) if e.tag == "article"] or [e for e in _each(page) if e.tag == "main"] or [page]
    template = {id(e) for h, e in found.items() if is_template(h) and not any(x.tag in ("h1", "article", "main") for x in _each(e))}
    out: list[str] = []

    def walk(element: Element) -> None:
        for part in element.parts:
            if isinstance(part, str):
                out.append(part)
            elif part.tag in _NEVER_TEXT or id(part) in template or part in roots:
                out.append(" ")
            elif part.tag in ("article", "main", "body") or not _is_marked(part):
                gap = "" if part.tag in _INLINE else " "
                out.append(gap)
                walk(part)
                out.append(gap)
            else:
                out.append(" ")

    for root in roots:
        if not _is_marked(root) or len(roots) == 1:
            walk(root)
            out.append(" ")
    return " ".join("".join(out).split())


def _host(url: F.Column) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1))


def extract_main_text(pages: DataFrame, *, min_pages: int = 5, in_memory: int = 2_000_000) -> DataFrame:
    """The main text of each row of ``pages`` (``page_id``, ``url``, ``html``; other
    columns are ignored): ``page_id``, ``url``, ``text``.

    An element is template if it recurs on ``min_pages`` pages of its host, but not if
    it holds a headline or an article. Inside articles, different articles count instead of
    pages: copies of a page keep their text. Up to
    ``in_memory`` template hashes go to all tasks as 8 bytes each; more are joined to
    the pages that hold them. Null, empty and broken pages give what text there is, or
    an empty string. Pages without a host form one site. Repeated rows are all kept and
    count as pages of their own."""

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(host, *pair) for host, html in zip(batch["host"], batch["html"]) for pair in _articles_of(parse(html)).items()]
            yield pd.DataFrame(found, columns=["host", "hash", "article"])

    placed = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host"))
    templates = settle(
        placed.select("host", "html").mapInPandas(hashes, "host string, hash long, article long")
        .groupBy("host", "hash")
        .agg((F.count(F.when(F.col("article") == 0, 1)) + F.count_distinct(F.when(F.col("article") != 0, F.col("article")))).alias("count"))
        .where(F.col("count") >= min_pages)
        .select(F.xxhash64("host", "hash").alias("template"), "host", "hash"),
        "templates",
    )
    if templates.count() > in_memory:
        per_host = templates.groupBy("host").agg(F.collect_list("hash").alias("hashes"))
        placed = placed.join(per_host, "host", "left")
        known = None
    else:
        rows = templates.select("host", "hash").toPandas()
        sites = {h: np.sort(g.to_numpy(np.int64)) for h, g in rows.groupby("host")["hash"]}
        known = pages.sparkSession.sparkContext.broadcast(sites)
        placed = placed.withColumn("hashes", F.lit(None).cast("array<long>"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html, host, listed in zip(batch["html"], batch["host"], batch["hashes"]):
                own = set() if listed is None and known is None else listed if known is None else known.value.get(host, ())
                texts.append(main_text(parse(html), set(own).__contains__ if known is None else _sorted_lookup(own)))
            yield batch[["page_id", "url"]].assign(text=texts)

    kind = pages.schema["page_id"].dataType.simpleString()
    return placed.mapInPandas(extract, f"page_id {kind}, url string, text string")


def _sorted_lookup(values: np.ndarray) -> Callable[[int], bool]:
    def holds(value: int) -> bool:
        at = int(np.searchsorted(values, value)) if len(values) else 0
        return at < len(values) and int(values[at]) == value

    return holds
