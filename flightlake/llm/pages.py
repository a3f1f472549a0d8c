"""Main text of web pages, found by agreement among the pages of a host.

A page is cut into text blocks, each under a path of its containers, such as
``body/div.content/article``.  Numbers in class names are generalised.  Every
page scores its containers by all text below them; the hosts' pages vote on the
paths; and each page's text is then read from the host's winning path.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flightlake.session import written

# Elements whose text is not main text, unless they turn out to hold the article.
SKIPPED = {"script", "style", "noscript", "template", "head", "title", "nav", "header", "footer", "aside", "form",
           "button", "select", "option", "textarea", "input", "label", "iframe", "object", "svg", "canvas", "dialog", "menu"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}  # read as text up to their end tag
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTAINER = {"html", "body", "main", "article", "section", "div", "td"}
# Names in a class, id or role that mark text beside the article.
BESIDE = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo", "nav", "navbar",
          "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "header", "masthead", "cookie", "cookies",
          "consent", "notice", "popup", "modal", "newsletter", "subscribe", "subscription", "share", "sharing", "social",
          "related", "recommended", "comment", "comments", "disqus", "replies", "respond", "widget", "pagination", "pager",
          "login", "search", "toolbar", "copyright", "complementary", "contentinfo", "alert", "gdpr"}
# Words that such a name may have besides, as in site-footer or related-posts; has-sidebar and related-work are other names.
LAYOUT = {"site", "global", "top", "bottom", "left", "right", "main", "primary", "secondary", "list", "box", "bar", "area",
          "block", "container", "wrapper", "inner", "outer", "form", "link", "links", "button", "buttons", "icons", "item",
          "items", "post", "posts", "articles", "stories", "slot", "unit", "signup", "section", "wrap", "row", "col",
          "column", "columns", "panel", "group", "info", "law", "message", "overlay", "widgets", "mobile", "desktop", "x"}
# Elements that keep their text whatever their names say.
NAMED = {"html", "body", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
# Skipped elements that are no wrappers of pages by mistake: only an article in them makes them one, or nothing does.
ASIDE = {"nav", "footer", "aside", "menu", "dialog"}
CONTROLS = {"button", "select", "option", "textarea", "label", "object", "svg", "canvas"}
# The share of a page's text that makes an element a wrapper of the page. Comments may be longer than their article.
WRAPPER = 0.8
# Of the names above, what stands beside an article in the page's frame, but hardly ever within one.
FRAME = {"nav", "navbar", "navigation", "menu", "sidebar", "footer", "masthead", "contentinfo"}
# How much more text counts in elements that say that they are the article.
MERIT = {"article": 4.0, "main": 2.0}
# The share of a page's text, links aside, that is nearly all of it.
NEARLY_ALL = 0.9
CLOSES_P = {"p", "div", "article", "section", "main", "ul", "ol", "dl", "table", "blockquote", "pre", "h1", "h2", "h3", "h4",
            "h5", "h6", "hr", "form", "nav", "header", "footer", "aside", "figure", "address", "details", "fieldset"}
CLOSES_SELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}

# Browsers nest elements no deeper; more of them stand side by side.
MAX_DEPTH = 512

# In a tag, quotes matter only behind "=".  One that is never closed is read as an ordinary character.
TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|$)""", re.S)
LABELS = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[a-z]+")
SPACE = re.compile(r"[\s\xa0]+")


def _names(attributes: str) -> Iterator[tuple[str, set[str]]]:
    """The attribute and the words of every name in class, id and role."""
    for attribute, *values in LABELS.findall(attributes):
        for name in "".join(values).lower().split():
            yield attribute.lower(), set(WORDS.findall(name))


def _beside(tag: str, attributes: str) -> bool:
    """Whether an element's names say that it stands beside the article.  The
    id of a section is an anchor, made from its heading; post-header is a title."""
    if tag in NAMED or not attributes:
        return False
    return any(words & BESIDE and words - BESIDE <= LAYOUT and not {"post", "header"} <= words
               and not (tag == "section" and attribute == "id") for attribute, words in _names(attributes))


def _step(tag: str, attributes: str) -> str:
    """A container's part of a path: its tag and first class, digits generalised."""
    m = CLASS.search(attributes)
    names = (m[1] or m[2] or m[3] or "").split() if m else []
    return f"{tag}.{re.sub(r'[0-9]+', '0', names[0].lower())}" if names else tag


class _Skipped:
    """An element that may stand beside the article, and what it holds."""

    def __init__(self, tag: str, attributes: str, path: str, outer: _Skipped | None):
        self.tag, self.path, self.outer = tag, path, outer
        self.frames = tag in FRAME or any(words & FRAME for _, words in _names(attributes))
        self.own = self.below = 0  # characters outside links: not in further such elements, and all
        self.main = self.article = False
        self.kept = False


def _keep_wrappers(skipped: list[_Skipped], free: int, article: bool) -> None:
    """Mark the elements that hold the article after all.

    ``free`` is the text outside all of them, and ``article`` whether an
    article or main element stands there.  Teasers and comments can be
    articles too, so one in a skipped element counts only if there is no other
    and less text outside.
    """
    for element in reversed(skipped):
        element.below += element.own
        if element.outer:
            element.outer.below += element.below
            element.outer.main |= element.main
            element.outer.article |= element.article
    total = free + sum(element.own for element in skipped)
    in_article = {path: any(step.split(".")[0] in MERIT for step in path.split("/")) for path in {element.path for element in skipped}}
    for element in skipped:
        if element.tag in CONTROLS or element.outer and not element.outer.kept:
            continue
        within = in_article[element.path]
        most = element.tag not in ASIDE and element.below > 0 and element.below >= WRAPPER * total
        element.kept = (element.main or element.article and not article and element.below >= free
                        or most and (within or not article))
        if element.kept:
            free += element.own


class Page(NamedTuple):
    """What may be main text of a page, in page order."""

    blocks: list[tuple[str, str]]  # container path, text
    linked: list[int]  # characters of each block that are links
    framed: set[str]  # paths of the containers that hold menus, sidebars or footers


def read_page(page: str) -> Page:
    """Markup that is cut off at the end is read as far as it goes."""
    found: list[tuple[str, list[tuple[str, _Skipped | None, bool]]]] = []  # container path, pieces of text
    stack: list[tuple[str, _Skipped | None, str]] = []  # tag, innermost skipped element, container path
    skipped: list[_Skipped] = []
    words: list[tuple[str, _Skipped | None, bool]] = []  # text, innermost skipped element, whether in a link
    links = free = 0  # open links; characters outside links and skipped elements
    article = False  # whether an article or main element stands outside skipped elements
    opened: Counter[str] = Counter()  # open elements by tag

    def flush() -> None:
        if words:
            found.append((stack[-1][2] if stack else "", words.copy()))
        words.clear()

    def close(upto: int) -> None:
        nonlocal links
        links -= sum(tag == "a" for tag, _, _ in stack[upto:])
        if any(tag not in INLINE for tag, _, _ in stack[upto:]):
            flush()
        opened.subtract(tag for tag, _, _ in stack[upto:])
        del stack[upto:]

    at = 0
    while at < len(page):
        m = TOKEN.search(page, at)
        text = page[at : m.start() if m else len(page)]
        if text:
            within = stack[-1][1] if stack else None
            words.append((text, within, links > 0))
            if not links and within:
                within.own += len(text.strip())
            elif not links:
                free += len(text.strip())
        if not m:
            break
        at = m.end()
        ending, tag, attributes = m[1], (m[2] or "").lower(), m[3] or ""
        if not tag:
            continue
        if ending:
            for k in range(len(stack) - 1 if opened[tag] > 0 else -1, -1, -1):
                if stack[k][0] == tag:
                    close(k)
                    break
                if stack[k][0] in ("article", "td", "body") and tag in INLINE:
                    break
            continue
        within, path = (stack[-1][1], stack[-1][2]) if stack else (None, "")
        if tag in VOID:
            if tag == "br":
                words.append((" ", within, False))
            elif tag == "hr":
                flush()
            continue
        if tag in CLOSES_P or tag in CLOSES_SELF:
            closing = CLOSES_SELF.get(tag, {"p"})
            for k in range(len(stack) - 1 if any(opened[t] > 0 for t in closing) else -1, -1, -1):
                if stack[k][0] in closing:
                    close(k)
                    break
                if stack[k][0] not in INLINE and stack[k][0] != "p":
                    break
            within, path = (stack[-1][1], stack[-1][2]) if stack else (None, "")
        if len(stack) >= MAX_DEPTH:
            close(MAX_DEPTH - 1)
            within, path = stack[-1][1], stack[-1][2]
        if tag not in INLINE:
            flush()
        if tag in CONTAINER:
            path = f"{path}/{_step(tag, attributes)}"
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if not attributes.endswith("/") or tag not in ("svg", "path"):
            own_header = tag == "header" and opened["article"] > 0  # an article's title, not the page's
            if tag in SKIPPED and not own_header or _beside(tag, attributes):
                within = _Skipped(tag, attributes, stack[-1][2] if stack else "", within)
                skipped.append(within)
            elif tag in MERIT:
                if not within:
                    article = True
                elif tag == "main":
                    within.main = True
                elif not any(words & BESIDE for _, words in _names(attributes)):
                    within.article = True
            links += tag == "a"
            opened[tag] += 1
            stack.append((tag, within, path))
    flush()
    _keep_wrappers(skipped, free, article)
    read = Page([], [], {element.path for element in skipped if element.frames and not element.kept})
    for path, pieces in found:
        kept = [(t, linked) for t, element, linked in pieces if not element or element.kept]
        text = SPACE.sub(" ", html.unescape("".join(t for t, _ in kept))).strip()
        if text:
            read.blocks.append((path, text))
            read.linked.append(min(sum(len(t) for t, linked in kept if linked), len(text)))
    return read


def text_blocks(page: str) -> list[tuple[str, str]]:
    """(container path, text) of every block of a page that may be main text."""
    return read_page(page).blocks


def _below(found: Page) -> tuple[dict[str, int], dict[str, int]]:
    """Characters below each container: all, and those outside links.  The path "" is the whole page."""
    every: dict[str, int] = {}
    plain: dict[str, int] = {}
    for (path, text), linked in zip(found.blocks, found.linked):
        every[path] = every.get(path, 0) + len(text)
        plain[path] = plain.get(path, 0) + len(text) - linked
    depths: dict[int, list[str]] = {}
    for path in every:
        depths.setdefault(path.count("/"), []).append(path)
    for depth in range(max(depths, default=0), 0, -1):
        for path in depths[depth]:
            outer = path.rpartition("/")[0]
            if outer not in every:
                every[outer] = plain[outer] = 0
                depths.setdefault(depth - 1, []).append(outer)
            every[outer] += every[path]
            plain[outer] += plain[path]
    return every, plain


def best_container(found: Page) -> str | None:
    """The path of the container that holds a page's article.

    That is the outermost article or main element with most text, unless far
    more text stands outside it.  Otherwise it is the smallest container of
    nearly all text, widened as long as no menu, sidebar, footer or list of
    links comes in: a title or an introduction may be short.
    """
    if not found.blocks:
        return None
    every, plain = _below(found)
    said: dict[str, float] = {}
    for path in every:
        kind = path.rsplit("/", 1)[-1].split(".")[0]
        if kind in MERIT and not any(step.split(".")[0] in MERIT for step in path.split("/")[:-1]):
            said[path] = every[path] * MERIT[kind]
    best = max(sorted(said), key=said.__getitem__, default=None)
    if best is not None and said[best] >= every[""] - every[best]:
        return best
    held = plain if plain[""] else every
    best = max((p for p in held if held[p] >= NEARLY_ALL * held[""]), key=lambda p: (p.count("/"), p))
    framed: set[str] = set()
    for path in found.framed:
        while path not in framed:
            framed.add(path)
            path = path.rpartition("/")[0]
    while best:
        outer = best.rpartition("/")[0]
        if outer in framed or 2 * (plain[outer] - plain[best]) < every[outer] - every[best]:
            break
        best = outer
    return best


def main_text(found: Page, path: str | None) -> str:
    """The blocks in a container and all below it; if a page lacks it, those
    of the page's own best container."""
    inside = [t for p, t in found.blocks if path is not None and (p == path or p.startswith(path + "/"))]
    if not inside and found.blocks:
        own = best_container(found)
        inside = [t for p, t in found.blocks if p == own or p.startswith(own + "/")]
    return "\n".join(inside)


def host(url):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def winning_paths(pages: DataFrame) -> DataFrame:
    """For every host, the container path that most of its pages vote for (the
    first by name if several tie).  Votes are counted before they move, so a
    host with a third of all pages costs no more than others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [best_container(read_page(page or "")) for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes, pa.string())], ["host", "path"])

    votes = (pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(run, "host string, path string")
             .where("path IS NOT NULL").groupBy("host", "path").count())
    return votes.groupBy("host").agg(F.min(F.struct((-F.col("count")).alias("less"), "path"))["path"].alias("path"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of every page: the article without menus,
    headers, footers, sidebars, notices, adverts, forms, scripts and comments.

    Blocks are joined by line breaks; white space inside one becomes a space.
    A null or empty page has an empty text.  Pages without a host form a
    group of their own.
    """
    paths = written(winning_paths(pages), "host_paths")
    sent = (pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
            .join(paths, "host", "left").select("page_id", "url", "html", "path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(read_page(page or ""), path)
                     for page, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return sent.mapInArrow(run, f"page_id {kind}, url string, text string")
