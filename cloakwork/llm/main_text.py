"""The main text of web pages, found by scoring the page's element tree.

1. A page is read into a tree of block elements, as browsers read it: comments, scripts and
   other elements without text are skipped, and missing end tags are filled in.
2. Elements that are boilerplate by tag, role or name (menus, headers, footers, sidebars,
   notices, adverts, forms, reader comments) are left out.
3. Every paragraph gives points for its length and its commas to the container around it,
   and a share that shrinks with distance to the containers further out.  A container's
   sum is discounted by the share of its text that stands in links.
4. The container with most points is the main text.  Inside an ``article`` element that
   whole element is taken; elsewhere siblings that score well or read like prose are added.

Pages are independent of each other, so this is one pass without a shuffle.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from cloakwork.llm.shared import map_batches
from cloakwork.llm.words import small_batches

#: Comments, tags and declarations.  Each alternative also ends with the page, so reading is linear.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)>?"""
    r"""|[!?/][^>]*+>?)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""")

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = {"body", "div", "section", "article", "main", "td", "center", "details"}
PROSE = {"p", "pre", "blockquote"}
BLOCKS = HEADINGS | CONTAINERS | PROSE | {
    "address", "aside", "caption", "dd", "dialog", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "header",
    "hgroup", "hr", "legend", "li", "menu", "nav", "ol", "search", "summary", "table", "tbody", "tfoot", "th", "thead", "tr", "ul"}
#: Their content is not text of the page.  In the first group markup does not count either.
_RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
SKIPPED = _RAW | {"audio", "button", "canvas", "noscript", "object", "select", "svg", "template", "video"}

BOILERPLATE_TAGS = {"aside", "dialog", "fieldset", "footer", "form", "header", "menu", "nav", "search"}
BOILERPLATE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
#: Words in a class or id that mark boilerplate.
BOILERPLATE_NAMES = set("""
    ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus feedback follow gdpr login menu modal nav navbar navigation newsletter notice notices overlay pager pagination
    popup promo promotion recommended related replies reply respond share sharing sidebar signup social sponsor sponsored sponsors
    subscribe subscription trending widget widgets""".split())
#: These mark it too, unless they belong to the article, as ``entry-header`` does.
EDGE_NAMES = {"footer", "header", "masthead"}
_OF_ARTICLE = {"article", "content", "entry", "post", "story"}
_LAYOUT = {"has", "no", "with", "without"}  # "has-sidebar" names a page, not a sidebar

#: An element that starts closes an open one of the first set, looking no further out than the second.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
_LEVELS = 5  # containers that a paragraph gives points to


def _is_boilerplate(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is boilerplate for its tag or role, and whether for its name."""
    if tag in BOILERPLATE_TAGS:
        return True, False
    if "=" not in attributes:
        return bool(re.search(r"(?:^|\s)hidden(?:\s|$)", attributes)), False
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "").lower()
    if hidden or given.get("role", "").lower() in BOILERPLATE_ROLES:
        return True, False
    if tag in ("body", "main"):
        return False, False
    for name in f"{given.get('class', '')} {given.get('id', '')}".split():
        parts = set(re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower().replace("_", "-").split("-"))
        if (parts & BOILERPLATE_NAMES and not parts & _LAYOUT) or (parts & EDGE_NAMES and not parts & _OF_ARTICLE):
            return False, True
    return False, False


class _Page:
    """Block elements of a page in page order, and the text blocks that stand in them."""

    def __init__(self, html: str):
        self.tag, self.parent = ["body"], [0]
        self.by_tag, self.by_name = [False], [False]  # boilerplate, own or of an element around it
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._open, self._count = [0], {"body": 1}
        self._run: list[str] = []
        self._linked, self._link_level = 0, 0
        self._read(html)

    def _end_block(self) -> None:
        text = " ".join("".join(self._run).split())
        if text:
            self.blocks.append((self._open[-1], text, min(self._linked, len(text))))
        self._run, self._linked = [], 0

    def _add(self, text: str) -> None:
        text = unescape(text) if "&" in text else text
        self._run.append(text)
        if self._link_level:
            self._linked += len(text)

    def _close(self) -> None:
        self._count[self.tag[self._open.pop()]] -= 1
        if len(self._open) < self._link_level:
            self._link_level = 0

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        top = self.tag[self._open[-1]]
        if top == "p" or (top in HEADINGS and tag in HEADINGS):
            self._close()
        closes, within = _CLOSES.get(tag, ((), ()))
        if any(self._count.get(t) for t in closes):
            for depth in range(len(self._open) - 1, 0, -1):
                found = self.tag[self._open[depth]]
                if found in closes:
                    while len(self._open) > depth:
                        self._close()
                if found in closes or found in within:
                    break
        if tag == "hr":
            return
        above = self._open[-1]
        by_tag, by_name = _is_boilerplate(tag, attributes)
        if tag in HEADINGS and self.tag[above] in ("header", "hgroup") and self._count.get("article"):
            self.by_tag.append(self.by_tag[self.parent[above]])  # an article's own headline
        else:
            self.by_tag.append(by_tag or self.by_tag[above])
        self.by_name.append(by_name or self.by_name[above])
        self.tag.append(tag)
        self.parent.append(above)
        self._open.append(len(self.tag) - 1)
        self._count[tag] = self._count.get(tag, 0) + 1

    def _read(self, html: str) -> None:
        at, unclosed = 0, set()
        while found := _MARKUP.search(html, at):
            if found.start() > at:
                self._add(html[at : found.start()])
            at = found.end()
            if not found[2]:
                continue
            ends, tag = bool(found[1]), found[2].lower()
            if tag in BLOCKS and tag != "body":
                if not ends:
                    self._start(tag, found[3])
                    continue
                self._end_block()
                if self._count.get(tag):
                    while self.tag[self._open[-1]] != tag:
                        self._close()
                    self._close()
            elif tag == "a":
                self._link_level = 0 if ends else len(self._open)
            elif tag == "br":
                self._run.append(" ")
            elif tag in SKIPPED and not ends and tag not in unclosed:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
                if end:
                    at = end.end()
                elif tag in _RAW:
                    at = len(html)
                else:
                    unclosed.add(tag)
        self._add(html[at:])
        self._end_block()


def _chosen(page: _Page, left_out: list[bool]) -> list[str]:
    """Texts of the blocks in the best container and its siblings; ``left_out`` elements do not count."""
    tag, parent = page.tag, page.parent
    blocks = [b for b in page.blocks if not left_out[b[0]]]
    n = len(tag)
    size, linked, score, holds_blocks = [0] * n, [0] * n, [0.0] * n, [False] * n
    for i in range(1, n):
        holds_blocks[parent[i]] = True
    for i, text, links in blocks:
        size[i] += len(text)
        linked[i] += links
        if tag[i] in HEADINGS:
            continue
        points = 1 + text.count(",") + text.count("，") + text.count("、") + len(text) / 100
        level = 0
        at = i if tag[i] in CONTAINERS and holds_blocks[i] else parent[i]
        while level < _LEVELS:
            if tag[at] in CONTAINERS:
                score[at] += points / (1, 2, 6, 9, 12)[level]
                level += 1
            if at == 0:
                break
            at = parent[at]
    for i in range(n - 1, 0, -1):
        size[parent[i]] += size[i]
        linked[parent[i]] += linked[i]
    score = [s * (1 - linked[i] / size[i]) if s else 0.0 for i, s in enumerate(score)]
    best = max(range(n), key=score.__getitem__)
    at = best
    while at and tag[at] != "article":
        at = parent[at]
    within = at or best
    if not any(score):  # only headings, or nothing at all
        within = next((i for i in range(n) if tag[i] == "article" and not left_out[i]), 0)

    own_title = any(tag[i] == "h1" and _inside(parent, i, within) for i, _, _ in blocks)
    keep = [False] * n
    for i in range(n):
        if i == within:
            keep[i] = True
        elif i and keep[parent[i]]:  # lists of links are menus
            keep[i] = tag[i] not in ("ul", "ol", "div", "section") or 2 * linked[i] <= size[i]
        elif i and within and parent[i] == parent[within] and tag[within] != "article" and size[i]:
            few_links = 4 * linked[i] < size[i]
            keep[i] = few_links and (
                (tag[i] == "h1" and not own_title) or (tag[i] in PROSE and size[i] > 80)
                or (tag[i] in CONTAINERS and score[i] >= score[within] / 5))
    return [text for i, text, _ in blocks if keep[i]]


def _inside(parent: list[int], i: int, container: int) -> bool:
    while i > container:
        i = parent[i]
    return i == container


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in page order with an empty line between them.

    White space inside a block becomes one space.  A page without text gives an empty
    string.  If everything stands in elements named like boilerplate, names are ignored; if
    a menu or the like was never closed and holds the article, tags are ignored too.
    """
    page = _Page(html or "")
    found = _chosen(page, [a or b for a, b in zip(page.by_tag, page.by_name)]) or _chosen(page, page.by_tag)
    if not found and "article" in page.tag:
        found = _chosen(page, [False] * len(page.tag))
    return "\n\n".join(found)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    Null and empty pages have an empty text; repeated rows are each reported; an empty
    table gives no rows; other columns are ignored.
    """
    def extract(batches):
        for batch in small_batches(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"])

    return map_batches(pages.select("page_id", "url", "html"), extract, "page_id long, url string, text string")
