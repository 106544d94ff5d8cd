"""Blocks of text in raw web pages, each with the container that holds it.

A page is read as one stream of tags. Only structural elements are followed; end tags that authors
leave out are implied, and stray ones ignored. Text of menus, footers, forms, adverts, comments and
the like is left out by element, role and class name before any container is judged.
"""

from __future__ import annotations

import functools
import html
import re
from dataclasses import dataclass

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<tag>/?[a-z][^\s/>]*)(?P<rest>(?>[^>\"']+|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<loose>/?[a-z][^\s/>]*)(?P<loose_rest>[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that begin and end a block of text. All others run on within their line.
BLOCKS = HEADINGS | frozenset(
    ("address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
     "fieldset", "figcaption", "figure", "footer", "form", "header", "hgroup", "hr", "html", "li", "main", "menu", "nav",
     "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul", "head"))
EMPTY = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
#: Open elements that a new element of the same group ends.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "tbody": ("tr", "thead", "tbody"),
            "tfoot": ("tr", "tbody", "thead")}
#: An end tag or a sibling does not reach beyond these.
FENCES = frozenset(("table", "ul", "ol", "dl", "article", "main", "body"))

DROPPED = frozenset(("aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "object", "audio", "video", "canvas"))
DROPPED_ROLES = frozenset(("alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar",
                           "navigation", "search"))
#: Words in class names and ids that mark what is not the article.
DROPPED_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments "
    "consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promoted promotion recommended related replies respond share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription toolbar widget widgets".split())
#: Words that turn a class name into a statement about the page, as in ``has-sidebar`` or ``comments-open``.
STATES = frozenset("has with without no not open closed enabled disabled".split())
LANDMARKS = frozenset(("article", "main"))
#: Elements that are blocks themselves; their text belongs to the container around them.
LEAVES = HEADINGS | frozenset(("p", "li", "dt", "dd", "tr", "pre", "blockquote", "caption", "figcaption", "summary", "address"))
#: Forms that a widespread web framework puts around whole pages.
PAGE_FORMS = frozenset(("aspnetform", "form1"))

KEEP, HEADINGS_ONLY, DROP = range(3)


@dataclass(slots=True)
class Block:
    """A block of text, the path of its container, the element it stands in, and its characters inside links."""

    path: str
    text: str
    tag: str
    linked: int


@functools.lru_cache(maxsize=50_000)
def element(tag: str, attributes: str) -> tuple[str, int]:
    """An element's generalised label (numbers in class names become ``#``) and how its text is treated."""
    found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if "=" in attributes else {}
    classes, role = found.get("class", "").split(), found.get("role", "").lower()
    label = ".".join(["main" if role == "main" else tag, *sorted({re.sub(r"\d+", "#", c.lower()) for c in classes})])
    label = label.replace("/", "-")
    if tag in ("html", "body", *LANDMARKS) or role == "main":
        return label, KEEP
    hidden = ("hidden" in ATTRIBUTE.sub("", attributes).lower().split() or found.get("aria-hidden", "").lower() == "true"
              or re.search(r"display\s*:\s*none", found.get("style", ""), re.IGNORECASE))
    page_form = tag == "form" and found.get("id", "").lower() in PAGE_FORMS
    if (tag in DROPPED and not page_form) or hidden or role in DROPPED_ROLES:
        return label, DROP
    treatment = HEADINGS_ONLY if tag == "header" else KEEP
    for name in (*classes, *found.get("id", "").split()):
        words = {w.lower() for w in WORD.findall(name)}
        if words & STATES:
            continue
        if words & DROPPED_WORDS:
            return label, DROP
        if "header" in words:
            treatment = HEADINGS_ONLY
    return label, treatment


class Page:
    """Reads one page into ``blocks``, in page order, without the text of dropped elements.

    Character references are decoded and white space becomes single spaces. Of a header only the
    headings stay, and only in an article or main element.
    """

    def __init__(self, page: str):
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str, int]] = [("", "", KEEP)]  # tag, path and treatment
        self.parts: list[str] = []
        self.linked = 0
        self.link_depth = 0  # open elements when the current link began; 0 outside links
        position = 0
        for token in TOKEN.finditer(page):
            if token.start() > position:
                self.add(page[position:token.start()])
            position = token.end()
            tag = (token["tag"] or token["loose"] or "").lower()
            if tag.startswith("/"):
                self.end(tag[1:])
            elif tag:
                self.start(tag, token["rest"] or token["loose_rest"] or "")
        self.add(page[position:])
        self.finish_block()

    def add(self, text: str) -> None:
        if self.open[-1][2] == KEEP:
            self.parts.append(text)
            if self.link_depth:
                self.linked += len(text)

    def finish_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self.blocks.append(Block(self.open[-1][1], text, self.open[-1][0], self.linked))
        self.parts.clear()
        self.linked = 0

    def close(self, depth: int) -> None:
        del self.open[depth:]
        if self.link_depth > depth:
            self.link_depth = 0

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name == tag:
                if tag in BLOCKS:
                    self.finish_block()
                return self.close(depth)
            if name in FENCES and tag not in BLOCKS - LEAVES:
                return None
        return None

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "td", "th"):
            self.add(" ")
        if tag == "a":
            self.link_depth = len(self.open)
        if tag in BLOCKS:
            self.finish_block()
            self.end_implied(tag)
        if tag in EMPTY:
            return
        label, treatment = element(tag, attributes)
        _, path, outer = self.open[-1]
        in_article = "/article" in path or "/main" in path
        if treatment == HEADINGS_ONLY and not in_article:
            treatment = DROP
        if outer == HEADINGS_ONLY and tag in HEADINGS:
            outer = KEEP
        treatment = max(treatment, outer)
        if tag in BLOCKS:
            self.open.append((tag, path if tag in LEAVES else f"{path}/{label}", treatment))
        elif treatment != outer:  # an element within a line matters only if its text is dropped
            self.open.append((tag, path, treatment))

    def end_implied(self, tag: str) -> None:
        """Close open elements that cannot hold a new ``tag``."""
        ended = ("p", "head", *HEADINGS, *SIBLINGS.get(tag, ()))
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name in ended:
                self.close(depth)
            elif name in FENCES or (name in BLOCKS and tag not in SIBLINGS):
                return
