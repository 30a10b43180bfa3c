"""Reading HTML as text pieces, each under the generalised path of its element.

A path names an element and those around it by tag and classes, without digits,
so that pages made from one template have the same paths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search "
    "section summary table tbody tfoot thead tr ul".split())
# Elements without an end, and those that only change how text looks and are often left open.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FORMATS = frozenset("a abbr b bdi bdo big cite code em font i kbd mark nobr q s samp small strike strong sub sup tt u "
                    "var".split())
# Elements whose content is no markup, and all those whose text is never part of an article.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
NO_TEXT = frozenset("aside audio button canvas datalist dialog footer head menu nav noscript object search select svg "
                    "template video".split())
# An element is closed by the start of another one of its kind, up to the element around both.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
             "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
SCOPES = frozenset("table td th caption template".split())

# Words in class names and ids of menus, page heads and ends, sidebars, notices, adverts, offers and reader comments.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs colophon comment comments "
    "consent cookie cookies copyright disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo promoted promotion recommended related replies "
    "respond share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar topbar widget "
    "widgets".split())
# Words of names that hold an article or its own head, and words that say a part is there or not.
CONTENT = frozenset("article content entry main page post story text".split())
ABOUT = frozenset("has no with without".split())

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>""")
ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|style|hidden|aria-hidden)(?=[\s=/]|$)"""
                       r"""(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@lru_cache(20_000)
def element_name(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Name in a path, and whether the element seems to lie beside an article, or surely does."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    classes = unescape(found.get("class", "")).split()
    hidden = ("hidden" in found or found.get("aria-hidden", "").lower() == "true"
              or "display:none" in found.get("style", "").replace(" ", "").lower())
    beside = tag == "form" or found.get("role", "").lower() in (
        "navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu")
    for name in [*classes, *found.get("id", "").split()]:
        words = [w.lower() for w in WORDS.findall(name)]
        named = BESIDE.intersection(words)
        if named and words[0] not in ABOUT and not (named == {"header"} and CONTENT.intersection(words)):
            beside = True
    general = sorted({re.sub(r"\d+", "", c) for c in classes} - {""})
    mark = "!" if hidden else "?" if beside else ""
    return ".".join([tag, *general]) + mark, beside, hidden


@dataclass
class Page:
    """Text pieces of a page and the tree of its paths; a path's number is above its parent's."""

    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    beside: list[bool] = field(default_factory=lambda: [False])
    dropped: list[bool] = field(default_factory=lambda: [False])
    in_article: list[bool] = field(default_factory=lambda: [False])
    numbers: dict[tuple[int, str], int] = field(default_factory=dict)
    pieces: list[tuple[int, int, bool, str]] = field(default_factory=list)  # block, path, in a link, text

    def path(self, parent: int, tag: str, attributes: str) -> int:
        name, beside, hidden = element_name(tag, attributes)
        found = self.numbers.get((parent, name))
        if found is None:
            found = self.numbers[parent, name] = len(self.names)
            self.names.append(name)
            self.parents.append(parent)
            self.in_article.append(self.in_article[parent] or tag in ("article", "main"))
            self.beside.append(beside and tag not in ("html", "body", "main")
                               or tag == "header" and not self.in_article[parent])
            self.dropped.append(hidden or tag in NO_TEXT)
        return found

    def around(self, number: int) -> Iterator[int]:
        """The path and those around it, without the root."""
        while number > 0:
            yield number
            number = self.parents[number]

    def path_text(self, number: int) -> str:
        return " ".join(reversed([self.names[p] for p in self.around(number)]))

    def settle(self) -> None:
        """What holds the only article, or is a form around the whole page, does not lie beside it."""
        covered, holds = [False], [False]
        for parent, beside, name in zip(self.parents[1:], self.beside[1:], self.names[1:], strict=True):
            covered.append(beside or covered[parent])
            holds.append(name.startswith(("article", "main")) and not beside)
        if all(c for c, article in zip(covered, holds, strict=True) if article):
            for path in range(len(holds) - 1, 0, -1):
                holds[self.parents[path]] |= holds[path]
                self.beside[path] &= not holds[path]
        left_out = self.left_out()
        if not any(text.strip() and not left_out[path] for _, path, _, text in self.pieces):
            for i, name in enumerate(self.names):
                self.beside[i] &= not name.startswith("form")

    def left_out(self) -> list[bool]:
        """Whether a path's text is no part of any article."""
        found = [False]
        for parent, beside, dropped in zip(self.parents[1:], self.beside[1:], self.dropped[1:], strict=True):
            found.append(beside or dropped or found[parent])
        return found

    def find_path(self, text: str) -> int | None:
        number = 0
        for name in text.split(" ") if text else []:
            number = self.numbers.get((number, name))
            if number is None:
                return None
        return number


def read_page(html: str) -> Page:
    """Read a page once from start to end, closing elements where browsers do."""
    page = Page()
    stack: list[tuple[str, int]] = [("", 0)]  # open elements and their paths
    opened: Counter[str] = Counter()
    block, link, at, text_from = 0, 0, 0, 0   # link: open elements around the current link

    def add(end: int) -> None:
        if end > text_from:
            text = html[text_from:end]
            page.pieces.append((block, stack[-1][1], link > 0, unescape(text) if "&" in text else text))

    def close(count: int) -> None:
        nonlocal link
        for name, _ in stack[count:]:
            opened[name] -= 1
        del stack[count:]
        link = link if link <= count else 0

    while (at := html.find("<", at)) >= 0:
        after = html[at + 1:at + 2]
        if after in ("!", "?") or after == "/" and not html[at + 2:at + 3].isalpha():
            add(at)
            if html.startswith("<!--", at):
                short = html.startswith((">", "->"), at + 4)
                end = html.find(">" if short else "-->", at + 4)
                at = end + (1 if short else 3)
            else:
                end = html.find(">", at)
                at = end + 1
            text_from = at if end >= 0 else len(html)
            if end < 0:
                break
            continue
        if not (after == "/" or after.isascii() and after.isalpha()):
            at += 1
            continue
        tag = TAG.match(html, at)
        add(at)
        if tag is None:  # cut off within a tag
            text_from = len(html)
            break
        at = text_from = tag.end()
        name = tag[2].lower()
        if name in BLOCKS:
            block += 1
        if tag[1]:
            if name == "a":
                link = 0
            for i in range(len(stack) - 1, 0 if opened[name] else len(stack), -1):
                if stack[i][0] == name:
                    close(i)
                    break
                if stack[i][0] in SCOPES and name not in SCOPES and name not in ("tr", "tbody", "thead", "tfoot"):
                    break
            continue
        if name in RAW:
            end = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            if end is None:
                text_from = len(html)
                break
            at = html.find(">", end.end())
            at = text_from = at + 1 if at >= 0 else len(html)
            continue
        if name in EMPTY or name in ("td", "th"):
            page.pieces.append((block, stack[-1][1], False, " "))
        if name == "a":
            link = len(stack)
        if name in EMPTY or name in FORMATS:
            continue
        if name in BLOCKS and stack[-1][0] == "p":
            close(len(stack) - 1)
        if name in CLOSED_BY:
            same, around = CLOSED_BY[name]
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in around:
                    break
                if stack[i][0] in same:
                    close(i)
        if name == "body" and stack[-1][0] == "head":
            close(len(stack) - 1)
        stack.append((name, page.path(stack[-1][1], name, tag[3])))
        opened[name] += 1
    add(len(html))
    page.settle()
    return page
