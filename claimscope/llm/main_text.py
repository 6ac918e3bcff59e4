"""Extract the main text of web pages by minimum-cut labelling.

A page's text blocks are gathered by the element that holds them. A rule-based classifier gives each of these
regions a cost for being content and one for being boilerplate, from the names of its elements, its share of
link text and the length of its running text. Regions that follow or hold each other are tied by a smaller
cost for differing. The cheapest labelling is a minimum cut, found as a maximum flow.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose text is never shown as prose.
SKIPPED = frozenset("script style noscript template title textarea select button svg iframe object canvas audio video math".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new one of these ends an open one of the same list or table.
ITEMS = {name: frozenset(outer.split()) for name, outer in {
    "li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "table", "th": "table", "option": "form",
}.items()}

#: Evidence for content by element and by words in class, id and role names.
ELEMENTS = {"article": 4.0, "main": 4.0, "nav": -6.0, "footer": -6.0, "aside": -6.0, "form": -6.0, "menu": -6.0, "dialog": -6.0, "header": -4.0}
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright disclaimer discussion disqus footer form gdpr legal login menu modal nav navbar navigation newsletter notice notices "
    "notification overlay pager pagination popup privacy promo promotion promoted recommended related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription tags toolbar topbar widget widgets".split()
)
CONTENT = frozenset("article body content entry main post story text".split())
NEGATED = frozenset("with has no without".split())

STRUCTURE, TIE = 2.0, 1.0


@dataclass(eq=False)
class Region:
    """The blocks that sit in like-named elements; `leaning` is the sum of evidence from outside to inside."""

    parent: Region | None = None
    leaning: float = 0.0
    in_article: bool = False
    words: int = 0
    linked: int = 0
    inner: dict[tuple, Region] = field(default_factory=dict)

    def child(self, name: str, attributes: str) -> Region:
        named = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
        parts = NAME_PARTS.findall(" ".join(named.get(k, "") for k in ("class", "id", "role"))) if name not in ("html", "body") else []
        parts = [p.lower() for p in parts]
        hidden = "hidden" in named or named.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", named.get("style", ""), re.I) is not None
        key = (name, *parts, hidden)
        if key not in self.inner:
            words = [p for k, p in enumerate(parts) if not k or parts[k - 1] not in NEGATED]
            article = self.in_article or name in ("article", "main")
            own = 0.0 if name == "header" and self.in_article else ELEMENTS.get(name, 0.0)
            if BOILERPLATE.intersection(words):
                own -= 7
            elif CONTENT.intersection(words):
                own += 2
            if hidden:
                own -= 20
            # An inner element says more about its text than those around it.
            self.inner[key] = Region(self, own + self.leaning * (0.8 if own else 1.0), article)
        return self.inner[key]

    def cost(self) -> float:
        """What calling it boilerplate costs more than calling it content."""
        plain = self.words - self.linked
        return STRUCTURE * self.leaning + min(3.0, math.log2(1 + plain / 4)) - 5 * self.linked / max(self.words, 1)


def blocks(page: str) -> list[tuple[Region, str]]:
    """The text blocks of a page in order, each with its region."""
    out: list[tuple[Region, str]] = []
    root = Region()
    stack: list[tuple[str, Region]] = [("", root)]
    pieces: list[str] = []
    linked = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            region = stack[-1][1]
            region.words += text.count(" ") + 1
            region.linked += linked
            out.append((region, text))
        pieces.clear()
        linked = 0

    def leave(names: frozenset[str], until: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of `names`, if none of `until` is open inside it."""
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in names:
                del stack[k:]
                return
            if stack[k][0] in until:
                return

    at = 0
    while at < len(page):
        found = MARKUP.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        pieces.append(piece)
        if in_link:
            linked += len(piece.split())
        if not found:
            break
        at = found.end()
        ends, name, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name == "br":
            pieces.append(" ")
        elif name in SKIPPED:
            if not ends and not attributes.endswith("/"):
                stop = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = stop.end() if stop else len(page)
        elif name in INLINE:
            if name == "a":
                in_link = not ends
        else:
            close()
            if ends:
                leave(frozenset([name]))
            elif name not in EMPTY:
                if name in ITEMS:
                    leave(frozenset([name]) if name not in ("td", "th", "dt", "dd") else frozenset(["td", "th", "dt", "dd"]), ITEMS[name])
                elif stack[-1][0] == "p":
                    stack.pop()
                stack.append((name, stack[-1][1].child(name, attributes) if attributes.strip() or name in ELEMENTS else stack[-1][1]))
    close()
    return out


def content(regions: list[Region]) -> set[Region]:
    """The regions on the content side of the minimum cut; `regions` are those of the blocks, in page order."""
    nodes = list(dict.fromkeys(regions))
    number = {r: k for k, r in enumerate(nodes)}
    source, sink = len(nodes), len(nodes) + 1
    room: list[dict[int, float]] = [{} for _ in range(len(nodes) + 2)]
    for k, region in enumerate(nodes):
        cost = region.cost()
        a, b = (source, k) if cost > 0 else (k, sink)
        room[a][b], room[b][a] = abs(cost), 0.0
    ties = {(number[a], number[b]) for a, b in zip(regions, regions[1:]) if a is not b}
    ties |= {(number[r], number[r.parent]) for r in nodes if r.parent in number}
    for a, b in ties:
        room[a][b] = room[b][a] = TIE
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            return {nodes[k] for k in came if k < len(nodes)}
        path = [sink]
        while path[-1] != source:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min(room[a][b] for a, b in steps)
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None) -> str:
    found = blocks(page or "")
    kept = content([region for region, _ in found])
    return " ".join(text for region, text in found if region in kept)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text, the article without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by one
    space in page order. NULL and empty pages, and pages without an article, have an empty text. Unclosed or
    stray tags are read as browsers read them, closely enough to find each block's elements.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [main_text(page) for page in batch["html"]]})

    types = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInPandas(read, f"page_id {types['page_id']}, url {types['url']}, text string")
