"""Main text of web pages: paragraphs score their containers, and the best container is kept."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, elements whose content isn't markup, tags, and declarations.  A tag with a
# quote that doesn't close before the next "<" ends at the next ">".  No part can run
# past a "<", so broken markup takes no more than linear time.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|iframe|svg)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"<]*\"|'[^'<]*'|[^<>\"'])*+)>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^<>]*)>"
    r"|<[!?/][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
# A new element of the first kind ends an open one of the second kinds, up to the nearest container.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
         "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_LIMITS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"},
           "th": {"table", "tr"}}

#: Elements that never hold main text.
OUTSIDE_TAGS = frozenset("head nav footer aside form menu dialog button select".split())
#: Roles and words in class or id that mark menus, notices, adverts, side columns and reader comments.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination popup promo related replies search share sharing sidebar social sponsor "
    "sponsored subscribe subscription toolbar widget".split())


@dataclass
class _Node:
    tag: str
    parent: int
    outside: bool
    score: float = 0.0
    length: int = 0
    linked: int = 0


@dataclass
class _Page:
    nodes: list[_Node] = field(default_factory=lambda: [_Node("", -1, False)])
    stack: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    is_open: Counter[str] = field(default_factory=Counter)
    links: int = 0
    linked: int = 0

    def text(self, raw: str) -> None:
        if raw and not self.nodes[self.stack[-1]].outside:
            self.parts.append(unescape(raw))
            if self.links:
                self.linked += len(raw)

    def flush(self) -> None:
        """End the block of text that is being gathered and score it."""
        text = " ".join("".join(self.parts).split())
        if text:
            at = self.stack[-1]
            self.blocks.append((at, text))
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            # A paragraph's container is the element around it; other blocks count as a part of their own element.
            holder = self.nodes[at].parent if self.nodes[at].tag in {"p", "pre", "li", "td"} else at
            for share in (1.0, 0.5, 0.25):
                if holder < 0:
                    break
                self.nodes[holder].score += points * share
                holder = self.nodes[holder].parent
            self.nodes[at].length += len(text)
            self.nodes[at].linked += min(self.linked, len(text))
        self.parts, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        ended, limit = _ENDS.get(tag, {"p"}), _LIMITS.get(tag, BLOCKS - {"p"})
        for depth in range(len(self.stack) - 1, 0, -1) if any(self.is_open[name] for name in ended) else ():
            name = self.nodes[self.stack[depth]].tag
            if name in limit and name not in ended:
                break
            if name in ended:
                self._leave(depth)
        top = self.stack[-1]
        self.nodes.append(_Node(tag, top, self.nodes[top].outside or self._outside(tag, attributes)))
        self.stack.append(len(self.nodes) - 1)
        self.is_open[tag] += 1

    def close(self, tag: str) -> None:
        if self.is_open[tag]:
            depth = len(self.stack) - 1
            while self.nodes[self.stack[depth]].tag != tag:
                depth -= 1
            self._leave(depth)

    def _leave(self, depth: int) -> None:
        self.is_open.subtract(self.nodes[i].tag for i in self.stack[depth:])
        del self.stack[depth:]

    def _outside(self, tag: str, attributes: str) -> bool:
        if tag in OUTSIDE_TAGS:
            return True
        if tag == "header":  # that of an article introduces it
            return not self.is_open["article"]
        if tag in {"html", "body", "article", "main"} or not attributes.strip():
            return False
        for name, value in _NAMES.findall(attributes):
            name, value = name.lower(), value.strip("\"'").lower()
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                return True
            if name in {"class", "id", "role"} and not OUTSIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", value)):
                return True
        return False


def main_text(html: str | None) -> str:
    """Main text of a page; see ``extract_main_text``."""
    page, end = _Page(), 0
    html = html or ""
    for match in _MARKUP.finditer(html):
        page.text(html[end : match.start()])
        end = match.end()
        closing, tag, attributes = (match[2], match[3], match[4]) if match[3] else (match[5], match[6], match[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            page.links = 0 if closing else 1
        elif tag == "br":
            page.text(" ")
        elif tag in BLOCKS:
            page.flush()
            if closing:
                page.close(tag)
            elif tag != "hr":
                page.open(tag, attributes)
    page.text(html[end:])
    page.flush()
    if not page.blocks:
        return ""

    nodes = page.nodes
    for node in reversed(nodes[1:]):
        nodes[node.parent].length += node.length
        nodes[node.parent].linked += node.linked
    scores = [n.score * (1 - n.linked / n.length) if n.length else 0.0 for n in nodes]
    best = max(range(len(nodes)), key=scores.__getitem__)
    around = best
    while around > 0 and nodes[around].tag != "article":
        around = nodes[around].parent
    best = around if around > 0 else best  # an article is taken whole

    # The best container is kept, and siblings with much text of their own.
    kept = [best == 0]
    for i, node in enumerate(nodes[1:], 1):
        sibling = node.parent == nodes[best].parent and node.linked < 0.25 * node.length and (
            scores[i] >= 0.2 * scores[best] or (node.tag == "p" and node.length > 80))
        kept.append(i == best or sibling or kept[node.parent])
    return "\n\n".join(text for at, text in page.blocks if kept[at])


def extract_main_text(html: Column | str) -> Column:
    """Main text of an HTML page, or an empty text if it has none; null counts as empty.

    Every block of text gives points for its length and commas to the elements around
    it, fewer the further out; points are discounted by the share of text in links.  The
    best element and siblings with much text are kept, without menus, page headers,
    footers, side columns, notices, adverts, forms, scripts, styles and comments of
    readers.  Character references are decoded once, white space in a block becomes
    one space, and blocks are joined in page order by an empty line.
    """
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(html)
