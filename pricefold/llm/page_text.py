"""Main text of web pages: blocks are classified one by one, then labelled together.

Boosted trees give each block of a page a chance to be part of the article, from
the elements around it, its links and its form.  The chances become the costs of
either label, neighbouring blocks and blocks of one element are tied together,
and a minimum cut separates the article from the rest.  The trees are fitted on
pages made by a fixed rule, so they are the same for every table.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricefold.llm.boosting import BoostedTrees
from pricefold.llm.minimum_cut import least_cost_labels

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    # A field that is never closed ends where the next paragraph, heading or list starts.
    r"|<(?P<field>button|select)\b.*?(?:</(?P=field)\s*>|(?=<(?:p|h[1-6]|ul|ol|table|article|section)\b)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr".split()
)
# Elements that end without an end tag, or whose end tag pages leave out.
UNCLOSED = frozenset("p br hr img input meta link li dt dd tr td th option".split())
# Those of them that can hold other blocks, and the elements they stand in.
ITEMS = frozenset("p li dt dd tr td th".split())
HOLDERS = frozenset("ul ol menu dl table".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = re.compile(r"\b(article|main|content|post|entry|story|body-?text)", re.I)
ASIDE = re.compile(
    r"\b(nav|menu|header|footer|aside|side-?bar|form|ads?|advert\w*|banner|sponsor\w*|promo\w*|cookie\w*|notice|consent|"
    r"comments?|replies|respond|related|share|social|subscribe|newsletter|login|breadcrumbs?|widget|popup|modal|hidden)\b",
    re.I,
)
# Names for the head of an article, not of the page.
OWN_HEADER = re.compile(r"\b(article|post|entry|story|content)[-_]+header\b", re.I)
# What belongs to no article, even if marked as one inside.
OUTSIDE = re.compile(r"^(nav|aside|footer|form)\b|\b(comments?|replies|respond|related)\b", re.I)
TIE, KIN = 0.3, 0.3


@dataclass
class Element:
    """An open element: ``side`` is 1 in an article, 0 not known, -1 beside it and -2 surely outside."""

    tag: str
    side: int
    number: int

    def side_of(self, tag: str, attributes: str) -> int:
        """The side of an element that starts inside this one."""
        if tag in ("html", "body"):
            return self.side
        names = re.findall(r"""(?:class|id|role)\s*=\s*["']?([^"'>]*)""", attributes)
        label = " ".join([tag, *names])
        marks = {mark.lower() for mark in ASIDE.findall(OWN_HEADER.sub("", label))}
        if self.side > 0:
            marks.discard("header")
        if marks:
            return min(self.side, -2 if OUTSIDE.search(label) else -1)
        if tag == "main" or tag == "article" and self.side > -2:
            return 1
        return 1 if self.side == 0 and ARTICLE.search(label) else self.side


@dataclass
class TextBlock:
    parent: Element
    tag: str
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def end_item(stack: list[Element], tag: str) -> None:
    """Close the open paragraph, and the open item that another one of its kind ends."""
    if stack[-1].tag == "p":
        stack.pop()
    if tag in ITEMS:
        for place in range(len(stack) - 1, 0, -1):
            if stack[place].tag in HOLDERS:
                return
            if stack[place].tag == tag:
                del stack[place:]
                return


def blocks_of(page: str) -> list[TextBlock]:
    """Blocks of text in page order, each with the element that holds it."""
    stack = [Element("body", 0, 0)]
    blocks, current, links, last, count = [], TextBlock(stack[0], ""), 0, 0, 0

    def take(raw: str) -> None:
        if raw:
            current.parts.append(raw)
            current.linked += len(raw) if links else 0

    for match in MARKUP.finditer(page):
        take(page[last : match.start()])
        last = match.end()
        closing, tag, attributes = match["end"], (match["tag"] or "").lower(), match["attributes"]
        if tag == "br":
            current.parts.append(" ")
        elif tag == "a":
            links = 0 if closing else 1
        elif tag and tag not in INLINE:
            blocks.append(current)
            if closing:
                if any(e.tag == tag for e in stack[1:]):
                    while stack.pop().tag != tag:
                        pass
            else:
                end_item(stack, tag)
                side = stack[-1].side_of(tag, attributes)
                # Items are followed only where they have a side of their own.
                held = side != stack[-1].side or any(e.tag == tag for e in stack)
                if tag not in UNCLOSED or tag in ITEMS and held:
                    count += 1
                    stack.append(Element(tag, side, count))
            current = TextBlock(stack[-1], "" if closing else tag)
    take(page[last:])
    blocks.append(current)
    found = []
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
        if block.text:
            found.append(block)
    return found


def features(block: TextBlock) -> list[float]:
    text, tag = block.text, block.tag
    return [
        max(block.parent.side, -1),
        tag in HEADINGS,
        tag == "li",
        tag == "p",
        min(1.0, block.linked / len(text)),
        min(len(text), 1000),
        text[-1] in ".!?…。\"”»:",
        "©" in text or "cookie" in text.lower(),
    ]


def label_blocks(blocks: list[TextBlock], chances: np.ndarray) -> list[bool]:
    """Which blocks belong to the article, by a minimum cut."""
    bounded = np.clip(chances, 0.001, 0.999)
    edges, last_of = [], {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, TIE))
        kin = last_of.get(block.parent.number)
        if kin is not None:
            edges.append((kin, k, KIN))
        last_of[block.parent.number] = k
    return least_cost_labels(np.log(bounded / (1 - bounded)).tolist(), edges)


def example_pages(count: int = 400, seed: int = 5) -> list[tuple[str, str]]:
    """Made-up pages as (html, marker); blocks of the article contain the marker."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(draw.choice("aeinorst") for _ in range(draw.randint(2, 8))) for _ in range(draw.randint(low, high)))

    def links() -> str:
        return "<ul>" + "".join(f"<li><a href='/x'>{words(1, 3)}</a></li>" for _ in range(draw.randint(2, 8))) + "</ul>"

    def extra() -> str:
        name = draw.choice(["ad", "cookie-notice", "sidebar", "comments", "newsletter", "related", "share", "menu"])
        inside = draw.choice([f"<p>{words(3, 40)}.</p>", links(), f"{words(2, 12)}", f"<h3>{words(1, 4)}</h3><p>{words(5, 30)}.</p>"])
        tag = draw.choice(["div", "section", "aside"])
        return f"<{tag} class='{name}'>{inside}</{tag}>"

    pages = []
    for _ in range(count):
        story = f"<h1>qq {words(2, 9)}</h1>" + "".join(
            draw.choice([f"<p>qq {words(1, 90)}.</p>", f"<p>qq {words(4, 60)}.</p>", f"<h2>qq {words(1, 5)}</h2>",
                         f"<ul><li>qq {words(2, 12)}</li></ul>", extra() if draw.random() < 0.3 else f"<p>qq {words(20, 60)}</p>"])
            for _ in range(draw.randint(1, 12))
        )
        opening, closing = draw.choice([("<article>", "</article>"), ("<main>", "</main>"), ("<div class='content'>", "</div>"),
                                        ("<div>", "</div>")])
        top = draw.choice([f"<nav>{links()}</nav>", f"<header><p>{words(1, 6)}</p>{links()}</header>", f"<div id='menu'>{links()}</div>"])
        bottom = draw.choice([f"<footer>© {words(2, 12)}.</footer>", f"<footer><p>{words(3, 20)}.</p></footer>", f"<form>{words(1, 5)}</form>"])
        extras = [extra() for _ in range(draw.randint(0, 3))]
        pages.append((f"<body>{top}{''.join(extras[:1])}{opening}{story}{closing}{''.join(extras[1:])}{bottom}</body>", "qq "))
    return pages


def trained() -> BoostedTrees:
    rows, answers = [], []
    for page, marker in example_pages():
        for block in blocks_of(page):
            rows.append(features(block))
            answers.append(block.text.startswith(marker))
    return BoostedTrees().fit(np.array(rows, float), np.array(answers, float))


def extractor(model: BoostedTrees) -> Callable[[pa.Array], pa.Array]:
    def extract(pages: pa.Array) -> pa.Array:
        found = [blocks_of(page.as_py() or "") for page in pages]
        rows = [features(block) for blocks in found for block in blocks]
        chances = model.chance(np.array(rows, float)) if rows else np.array([])
        texts, start = [], 0
        for blocks in found:
            labels = label_blocks(blocks, chances[start : start + len(blocks)])
            start += len(blocks)
            texts.append("\n\n".join(b.text for b, yes in zip(blocks, labels) if yes))
        return pa.array(texts, pa.string())

    return extract


def main_text(page: Column) -> Column:
    """The article of a column of HTML pages: its blocks in page order, a blank line between them.

    White space inside a block becomes one space.  A page without an article, an
    empty or a null page gives an empty text.
    """
    return F.arrow_udf(extractor(trained()), "string").asNondeterministic()(page)
