"""Find and redact personal data and secrets in whole texts.

Spans of strict formats (e-mail, IP address, payment card, international phone
number) always count.  What those formats miss, such as two card numbers in a
row or an access token, is proposed by generous patterns as overlapping
candidates; boosted trees judge each by its form and its surroundings, and
those above a calibrated threshold are added.  The trees are fitted on examples
made by a fixed rule, so they are the same for every table.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricefold.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behinds only spare attempts inside a run of digits that has failed as a whole.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKS = re.compile(r"[0-9@]")
SPELT_AT = re.compile(r"\(at\)|\[at\]")
# Generous patterns; each may propose a span at every place, whatever the others take.
CANDIDATES = {
    "email": re.compile(r"(?<![\w.%+-])(?=([\w.%+-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[\w-]{1,63}(?:\.[\w-]{2,63}){1,4}))"),
    "card": re.compile(r"(?<![0-9])(?=([0-9]{13,19}(?![0-9])|(?:[0-9]{4}[\x20-]){3}[0-9]{4}(?![0-9])))"),
    "phone": re.compile(
        r"(?<![0-9+])(?=((?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])))"
    ),
    "secret": re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])([A-Za-z0-9+/_-]{16,}+={0,2})"),
}
CONTEXT = 24
HINTS = {
    "email": re.compile("mail|contact|write", re.I),
    "card": re.compile("card|visa|master|pay|credit", re.I),
    "phone": re.compile("phone|tel|call|mobile|fax", re.I),
    "secret": re.compile("token|key|secret|passw|auth|bearer|credential", re.I),
}
THRESHOLD = 0.5
SPANS = "array<struct<kind:string,start:bigint,end:bigint,strict:boolean>>"

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a payment card number."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict formats as (kind number, start, end), by kind and start."""
    if not MARKS.search(text):
        return []
    spans = [(0, *span) for span in emails(text)]
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
            spans.append((3, *match.span()))
    return spans


def features(kind: str, text: str, start: int, end: int) -> list[float]:
    """Form of a candidate and what stands around it."""
    span, before = text[start:end], text[max(0, start - CONTEXT) : start]
    digits = re.sub("[^0-9]", "", span)
    letters = sum(map(str.isalpha, span))
    return [
        KINDS.index(kind),
        len(span),
        len(digits) / len(span),
        letters / len(span),
        len(set(span)) / len(span),
        len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", span)) / len(span),
        len(digits),
        luhn(digits) if digits else 0,
        span.startswith("+"),
        "(" in span,
        len(re.findall(r"[\x20.-]", span)),
        bool(HINTS[kind].search(before)),
        before.rstrip(" \"'").endswith(("=", ":")),
        before[-1:].isalnum() or text[end : end + 1].isalnum(),
        before[-1:] in "$€£#" and before != "",
    ]


def proposed(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in CANDIDATES.items():
        if kind != "email" or "@" in text or "at)" in text or "at]" in text:
            for match in pattern.finditer(text):
                yield kind, *match.span(1)


def examples(count: int = 4000, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Made-up texts, each with one value that is private or only looks like it."""
    draw = random.Random(seed)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))

    def card(valid: bool) -> str:
        body = number(15)
        check = next(str(d) for d in range(10) if luhn(body + str(d)) == valid)
        digits = body + check
        return digits if draw.random() < 0.7 else " ".join(digits[k : k + 4] for k in range(0, 16, 4))

    token = lambda chars, n: "".join(draw.choice(chars) for _ in range(n))
    private = [
        lambda: ("email", f"{word(6)}{draw.choice(['@', ' (at) ', '[at]'])}{word(7)}.com"),
        lambda: ("card", card(True)),
        lambda: ("phone", f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}"),
        lambda: ("phone", f"+{number(2)} {number(3)} {number(3)} {number(4)}"),
        lambda: ("phone", f"({number(3)}) {number(3)}-{number(4)}"),
        lambda: ("secret", token("0123456789abcdef", draw.choice([32, 40, 64]))),
        lambda: ("secret", token("ABCDEFGHIJKLMNOPabcdefghijklmnop0123456789", draw.randint(20, 60))),
    ]
    harmless = [
        lambda: ("card", card(False)),
        lambda: ("phone", f"{number(4)} {number(4)}"),
        lambda: ("phone", f"{number(4)}-{number(3)} {number(3)}"),
        lambda: ("phone", f"{number(3)}.{number(3)}.{number(3)}"),
        lambda: ("secret", f"{word(9)}-{word(8)}-{number(2)}"),
        lambda: ("secret", f"{word(12)}/{word(9)}_{number(4)}"),
        lambda: ("secret", number(draw.randint(16, 30))),
        lambda: ("secret", f"{word(18)}{number(1)}"),
    ]
    hints = {"email": "mail", "card": "card", "phone": "phone", "secret": "token"}
    rows, answers = [], []
    for k in range(count):
        yes = k // 2 % 2 == 0
        kind, value = draw.choice(private if yes else harmless)()
        lead = draw.choice([word(6), word(4), hints[kind] if yes or draw.random() < 0.2 else word(5)])
        before = f"{word(5)} {lead}{draw.choice([' ', ': ', ' = ']) if yes else ' '}"
        text = f"{before}{value} {word(5)}"
        rows.append(features(kind, text, len(before), len(before) + len(value)))
        answers.append(yes)
    return np.array(rows, float), np.array(answers, float)


def added_spans(model: BoostedTrees, text: str, strict: list[Span]) -> list[Span]:
    """Candidates above the threshold, likeliest first, that overlap nothing chosen before."""
    if not MARKS.search(text) and not SPELT_AT.search(text):
        return []
    found = list(proposed(text))
    if not found:
        return []
    chances = model.chance(np.array([features(kind, text, a, b) for kind, a, b in found], float))
    taken = sorted((a, b) for _, a, b in strict)
    ranked = sorted(
        (-round(float(p), 6), a, -b, kind) for p, (kind, a, b) in zip(chances, found) if p >= THRESHOLD
    )
    if not ranked:
        return []
    covered = np.zeros(len(text), bool)
    for a, b in taken:
        covered[a:b] = True
    chosen = []
    for _, a, b, kind in ranked:
        if not covered[a:-b].any():
            covered[a:-b] = True
            chosen.append((KINDS.index(kind), a, -b))
    return chosen


def finder(model: BoostedTrees) -> Callable[[pa.Array], pa.Array]:
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            strict = strict_spans(text or "")
            spans = [(*s, True) for s in strict] + [(*s, False) for s in added_spans(model, text or "", strict)]
            names = ("kind", "start", "end", "strict")
            rows.append([dict(zip(names, (KINDS[k], a, b, sure))) for k, a, b, sure in sorted(spans)])
        fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return find


def find_private(text: Column) -> Column:
    """Array of private spans ``kind, start, end, strict`` of a text column, by kind and start.

    Places count code points, the end is exclusive.  ``strict`` marks spans of the
    strict formats; those added by the trees overlap no other span.  A null or
    empty text has none.
    """
    model = BoostedTrees().fit(*examples())
    return F.arrow_udf(finder(model), SPANS).asNondeterministic()(text)


def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        if text and found:
            parts, last = [], 0
            for span in sorted(found, key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= last:
                    parts += [text[last : span["start"]], f"<{span['kind'].upper()}>"]
                last = max(last, span["end"])
            text = "".join(parts) + text[last:]
        rows.append(text)
    return pa.array(rows, pa.string())


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; null stays null."""
    return F.arrow_udf(redact, "string")(text, spans)


def without_private(text: Column) -> Column:
    """``redacted`` for all that ``find_private`` finds.

    Both are done in one Python worker; as two columns, every task needs two of them.
    """
    find = finder(BoostedTrees().fit(*examples()))
    return F.arrow_udf(lambda texts: redact(texts, find(texts)), "string").asNondeterministic()(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
