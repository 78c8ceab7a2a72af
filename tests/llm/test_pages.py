"""Main text of made-up pages, and the minimum cut against trying all labels."""

from __future__ import annotations

import random
import re
import time
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricefold.llm import page_text
from pricefold.llm.minimum_cut import least_cost_labels

MODEL = page_text.trained()
PAGES = {
    """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header><h1>Site</h1><a href=/>Home</a></header>
    <div class="cookie-banner">We use cookies. Accept?</div><div id=main-content><h1>Title  of it</h1><p>First para<b>graph</b>, with
    words.<br><p>Second &lt;one&gt;.</p><div class="ad">Buy now.</div><p>Third.</p><div class=comments><p>I liked it a lot.</p></div></div>
    <aside><p>Related things.</p></aside><form>Sign up <input></form><footer>&copy; me</footer>""":
        "Title of it\n\nFirst paragraph, with words.\n\nSecond <one>.\n\nThird.",
    "<article><h1>Cut off</h1><p>Last words &am": "Cut off\n\nLast words &am",
    "": "",
    None: "",
    "<nav><a href='/'>Home</a></nav><!-- nothing else": "",
}

STORY = "<h1>Old mill to reopen</h1>" + "".join(f"<p>The mill by the river will grind again from May, said its owner {k}.</p>" for k in range(4))
# Pages whose article stands in elements that are named like other parts of a page.
SAME_STORY = [
    f"<body><div>{STORY}</div></body>",
    f"<body class='right-sidebar'><div>{STORY}</div></body>",
    f"<html class='no-ads'><body id=header><article>{STORY}</article></body></html>",
    f"<div class='has-sidebar'><main>{STORY}</main></div>",
    f"<div class='with sidebar'><article>{STORY}</article><div class='sidebar'><p>Sign up now</p></div></div>",
    f"<article><div class='entry-header'>{STORY.replace('</h1>', '</h1></div>', 1)}</article>",
    f"<article>{STORY.replace('</h1>', '</h1><button>Listen', 1)}</article>",
    f"<article>{STORY}</article><ul><li class='comment'><p>I used to work there as a child, many years ago.</p><li class=comment>Me too.</ul>",
    f"<table><tr><td class='sidebar'><p>Weather for today and the coming week.</p><td><div>{STORY}</div></table>",
    f"<article>{STORY}</article><div class='comments'><article><p>A fine mill, and a fine story about it as well.</p></article></div>",
]


@pytest.mark.parametrize("page", SAME_STORY)
def test_names_of_elements_around_an_article_do_not_lose_it(page):
    text = page_text.extractor(MODEL)(pa.array([page])).to_pylist()[0]
    assert text == "\n\n".join(re.findall(r">([^<]+)</(?:h1|p)>", STORY))


def test_long_pages_are_cut_quickly():
    gains = [1.0 if k % 2 else -1.1 for k in range(8000)]
    edges = [(k, k + 1, 0.3) for k in range(7999)] + [(k, k + 2, 0.3) for k in range(7998)]
    start = time.monotonic()
    assert len(least_cost_labels(gains, edges)) == 8000
    assert time.monotonic() - start < 5


def test_articles_are_told_from_the_rest(spark):
    rows = spark.createDataFrame([(k, page) for k, page in enumerate(PAGES)], "page_id int, html string")
    found = rows.select("page_id", page_text.main_text(F.col("html")).alias("text")).collect()
    assert [row["text"] for row in sorted(found)] == list(PAGES.values())


@pytest.mark.parametrize("seed", range(20))
def test_minimum_cut_is_the_cheapest_labelling(seed):
    draw = random.Random(seed)
    gains = [draw.uniform(-3, 3) for _ in range(8)]
    edges = [(*draw.sample(range(8), 2), draw.uniform(0, 2)) for _ in range(12)]

    def cost(labels) -> float:
        against = sum(abs(g) for g, yes in zip(gains, labels) if (g > 0) != yes)
        return against + sum(w for a, b, w in edges if labels[a] != labels[b])

    assert cost(least_cost_labels(gains, edges)) == pytest.approx(min(map(cost, product([False, True], repeat=8))))
