"""Main text of web pages: blocks, gradients, and pages the model wasn't taught on."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest

from churnframe.llm import main_text
from churnframe.llm.html_blocks import page_blocks
from churnframe.llm.jobs import page_texts
from churnframe.llm.main_text import WIDTH, Labeller, main_texts


def texts(html):
    return [b.text for b in page_blocks(html)]


def test_blocks():
    assert texts('<head><title>t</title></head><p>a&amp;b <b>c\n d<br>e<p>f<script>var x="</p>";</script> g') == ["a&b c d e", "f g"]
    assert texts("<ul><li>x<li>y</ul>z<!-- no --> &copy;&nbsp;1") == ["x", "y", "z © 1"]
    assert texts("") == [] and texts("plain &am <") == ["plain &am <"]
    assert page_blocks("<div class='Ad x'><p>q</div>r")[0].path == ("div ad x", "p")


def test_malformed_markup():
    """Made-up pages with sections that no browser knows, stray ends and broken tags."""
    assert texts("<p>a<![foo[bar]]>b") == ["ab"] and texts("<![if !IE]><p>x<![endif]>") == ["x"] and texts("a<![CDATA[b") == ["a<![CDATA[b"]
    rng = random.Random(0)
    parts = ["<", ">", "<!", "<![", "[", "]]>", "<p>", "</", "<div class=", "'", '"', "--", "<!--", "&#", "&#x110000;", "text ", "<?", "/>", "</b>", "<td", "\x00"]
    for _ in range(3000):
        page_blocks("".join(rng.choices(parts, k=12)))


def test_unclosed_tags_take_linear_memory():
    tracemalloc.start()
    blocks = page_blocks("<div class=story><b>word " * 50_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(blocks) == 50_000 and blocks[-1].named == 1 and peak < 100e6


def _page(article: str, menu: str) -> str:
    return f"<html><body><div{menu}><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div>{article}</body></html>"


def test_long_articles(frame):
    """Pages whose only articles have over 100,000 characters, made up here, with and without telling names."""
    prose = [" ".join(f"word{(i * 7 + k) % 997}" for i in range(60)) + "." for k in range(250)]
    for outer, menu in (("<article>{}</article>", " class=menu"), ("<div>{}</div>", "")):
        article = outer.format("".join(f"<p>{p}</p>" for p in prose))
        assert len(article) > 100_000
        pages = frame([(i, _page(article, menu)) for i in range(12)], "page_id long, html string")
        got = main_text.extract_main_text(pages, main_text.fit_labeller(pages)).collect()
        assert all(r["text"] == "\n\n".join(prose) for r in got)


def test_pages_that_teach_nothing_keep_their_text():
    pages = ["<p>one two three four five</p>", "<p>six seven eight nine ten</p>"]
    assert main_texts(pages, main_text.train_labeller(pages)) == ["one two three four five", "six seven eight nine ten"]


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = Labeller({k: w.astype(float) for k, w in Labeller.fresh(1).weights.items()})
    x, sizes = rng.random((3, 4, WIDTH)), np.array([4, 2, 3])
    labels = np.where(np.arange(4) < sizes[:, None], rng.integers(0, 2, (3, 4)), -1)

    def loss():
        p = model.scores(x, sizes)
        return -np.log(np.where(labels == 1, p, 1 - p))[labels >= 0].mean()

    slopes = model.slopes(x, sizes, labels)
    for name, w in model.weights.items():
        for at in rng.integers(0, w.size, 4):
            flat = w.reshape(-1)
            was = flat[at]
            flat[at] = was + 1e-3
            up = loss()
            flat[at] = was - 1e-3
            down = loss()
            flat[at] = was
            assert abs((up - down) / 2e-3 - slopes[name].reshape(-1)[at]) < 1e-4


@pytest.fixture(scope="module")
def pages(spark):
    return [r["html"] for r in spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "pages.parquet")).orderBy("page_id").collect()]


@pytest.fixture(scope="module")
def model(pages):
    return main_text.train_labeller(pages[:300])


def test_unseen_pages(pages, model):
    unseen = pages[300:1500]
    true = ["\n\n".join(b.text for b in page_blocks(h) if b.named == 1) for h in unseen]
    got = main_texts(unseen, model)
    wrong = [k for k in range(len(unseen)) if got[k] != true[k]]
    print("pages that differ", len(wrong))
    assert len(wrong) <= 2


def test_other_layout(pages, model):
    """The same articles in a page made up here, with reader comments and a sidebar."""
    right = total = 0
    for html in pages[400:480]:
        article = [b.text for b in page_blocks(html) if b.named == 1]
        dressed = (
            "<html><body><div class=menu><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div><div class=story>"
            + "".join(f"<p>{t}</p>" for t in article)
            + "</div><div class=sidebar><p>Read more here</p></div><div class=comments><p>I liked this one a lot, thanks.</p></div><footer>Imprint</footer></body></html>"
        ).replace("&", "&amp;")
        total += 1
        right += main_texts([dressed], model)[0] == "\n\n".join(article)
    print("layouts right", right, "of", total)
    assert right >= 0.9 * total


def test_odd_rows(spark, frame):
    rows = frame([(1, None, "x"), (None, "", "y"), (2, "<p>", None), (2, "<p>", None)], "page_id long, html string, text string")
    got = main_text.extract_main_text(rows, main_text.fit_labeller(rows))
    assert got.columns == ["page_id", "text"] and [r["text"] for r in got.collect()] == [""] * 4
    assert page_texts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() == spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "pages.parquet")).count()
