import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from llm.rows import odd_texts
from pyspark.sql import functions as F

from waveshape.llm.main_text import TAG, WORD, best_region, extract_main_text, learn_weights, main_text, pieces

WEIGHTS = {"word p": 1.5, "word h1": 2.0, "p": -0.1, "/p": -0.1, "h1": -0.1, "/h1": -0.1, "article": -9.0, "/article": -9.0}
PAGE = """<html><head><title>Shop &amp; news</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Home page of a shop</a></header><nav><ul><li>One<li>Two</ul></nav>
<div class="cookie-notice"><p>We use cookies, do you agree with that at all?</p></div>
<article><h1>A  title</h1><!-- <p>no</p> --><p>First &lt;b&gt; <b>bold</b>\n text.<br>Next line
<div class='ad'><p>Buy this now</p></div><p>Second.<form><input value=">">Send</form></p>
<section id="comments"><p>Nice article, thank you so much for it.</p></section></article>
<aside><p>Read more of our stories here today</p></aside><footer>&copy; nobody</footer></body></html>"""


def test_article_without_anything_around_it():
    assert main_text(PAGE, WEIGHTS) == "A title\n\nFirst <b> bold text. Next line\n\nSecond."


@pytest.mark.parametrize("aside", [
    '<img class="banner" src="a.png">', '<hr class="footer">', '<br class="ad">', '<p>One<img class="ad"></p>',
    '<p class="promo">Buy', '<p class="promo">Buy <b>now', '<ul><li class="share">Buy</ul>', '<ol><li class="share"><p>Buy</ol>',
    '<dl><dt class="ad">Buy<dd class="ad">now</dl>', '<table><tr class="ad"><td>Buy</table>', '<section><div class="ad">Buy</section>',
    '<div class="ad"><p>Buy<script>"</article>"</script> now</div>', '<div class="ad"><ul><li>Buy<li>now</ul></p>or never</div>',
    '<a class="share"><div>Buy</a></div>', '<h2 class="share">Buy</h3>', '<div class="ad"><div>Buy</div><img>now</div>',
])
def test_text_behind_an_aside_stays(aside):
    page = f"<body><article><p>First.</p>{aside}<p>Second.</p><p>Third.</article><p>"
    text = "".join(text for kind, text, _ in pieces(page) if kind.startswith("word"))
    assert text.replace("One", "") == "First.Second.Third."


def test_only_the_marked_sibling_is_left_out():
    page = '<ul><li>one<li class="share">two<ul><li>three</ul>four<li>five</ul><table><tr><td>six<td class="ad">seven<td>eight</table>'
    assert [text for kind, text, _ in pieces(page) if kind.startswith("word")] == ["one", "five", "six", "eight"]


def test_articles_of_the_pages(spark, data_root):
    """Each page's article, read by its own marks, is what the weights find."""
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    got = extract_main_text(pages, learn_weights(pages)).join(pages.select("page_id", "html"), "page_id").collect()
    assert len(got) == 250
    for row in got:
        article = re.search(r"<article>(.*?)(</article>|\Z)", row.html or "", re.S)
        blocks = re.split(r"</?(?:p|h1|div)[^>]*>", article[1]) if article else []
        want = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in blocks]
        assert re.sub(r"\s+", "", row.text) == re.sub(r"\s+", "", "".join(want))
        assert row.text.count("\n\n") + 1 == len([w for w in want if w])
        assert row.n_chars == len(row.text)


def test_odd_pages(spark):
    texts = odd_texts() + ["<", "<p", "<p>a", "a<script>", "<!-- ", "</p></p>", "<p class=>x</p>", "<a" * 2000, "<p>" * 20_000 + "deep"]
    rows = spark.createDataFrame([(k, None, t, "x") for k, t in enumerate(texts)], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(rows, learn_weights(rows)).collect()}
    assert len(got) == len(texts)
    assert [got[k] for k in range(4)] == ["", "", "", "word"]
    assert got[len(texts) - 1] == "deep"
    assert extract_main_text(rows.where(F.lit(False)), {}).collect() == []


def test_all_text_is_read_once():
    assert "".join(text for kind, text, _ in pieces("a<b>b</b>c<p>d") if kind.startswith("word")) == "abcd"


@pytest.fixture(scope="module")
def learnt(spark, data_root):
    return learn_weights(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


@pytest.mark.parametrize("before, after", [
    ("<header><h1>The Daily Page</h1><p>All the news of the town, every single day of the year.</p></header>", ""),
    ("<div><h1>The Daily Page</h1><p>All the news of the town.</p></div>", "<p>&copy; 2024 The Daily Page. All rights reserved.</p>"),
    ("<p>You are here: home, news, town</p>", "<div><div>Printed by the press of the town</div></div>"),
])
def test_unmarked_text_around_an_article_is_left_out(learnt, before, after):
    """Made-up pages: nothing but the region scan can tell these headers and footers."""
    article = "<article><h1>A bridge</h1><p>The town has a new bridge over the river, and everyone may cross it.</p><ul><li>It is long<li>Free</ul></article>"
    text = main_text(f"<html><body>{before}{article}{after}</body></html>", learnt)
    assert text == "A bridge\n\nThe town has a new bridge over the river, and everyone may cross it.\n\nIt is long\n\nFree"


@pytest.mark.parametrize("element, kept", [
    ('<h2 id="share-prices">Text</h2>', True), ('<h2 id="comments">Text</h2>', True), ('<p class="social">Text</p>', True),
    ('<div class="ad-free-zone">Text</div>', True), ('<div data-id="ad">Text</div>', True),
    ('<div class="social">Text</div>', False), ('<div class="post share-buttons">Text</div>', False), ('<div id="ad-slot-3">Text</div>', False),
    ('<p class="advert">Text</p>', False), ("<section id=comments>Text</section>", False), ('<header class="x">Text</header>', True),
])
def test_names_of_asides(learnt, element, kept):
    text = main_text(f"<body><article><p>First words.</p>{element}<p>Last words.</p></article>", learnt)
    assert text == ("First words.\n\nText\n\nLast words." if kept else "First words.\n\nLast words.")


@given(st.lists(st.tuples(st.sampled_from(["word p", "word li", "word x", "p", "/p", "article", "x"]), st.integers(0, 4)), max_size=25))
def test_best_region_equals_a_search_over_all(kinds):
    weights = {"word p": 0.75, "word li": 0.25, "p": -0.5, "/p": -0.5, "article": -3.0}
    page = [(kind, "", words if kind.startswith("word") else 0) for kind, words in kinds]
    scores = [words * weights.get(kind, WORD) if kind.startswith("word") else weights.get(kind, TAG) for kind, _, words in page]
    best = max((sum(scores[a:b]) for a in range(len(page)) for b in range(a + 1, len(page) + 1)), default=0.0)
    start, end = best_region(page, weights)
    assert sum(scores[start:end]) == pytest.approx(max(best, 0.0))
