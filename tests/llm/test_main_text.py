"""All pages are made up for the test."""

import random

import pytest

from clickstream.llm.main_text import extract_main_text, main_text
from tests.llm.conftest import random_words

LONG = "It rained, and the river rose; nobody in the village slept. At dawn, the bridge was gone."
LINKS = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(8))

AROUND = {
    "semantic": ("<nav><ul>%s</ul></nav><header><h2>The Daily</h2></header><div class='ad'>Buy now, today. Only here!</div><article>" % LINKS,
                 "</article><aside><p>Read this, too. It is short.</p></aside><footer>&copy; The Daily, 2026.</footer>"),
    "named": ("<div id='site-header'>The Daily</div><div class='cookie-notice'><p>We use cookies, as all do. Agree?</p></div><ul class='mainMenu'>%s</ul><div class='content'>" % LINKS,
              "<form><label>Your mail</label><input name=m><button>Send</button></form><section id='comments'><p>Great text, thank you! I read it twice.</p></section></div>"),
    "unnamed": ("<div><ul>%s</ul></div><div class='x1'>" % LINKS, "</div><div class='x2'><a href='/'>Imprint</a> <a href='/'>Contact</a></div>"),
}


@pytest.mark.parametrize("kind", AROUND)
def test_keeps_the_article_and_nothing_else(kind):
    before, after = AROUND[kind]
    html = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p><p>no';</script></head><body>"
            f"{before}<h1>Flood &amp; fear</h1><p>{LONG}</p><p><b>Short.<br><p>It  is\n<i>o</i>ver &lt;now&gt;.</p><!-- no --><ul><li>one<li>two</ul><p>{LONG}</p>{after}</body></html>")
    assert main_text(html) == f"Flood & fear {LONG} Short. It is over <now>. one two {LONG}"


def test_tables_links_and_unclosed_elements():
    html = f"<main><h1>A</h1><p>{LONG} <a href=x>See here</a>.<table><tr><td>1<td>2<tr><td>3</table><div>{LONG}</div>"
    assert main_text(html) == f"A {LONG} See here. 1 2 3 {LONG}"


def test_odd_pages(spark):
    pages = [None, "", " ", "<", "<p", "</p></div>", "plain, text", "<nav>menu</nav>", "<article></article>", "&#0;&bogus;", "<b>" * 3000 + "deep", "<article><p>" + "word, " * 50000]
    df = spark.createDataFrame([(i, None, h, "t", 1) for i, h in enumerate(pages + pages[6:7])], "page_id long, url string, html string, text string, element int")
    rows = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert len(rows) == len(pages) + 1
    assert [rows[i] for i in (0, 1, 2, 5, 7, 8)] == [""] * 6
    assert rows[6] == rows[12] == "plain, text" and rows[10] == "deep" and len(rows[11]) == 300000 - 1
    assert extract_main_text(df.limit(0)).collect() == []


def test_text_survives_any_layout():
    """Articles of random length come back whole from each of the layouts."""
    rng = random.Random(5)
    for _ in range(60):
        before, after = AROUND[rng.choice(["semantic", "named"])]
        parts = [random_words(rng, rng.choice([1, 3, 20, 200])) + rng.choice([".", ""]) for _ in range(rng.randrange(1, 8))]
        assert main_text(before + "".join(f"<p>{p}</p>" for p in parts) + after) == " ".join(parts)
