from __future__ import annotations

import os
import re
from collections import Counter

from deskflow.llm import main_text as m
from deskflow.sources.tables import read_table

PAGES = "page_id bigint, url string, html string, site string, page_no bigint"


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body>{body}</body></html>"


def test_slots_and_asides(spark):
    # Made-up pages of a site with articles, one without, and odd ones.
    shop = "<div class='top'>Our shop</div><div id=x><p>Text of {0} &amp; more<p>a<b>b</b>c  {1}</div><div class=sidebar>no {1}</div><footer>f</footer>"
    rows = [(i, f"http://shop.example/{i}", page(shop.format(i, i * "long text "))) for i in range(1, 5)]
    rows += [
        (10, "http://news.example/a", page("<nav>menu</nav><article><h1>Head</h1><p><b>one<br><p>two &lt; 3</p>"
                                           "<form>mail</form><div class='user-comments'>me too</div></article><footer>f</footer>")),
        (11, "http://news.example/b", "<article>cut < off <!-- x"), (12, None, None), (13, "no url", ""), (13, "no url", ""),
        (14, "http://one.example", "<p title='a>b'>x</p>" + "<div>" * 3000 + "deep"),
    ]
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows], PAGES)
    found = [(r.page_id, r.text) for r in m.extract_main_text(table).collect()]
    assert len(found) == len(rows)
    texts = dict(found)
    assert texts[2] == "Text of 2 & more abc long text long text"
    assert texts[10] == "Head one two < 3" and texts[11] == "cut < off"
    assert texts[12] == texts[13] == "" and texts[14] == "x deep"
    assert m.extract_main_text(table.where("false")).count() == 0


def test_whole_articles_come_out(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r.page_id: r for r in m.main_text_of_pages(spark, folder).collect()}
    for r in read_table(spark, folder, "pages").collect():
        inner = re.search("<article>(.*)</article>", r.html or "", re.S)
        plain = re.sub("<[^>]*>", " ", inner[1]) if inner else ""
        for reference, sign in (("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
            plain = plain.replace(reference, sign)
        assert found[r.page_id].text == " ".join(plain.split()) and found[r.page_id].n_chars == len(found[r.page_id].text)


def test_layouts_keep_their_whole_text(spark):
    # Made-up pages whose class names or layout could mislead.
    pages = {
        '<body class="no-sidebar"><article><h1>A</h1><p>b</p></article>': "A b",
        '<article class="share-enabled"><p>whole text</p></article>': "whole text",
        '<article><header><h1 class="entry-header">Title</h1></header><p>text</p><footer>tags</footer></article>': "Title text",
        "<form><div><h1>Title</h1><p>text</p></div></form><form>mail</form>": "Title text",
        "<div class=site-header>Shop</div><div><h2>H</h2><ul><li>one<li>two</ul><blockquote>q</blockquote></div>": "H one two q",
        "<main><article>first</article><article>second</article></main><div class='cookie-banner'>ok?</div>": "first second",
    }
    rows = [(i, f"http://site{i}.example/", html, "", 0) for i, html in enumerate(pages)]
    found = {r.page_id: r.text for r in m.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert [found[i] for i in range(len(rows))] == list(pages.values())


def test_template_text_matches_plain_classes(spark, scratch):
    # Made-up sites, one with articles. Every other box of a site says the same.
    bodies = {"with.example": "<article><h1>Head {0}</h1><p>Text {0}</p>{1}<p>Same</p></article><div class=x>Other {0}</div>",
              "without.example": "<div class=top>Our site</div><div class=story><h1>Head {0}</h1><p>A longer text {0} that tells the story</p>{1}</div>"}
    box = "<div class=offer>Buy now</div>"
    rows = [(i, f"http://{site}/{i}", body.format(i, box if i % 4 else ""), site, i) for site, body in bodies.items() for i in range(24)]
    table = spark.createDataFrame(rows, PAGES)
    templates = {r.site: r for r in m.site_templates(table, f"{scratch}/tokens").collect()}
    for site in bodies:
        vectors = {}
        for _, _, html, of, number in rows:
            for token, (n, *_) in m.tokens(html).items() if of == site else ():
                vectors.setdefault(token, Counter())[number] = n
        boxes = [v for token, v in vectors.items() if token.startswith("<")]
        fixed = {t for t, v in vectors.items() if t.startswith("#") and len(v) >= 12 and v in boxes}
        assert set(templates[site].fixed) == fixed and m._digest("Buy now") in fixed
    assert templates["with.example"].main == "article" and templates["without.example"].main == "div.story"
    found = {r.url: r.text for r in m.extract_main_text(table).collect()}
    assert found["http://with.example/3"] == "Head 3 Text 3"
    assert found["http://without.example/5"] == "Head 5 A longer text 5 that tells the story"
