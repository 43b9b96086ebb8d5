"""The main text of web pages, by the template that pages of a site share.

1. Every page is cut into tokens: its containers, told apart by name and class,
   and whole blocks of text. For each site, the tokens that most pages have are
   grouped into equivalence classes, whose tokens occur equally often on every
   page. A sum of page numbers, each times the token's count there, stands for
   that vector of occurrences, so no site has to be brought together in one place.
2. A class that has a container is part of the site's template. Blocks of text
   in such a class come and go with the container: they are the template's own
   words, and no content.
3. The site's main container is the innermost one that still holds the text of
   its pages: half of it for an article, else over four fifths and the headings too.
   All slots below it are the main text, in page order. A page without that
   container gives its own article, or else all its slots.

Menus, footers, sidebars, notices, adverts, forms and comments are left out
wherever they are, known by their tags or by a whole class name; so are headers,
but for an article's own. A form around a whole page is none.

A missing or empty page has an empty text. Pages without a host form a site.
Repeated rows each get their result. Broken markup is read as far as it goes;
a tag that is never closed ends with the container around it. An empty table
gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.session import fresh_work_dir
from deskflow.sources.tables import read_table

# Fewer pages can have a block of text in common by chance.
FEW_PAGES = 10
# Share of a site's text that its main container holds, for articles and others.
ARTICLE_SHARE, OTHER_SHARE = 0.5, 0.8

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>
    |<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S | re.I | re.X)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_EMPTY = {"br", "hr", "img", "input", "link", "meta", "wbr", "area", "base", "col", "embed", "source", "track"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "em", "font", "i", "kbd", "mark", "q", "s", "samp",
           "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_ARTICLE = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Containers that can hold a whole article.
_LAYOUT = {"html", "body", "div", "section", "table", "td", *_ARTICLE}
# Tags, and names in the class, id or role of a tag, that mark what isn't content.
_ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "head", "title", "menu", "button", "select", "dialog"}
_ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "cookie",
                "cookies", "footer", "header", "menu", "nav", "navigation", "newsletter", "notice", "popup", "promo",
                "related", "share", "sidebar", "sponsored", "subscribe"}
# Words that may stand beside them in a name without changing what it means.
_PLACES = {"area", "bar", "block", "bottom", "box", "container", "global", "inner", "left", "list", "right", "section",
           "site", "top", "user", "widget", "wrapper"}


def _names_aside(name: str) -> bool:
    words = set(re.split("[-_]+", name))
    return not words.isdisjoint(_ASIDE_WORDS) and words <= _ASIDE_WORDS | _PLACES


class Container:
    """An open tag. ``label`` is its name and class, without names that have a number."""
    __slots__ = ("name", "label", "is_aside", "is_article")

    def __init__(self, name: str, rest: str, around: list[Container]):
        names = sorted({w for found in _LABEL.findall(rest) for w in "".join(found).lower().split()})
        self.name, self.label = name, ".".join([name, *(w for w in names if not re.search("[0-9]", w))])
        self.is_article = name in _ARTICLE
        if self.is_article or name in {"html", "body"} or name in _HEADINGS:
            self.is_aside = False
        elif name == "header":
            self.is_aside = not any(c.is_article for c in around)
        else:
            self.is_aside = name in _ASIDE_TAGS or any(map(_names_aside, names))
        if self.is_article or name == "h1":
            for c in around:
                c.is_aside = c.is_aside and c.name != "form"


def walk(page: str) -> Iterator[tuple[str, object, list[Container]]]:
    """Everything in a page in order, as (kind, value, open containers).

    Kinds are ``text``, ``break`` for the bounds of a block, ``open`` and
    ``close`` with the container.
    """
    stack: list[Container] = []
    open_names: Counter = Counter()
    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            yield "text", page[at:tag.start()], stack
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name not in _INLINE:
            yield "break", None, stack
        if name in _EMPTY or name in _INLINE:
            continue
        if not tag["close"]:
            stack.append(Container(name, tag["rest"], stack))
            open_names[name] += 1
            yield "open", stack[-1], stack
        elif open_names[name]:
            while True:
                last = stack.pop()
                open_names[last.name] -= 1
                if last.name == name:
                    break
            yield "close", last, stack
    if at < len(page):
        yield "text", page[at:], stack


def _plain(pieces: list[str]) -> str:
    return " ".join("".join(pieces).split())


def blocks(page: str) -> list[tuple[str, list[Container]]]:
    """Blocks of content with the containers they lie in."""
    found = []
    pieces: list[str] = []
    around: list[Container] = []
    for kind, value, stack in chain(walk(page), [("break", None, [])]):
        if kind == "text":
            if not pieces:
                around = list(stack)
            pieces.append(html.unescape(value))
        elif pieces:
            if text := _plain(pieces):
                found.append((text, around))
            pieces = []
    # What is an aside is known only at the end of the page.
    return [(text, around) for text, around in found if not any(c.is_aside for c in around)]


def _digest(text: str) -> str:
    return "#" + xxhash.xxh3_64_hexdigest(text.encode("utf-8", "replace"))


def tokens(page: str) -> dict[str, list[int]]:
    """The tokens of a page's content: ``[times, characters, headings, depth]``.

    Characters and headings are those within a container; containers that are
    only parts of an article have none. The empty token stands for the page.
    """
    found = {"": [1, 0, 0, 0]}
    seen = set()
    for text, around in blocks(page):
        found.setdefault(_digest(text), [0, 0, 0, 0])[0] += 1
        heading = any(c.name == "h1" for c in around)
        holders = {""}
        in_article = False
        for depth, c in enumerate(around, 1):
            if c.name not in _LAYOUT:
                continue
            if id(c) not in seen:
                seen.add(id(c))
                found.setdefault("<" + c.label, [0, 0, 0, depth])[0] += 1
            if c.is_article or not in_article:
                holders.add("<" + c.label)
            in_article = in_article or c.is_article
        for label in holders:
            found[label][1] += len(text)
            found[label][2] += heading
    return found


def site_templates(pages: DataFrame, folder: str) -> DataFrame:
    """``site``, its ``main`` container and the digests of its ``fixed`` texts,
    from ``page_no``, ``site`` and ``html``. ``folder`` is a new folder."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(site, number, token, *values) for site, number, page in zip(batch["site"], batch["page_no"], batch["html"])
                    for token, values in tokens(page).items()]
            yield pd.DataFrame(rows, columns=["site", "page_no", "token", "n", "chars", "headings", "depth"])

    counted = pages.select("site", "page_no", "html").mapInPandas(
        count, "site string, page_no bigint, token string, n bigint, chars bigint, headings bigint, depth bigint")
    weight = F.xxhash64("page_no").cast("decimal(20,0)") * F.col("n").cast("decimal(10,0)")
    counted.groupBy("site", "token").agg(
        F.sum(weight).alias("vector"), F.count(F.lit(1)).alias("pages"), F.sum("chars").alias("chars"),
        F.sum("headings").alias("headings"), F.max("depth").alias("depth"),
    ).where(f"token NOT LIKE '#%' OR pages >= {FEW_PAGES}").write.parquet(folder)
    vectors = pages.sparkSession.read.parquet(folder)

    whole = vectors.where("token = ''").selectExpr("site", "pages AS site_pages", "chars AS site_chars", "headings AS site_headings")
    # At most twice as many tokens as an average page has are on half of the pages.
    frequent = vectors.where("token <> ''").join(whole, "site").where("2 * pages >= site_pages")
    is_article = F.col("token").rlike(rf"^<({'|'.join(sorted(_ARTICLE))})(\.|$)")
    holds = F.when(is_article, F.col("chars") >= ARTICLE_SHARE * F.col("site_chars")).otherwise(
        (F.col("chars") > OTHER_SHARE * F.col("site_chars")) & (F.col("headings") == F.col("site_headings")))
    container = F.when(F.col("token").startswith("<"), F.struct(is_article.alias("is_article"), "depth", F.substring("token", 2, 1 << 30).alias("label")))
    classes = frequent.groupBy("site", "vector").agg(
        F.max(F.when(holds, container)).alias("main"), F.count(container).alias("containers"),
        F.collect_list(F.when(F.col("token").startswith("#"), F.col("token"))).alias("texts"))
    fixed = F.when(F.col("containers") > 0, F.col("texts"))
    return classes.groupBy("site").agg(F.max("main")["label"].alias("main"), F.flatten(F.collect_list(fixed)).alias("fixed"))


def main_text(page: str | None, main: str | None, fixed: set[str]) -> str:
    """The main text of a page, given the template of its site."""
    found = blocks(page or "")
    below = [text for text, around in found if any(c.label == main for c in around)] \
        or [text for text, around in found if any(c.is_article for c in around)] or [text for text, _ in found]
    # A page that has nothing of its own is one of many copies.
    return " ".join([text for text in below if _digest(text) not in fixed] or below)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    spark = pages.sparkSession
    folder = fresh_work_dir(spark, "site-templates")
    site = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[^/]*//([^/?#]*)", 1))
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), site.alias("site"))
    numbered = known.withColumn("page_no", F.monotonically_increasing_id())
    site_templates(numbered, f"{folder}/tokens").write.parquet(f"{folder}/templates")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [main_text(page, main, set(() if fixed is None else fixed))
                     for page, main, fixed in zip(batch["html"], batch["main"], batch["fixed"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": found})

    return known.join(spark.read.parquet(f"{folder}/templates"), "site", "left").select("page_id", "url", "html", "main", "fixed") \
        .mapInPandas(extract, "page_id bigint, url string, text string")


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    found = extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
