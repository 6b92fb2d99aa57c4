"""Main text of web pages: the contiguous region of a page with the highest score.

Every word of a page scores by the kinds of elements it stands in, however often they are nested,
every tag costs a little, and one linear scan finds the best contiguous run. Words in an
``<article>`` always count for the region. The weights come from a bounded sample of pages that mark their
own content with ``<article>`` or ``<main>``: log-odds that words inside an element of that name or
class belong to the content, and for each tag the share of its uses outside the content. Inside the
region, elements that are never article text (menus, forms, adverts, reader comments, ...) are left
out.
"""

from __future__ import annotations

import html as references
import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.llm.corpus import corpus_table

#: No tag runs past the next "<" outside quotes, so that broken ones are passed in linear time. Quotes count after
#: an equals sign only.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<attributes>(?:=\s*(?:"[^"]*"|'[^']*')|[^<>])*+)>
      | <[!?/][^<>]*>""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that mark the content of a page.
CONTENT = {"article", "main"}
#: Elements that are never article text. A header is one outside the content only.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
#: What a form around a whole page holds, as opposed to one to fill in.
FORM_MARKS = re.compile(r"<(?:(article|main|h1)\b|/form\b)", re.IGNORECASE)
#: Classes, ids and roles that say the same: these words, alone or with words for places and parts.
ASIDE_WORDS = re.compile(
    "ads?|advert|adverts|advertisement|advertising|banner|breadcrumb|breadcrumbs|comment|comments|consent|cookie|"
    "cookies|disqus|footer|menu|modal|nav|navbar|navigation|newsletter|notice|notices|popup|promo|related|replies|"
    "share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget")
PART_WORDS = re.compile(
    "area|bar|block|bottom|box|container|content|footer|global|header|inner|item|items|left|links|list|main|page|post|"
    "posts|right|section|site|top|wrap|wrapper|[0-9]*")
#: Elements that stand within a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
MOST = 4.0  # a word's largest weight either way; one element's name or class adds half of it at most
TAG_COST = 0.05
ARTICLE_LEAST = 1.0  # a word's smallest weight in an article, outside asides; more than the tags around it cost


def _names_aside(words: list[str]) -> bool:
    """Whether a class such as ``cookie-banner`` or ``site-footer`` names an aside; ``has-sidebar`` does not."""
    asides = [bool(ASIDE_WORDS.fullmatch(w)) for w in words]
    return any(asides) and all(aside or PART_WORDS.fullmatch(w) for aside, w in zip(asides, words))


class Element:
    """An open element: its name, what it and its ancestors add up to, and its words so far.

    A name or class that repeats among the ancestors, such as nested wrappers, counts once.
    """

    __slots__ = ("name", "features", "counted", "weight", "content", "article", "aside", "words")

    def __init__(self, name: str, attributes: str, parent: Element | None, weights: dict[str, float], wraps: bool = False):
        names = {w for m in NAMED.finditer(attributes) for w in "".join(m.groups("")).lower().split()}
        parts = [re.split(r"[^a-z0-9]+", w) for w in names]
        marked = {w for words in parts for w in words}
        self.name, self.features = name, [name, *("." + w for w in sorted(marked) if w)]
        before = parent.counted if parent else frozenset()
        new = [f for f in self.features if f in weights and f not in before]
        self.counted = before.union(new) if new else before
        self.weight = (parent.weight if parent else 0.0) + sum(weights[f] for f in new)
        self.content = name in CONTENT or bool(parent and parent.content)
        self.article = name == "article" or bool(parent and parent.article)
        page = name in ("html", "body") or name in CONTENT  # these name the kind of page, not of element
        self.aside = bool(parent and parent.aside) or name in ASIDE and not wraps or (
            name == "header" and not self.content) or not page and any(map(_names_aside, parts))
        self.words = [0, 0]


def walk(page: str, weights: dict[str, float], closed=lambda element: None) -> Iterator[tuple[Element, str, str]]:
    """(innermost open element, tag name or "", text) for every tag and every text between tags.

    ``closed`` is called with every element once its words are counted, as content and as other.
    An end tag closes the elements left open inside its own; one without a start is passed over.
    """
    root = Element("", "", None, weights)
    open_, names, at = [root], Counter(), 0
    forms = [(m.start(), bool(m[1])) for m in FORM_MARKS.finditer(page)]

    def leave() -> None:
        element = open_.pop()
        names[element.name] -= 1
        for i in (0, 1):
            open_[-1].words[i] += element.words[i]
        closed(element)

    def text(raw: str) -> tuple[Element, str, str]:
        found = references.unescape(raw)
        top = open_[-1]
        top.words[top.aside or not top.content] += len(found.split())
        return top, "", found

    for tag in TAG.finditer(page):
        if tag.start() > at:
            yield text(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if not tag["end"]:
            if name == "p" and open_[-1].name == "p":
                leave()
            # A form that holds a heading or an article before it ends is there for the page's sake.
            nearest = bisect(forms, (at,)) if name == "form" else len(forms)
            element = Element(name, tag["attributes"], open_[-1], weights, nearest < len(forms) and forms[nearest][1])
            if name not in VOID:
                open_.append(element)
                names[name] += 1
        elif names[name] > 0:
            while open_[-1].name != name:
                leave()
            leave()
        yield open_[-1], name, ""
    if at < len(page):
        yield text(page[at:])
    while len(open_) > 1:
        leave()
    closed(root)


def word_counts(page: str) -> list[tuple[str, int, int]]:
    """(feature, words in the content, other words) of a page that marks its content, else nothing.
    Feature "" is the whole page; "<p" counts uses of a tag instead of words."""
    counts: dict[str, list[int]] = {}

    def add(feature: str, content: int, other: int) -> None:
        both = counts.setdefault(feature, [0, 0])
        both[0] += content
        both[1] += other

    for element, tag, _ in walk(page, {}, lambda e: [add(f, *e.words) for f in e.features]):
        if tag:
            inside = element.content and not element.aside
            add("<" + tag, inside, not inside)
    return [(f, *both) for f, both in counts.items()] if counts.keys() & CONTENT else []


def fit_weights(pages: DataFrame, sample: int = 2000) -> dict[str, float]:
    """Weights from about ``sample`` of the pages (column html), chosen by the hash of their text.
    Without pages that mark their content, every word outside known asides counts as content."""
    n = max(1, pages.count())
    schema = "feature string, content long, other long"

    def count(batches):
        for batch in batches:
            yield pd.DataFrame([row for page in batch["html"] for row in word_counts(page)],
                               columns=["feature", "content", "other"])

    drawn = pages.select("html").where("html is not null").where(
        F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < (1 << 20) * min(1.0, sample / n))
    counted = {r.feature: (r.content, r.other) for r in drawn.mapInPandas(count, schema).groupBy("feature").agg(
        F.sum("content").alias("content"), F.sum("other").alias("other")).collect()}
    odds = {f: math.log((content + 1) / (other + 1)) for f, (content, other) in counted.items() if f[:1] != "<"}
    base = odds.get("", 1.0)
    weights = {f: max(-MOST / 2, min(MOST / 2, value - base)) for f, value in odds.items()} | {"": base}
    return weights | {f: -TAG_COST * other / (content + other) for f, (content, other) in counted.items() if f[:1] == "<"}


def best_run(scores: list[float]) -> tuple[int, int]:
    """First and past-the-last index of the contiguous run with the highest positive sum; (0, 0) if
    there is none. Of equal runs the first is taken."""
    best, total, start, run = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, run = total, (start, i + 1)
    return run


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best region: white space within a block is one space, blocks are joined by a
    line break. NULL and pages without content give an empty text."""
    items, scores = [], []
    for element, tag, text in walk(page or "", weights):
        if tag:
            score = weights.get("<" + tag, -TAG_COST)
        else:
            # Asides are left out anyway, so one in the middle should not part an article.
            least = ARTICLE_LEAST if element.article else -MOST
            weight = -TAG_COST if element.aside else max(least, min(MOST, element.weight))
            score = weight * len(text.split())
        items.append((tag, "" if element.aside else text))
        scores.append(score)
    first, last = best_run(scores)
    raw = "".join(text if not tag else " " if tag == "br" else "" if tag in INLINE else "\0"
                  for tag, text in ((t, x.replace("\0", " ")) for t, x in items[first:last]))
    return "\n".join(block for block in (" ".join(b.split()) for b in raw.split("\0")) if block)


def main_texts(html: str, weights: dict[str, float]) -> Column:
    """The main texts of the pages in column ``html``."""
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, weights) for page in pages], dtype=object)

    return F.pandas_udf(extract, "string")(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = corpus_table(spark, folder, "pages")
    return (pages.select("page_id", "url", main_texts("html", fit_weights(pages)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
