"""Main text of web pages by the maximum-scoring run of words and tags.

A page is a sequence of words and tags. Words score above zero and tags below: a little for tags that articles are made of, such as
paragraphs and headings, and a lot for those of menus and link lists. One linear scan finds the contiguous run with the
highest sum, and that run is the article. Each score is the logarithm of how much likelier the token is inside an
article than outside, counted on pages that mark their article with an ``article`` or ``main`` element. Where the page marks one, the run
ends at its borders. Blocks inside elements named as boilerplate take no part. Elements that hold the page's main article are no boilerplate,
whatever they are called, and neither are those that only say what they stand beside, such as "with-sidebar".

Pages without html (null or empty) or without an article have the text "". Repeated pages get equal texts, any length is
read whole, unclosed and misplaced tags are tolerated, and all columns of the input are kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]|"[^"]*"|'[^']*')*+)>|<[/!?][^>]*>|<[a-zA-Z][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "svg", "math", "textarea", "select", "button", "iframe", "object", "title",
          "canvas", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
         "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu",
         "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
SPACE = {"br", "td", "th"}
GENERIC = {"div", "span", "section", "html", "body", "ul", "ol", "li", "a", "table", "tr", "td", "tbody"}
#: Names of elements, classes and ids that mark boilerplate before any page was seen.
BOILERPLATE = {"nav", "navigation", "navbar", "menu", "footer", "aside", "sidebar", "form", "dialog", "header", "banner", "masthead", "ad", "ads",
               "advert", "advertisement", "sponsored", "promo", "cookie", "consent", "notice", "newsletter", "subscribe", "popup", "modal",
               "breadcrumb", "breadcrumbs", "pagination", "share", "social", "related", "comment", "comments", "disqus", "reply", "respond",
               "login", "search", "widget"}
ARTICLE = {"article", "main"}
#: Tags that articles are made of; they cost little before any page was seen.
FLOWING = ARTICLE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "code", "figure", "figcaption", "b", "i", "em", "strong", "u", "br",
                     "sub", "sup", "q", "cite", "img"}
LEAST = -0.02
#: In a class like "has-sidebar" the words after these name another element.
BESIDE = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_]+[a-z_-]+")
FAR_BELOW = -2.0


def _names(tag: str, attributes: str) -> list[str]:
    """What an element is called: its tag unless generic, and the parts of its classes, id and role."""
    names = [] if tag in GENERIC else [tag]
    if attributes:
        for value in NAMES.findall(attributes):
            own = [x for x in re.split(r"[^a-z]+", BESIDE.sub(" ", value.lower())) if x]
            # "post-header" holds a heading, "site-header" a menu.
            names += own if "site" in own or len(own) == 1 else [x for x in own if x != "header"]
    return names


def blocks(page: str, weights: dict[str, float]) -> tuple[list[tuple], list[tuple[int, int]]]:
    """Blocks of text in page order, and the articles that hold them.

    A block is its text, the tags opened since the last block, the context, whether an article holds it, and the names
    around it. The context is the lowest weight of all open elements. An article is its first block and the block
    after its last.
    """
    # Of every element: its parent, tag, names, first block, and whether an article holds it or it is one.
    nodes: list[tuple[int, str, list[str], int, bool]] = [(0, "", [], 0, False)]
    stack = [0]
    places: defaultdict[str, list[int]] = defaultdict(list)  # where in the stack each tag is open
    parts: list[str] = []
    found: list[tuple[str, list[str], int]] = []
    marked: list[tuple[int, int]] = []
    articles: list[tuple[bool, int, int, int]] = []
    ends = [0]  # characters up to each block
    tags: list[str] = []
    at = 0

    def close() -> None:
        nonlocal tags
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((text, tags, stack[-1]))
            ends.append(ends[-1] + len(text))
            tags = []

    def leave(depth: int) -> None:
        while len(stack) > depth:
            node = stack.pop()
            _, tag, _, first, _ = nodes[node]
            places[tag].pop()
            if tag in ARTICLE and first < len(found):
                marked.append((first, len(found)))
                articles.append((tag == "main", ends[-1] - ends[first], -node, node))

    while True:
        m = TOKEN.search(page, at)
        parts.append(page[at:m.start() if m else len(page)])
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in SILENT:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in BLOCK:
            close()
        elif tag in SPACE:
            parts.append(" ")
        if not m[1]:
            tags.append(tag)
        if tag in VOID:
            continue
        if m[1]:
            if places[tag]:
                leave(places[tag][-1])
            continue
        if tag in BLOCK and nodes[stack[-1]][1] == "p":  # a paragraph ends where the next block begins
            leave(len(stack) - 1)
        within = nodes[stack[-1]][4]
        names = [] if tag == "header" and within else _names(tag, m[3])  # an article's own heading
        places[tag].append(len(stack))
        nodes.append((stack[-1], tag, names, len(found), within or tag in ARTICLE))
        stack.append(len(nodes) - 1)
    close()
    leave(1)

    article = node = max(articles)[-1] if articles else 0
    outer = set()
    while node:
        outer.add(node)
        node = nodes[node][0]
    context: list[tuple[float, bool, frozenset[str]]] = [(0.0, False, frozenset())]
    for node, (parent, tag, names, _, within) in enumerate(nodes[1:], 1):
        low, _, around = context[parent]
        if node in outer or tag in ("html", "body"):
            names = [n for n in names if n not in BOILERPLATE]
        low = min([0.0 if node == article else low, *(weights.get(n, FAR_BELOW * 2 if n in BOILERPLATE else 0.0) for n in names)])
        context.append((low, within, around.union(names) if names else around))
    return [(text, opened, *context[node]) for text, opened, node in found], marked


def main_text(page: str, weights: dict[str, float]) -> str:
    """The article of one page: its blocks joined by an empty line."""
    found, marked = blocks(page, weights)
    word, other = weights["#word"], weights["#tag"]
    kept = [low > FAR_BELOW for _, _, low, *_ in found]
    scores = [len(text.split()) * (word + low) + sum(weights.get(f"<{tag}", LEAST if tag in FLOWING else other) for tag in tags) if keep else 0.0
              for keep, (text, tags, low, *_) in zip(kept, found, strict=True)]
    best, begin, end, total, start = 0.0, 0, 0, 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, begin, end = total, start, i + 1
    # Of the articles with at least half of the run's score, the smallest one.
    borders = [(last - first, max(first, begin), min(last, end)) for first, last in marked if first < end and begin < last]
    borders = [b for b in borders if 2 * sum(scores[b[1]:b[2]]) >= best]
    if borders:
        _, begin, end = min(borders)
    return "\n\n".join(found[i][0] for i in range(begin, end) if kept[i])


def fit_weights(pages: DataFrame, html_col: str = "html", max_pages: int = 5000, max_names: int = 10_000) -> dict[str, float]:
    """Scores of words, tags and element names from about ``max_pages`` pages that mark their article.

    The ``max_names`` names with most words are kept; names seen too seldom keep their first score.
    """
    share = min(1.0, max_pages / max(1, pages.count()))
    chosen = pages.select(html_col).where(F.pmod(F.xxhash64(html_col), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for batch in batches:
            for page in batch.column(0).to_pylist():
                if not page or not re.search("<(article|main)[ >]", page, re.I):
                    continue
                for text, tags, _, within, around in blocks(page, {})[0]:
                    n = len(text.split())
                    seen[within].update({"#word": n, "#tag": len(tags)} | dict.fromkeys(around, n))
                    if not BOILERPLATE.intersection(around):  # such a block is left out for its name, whatever its tags are
                        seen[within].update(f"<{tag}" for tag in tags)
        names = sorted(seen[True].keys() | seen[False].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([seen[True][n] for n in names], pa.int64()),
                                          pa.array([seen[False][n] for n in names], pa.int64())], names=["name", "inside", "outside"])

    sums = chosen.mapInArrow(count, "name string, inside long, outside long").groupBy("name").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    rows = {r.name: (r.inside, r.outside) for r in sums.orderBy(F.desc(F.col("inside") + F.col("outside")), "name").limit(max_names).collect()}
    (words_in, words_out), (tags_in, tags_out) = (rows.pop(k, (0, 0)) for k in ("#word", "#tag"))
    likelier = log((words_in + 90) / (words_in + tags_in + 100) * (words_out + tags_out + 100) / (words_out + 50))
    weights = {"#word": max(0.1, likelier), "#tag": min(-0.1, log(
        (tags_in + 10) / (words_in + tags_in + 100) * (words_out + tags_out + 100) / (tags_out + 50)))}
    for name, (inside, outside) in rows.items():
        if name.startswith("<"):
            tokens = (words_out + tags_out + 100) / (words_in + tags_in + 100)
            if inside + outside >= 20:
                weights[name] = min(LEAST, log((inside + 1) / (outside + 1) * tokens))
        elif inside + outside >= 100 and not (name in BOILERPLATE and inside > outside):
            weights[name] = log((inside + 1) / (words_in + 1) * (words_out + 1) / (outside + 1))
    return weights


def extract_text(page: Column, weights: dict[str, float]) -> Column:
    """The main text of the html ``page``."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p or "", weights) for p in pages.to_pylist()], pa.string())

    return extract(page)
