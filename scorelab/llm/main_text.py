"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is a row of text blocks.  A classifier says how much each block looks
like content, from its surroundings and its own text.  Blocks that follow each
other or have the same parent should rather go together.  The labelling of
least total cost is a minimum cut: the classifier's scores are capacities to
the two terminals, and neighbours are joined by edges.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.session import ship_package
from scorelab.sources.tables import read_table

#: Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template head title select option textarea button svg math iframe "
                   "object canvas audio video".split())
#: Elements that end the text block before them.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search "
                   "section summary table tbody tfoot thead tr ul".split())
#: Items of lists, and which open items end where one begins ...
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}
#: ... even with such elements still open inside them.
INSIDE_ITEMS = frozenset(("p", "div", "address"))
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: What it says for a block being content that it lies in such an element ...
ELEMENTS = {"article": 4.0, "main": 2.0}
#: ... or in one with such a word in its class, id or role.
WANTED = re.compile(r"(?<![a-z])(article|content|story|entry|post|main|body|text)(?![a-z])")
WANTED_SCORE = 2.0
#: Elements that hold boilerplate, and words in the names of others that do.
UNWANTED_ELEMENTS = frozenset("nav footer aside form menu dialog search header".split())
UNWANTED = re.compile(
    r"(?<![a-z])(ads?|advert\w*|adbox|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|popup|modal|overlay|"
    r"newsletter|subscribe|signup|login|sidebar|side|menu|nav\w*|breadcrumbs?|footer|header|masthead|social|share|"
    r"sharing|related|recommended|comments?|commentlist|repl(?:y|ies)|disqus|widget|search|toolbar|pagination|pager|"
    r"copyright|legal|disclaimer|complementary|contentinfo|tags)(?![a-z])")
UNWANTED_SCORE = -9.0
#: Names that tell of a page's state or layout, not of what the element holds: has-sidebar, comments-open.
STATE = re.compile(r"(has|with|no|without|is)[-_].*|.*[-_](open|closed|enabled|disabled|on|off|layout)")
#: Names of elements that hold an article and its own header.
ARTICLE = frozenset(("article", "post", "entry", "story"))

NEXT, SIBLING = 0.8, 0.8  # what it costs to part neighbouring blocks, and those of one parent


def is_unwanted(tag: str, names: list[str], in_article: bool) -> bool:
    """Whether an element's tag or names (class, id and role) call it boilerplate.

    An element that is also called an article, or content, is so only by a whole
    name: a post of the category "legal" is none, a comment is.  The header of an
    article belongs to it.
    """
    if tag in UNWANTED_ELEMENTS and not (tag == "header" and in_article):
        return True
    whole = tag in ELEMENTS or any(WANTED.fullmatch(x) for x in names)
    found = {m.group(1) for x in names if not STATE.fullmatch(x)
             for m in ([UNWANTED.fullmatch(x)] if whole else UNWANTED.finditer(x)) if m}
    return bool(found - {"header"} if in_article else found)


class PageBlocks(HTMLParser):
    """Collects text blocks (text, share of text in links, element, parent) and the elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, int, int]] = []
        self.open = [("", False, 0, 0)]  # element, whether in an article, number, depth of the item a next one ends
        self.elements = [(0, 0.0, False, False)]  # by number: parent, own score, unwanted, main part or heading
        self.names: Counter[str] = Counter()  # of the open elements
        self.silent: list[str] = []
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                number = self.open[-1][2]
                parent = self.open[-2][2] if self.open[-1][0] in ("p", "li", "tr") else number
                self.blocks.append((text, min(1.0, self.linked / len(text)), number, parent))
            self.parts, self.linked = [], 0

    def close_elements(self, depth: int) -> None:
        """Close the open elements from this depth on."""
        while len(self.open) > depth:
            self.names[self.open.pop()[0]] -= 1

    def handle_starttag(self, tag, attrs):
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.append(tag)
            elif tag in ("body", "article", "main", "nav") and self.silent[0] == "head":
                self.silent = []  # a head that was never closed
            else:
                return
        if tag in SILENT:
            self.silent = self.silent or [tag]
        elif tag in BLOCKS:
            self.end_block()
            if self.open[-1][0] == "p" or self.open[-1][0] == tag == "tr":
                self.close_elements(len(self.open) - 1)  # it ends where the next one begins
            if tag in VOID:
                return
            item = self.open[-1][3]
            if item and self.open[item][0] in ITEMS.get(tag, ()):
                self.close_elements(item)
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
            names = [] if tag in ("html", "body") else names
            _, in_article, parent, _ = self.open[-1]
            unwanted = is_unwanted(tag, names, in_article) or any(k == "hidden" for k, _ in attrs)
            score = ELEMENTS.get(tag, 0.0) + (WANTED_SCORE if any(map(WANTED.search, names)) else 0.0)
            self.elements.append((parent, 0.0 if unwanted else score, unwanted, tag in ("main", "h1")))
            in_article = not unwanted and (in_article or tag == "article" or not ARTICLE.isdisjoint(names))
            depth = len(self.open) if tag in ITEMS else self.open[-1][3] if tag in INSIDE_ITEMS else 0
            self.open.append((tag, in_article, len(self.elements) - 1, depth))
            self.names[tag] += 1
        elif tag == "a":
            self.links = 1  # links don't lie in each other
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in SILENT:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.end_block()
            if self.names[tag]:  # else nothing of that name is open
                depth = len(self.open) - 1
                while self.open[depth][0] != tag:
                    depth -= 1
                self.close_elements(depth)

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def surroundings(self) -> list[float]:
        """For each element, what it and all around it say for the text in it being content.

        All within boilerplate is boilerplate.  But an element that holds the main
        heading and most of the page's text is a wrapper, whatever it is called.
        """
        size = [0.0] * len(self.elements)
        heading = [x[3] for x in self.elements]
        for text, linked, number, _ in self.blocks:
            size[number] += len(text) * (1 - linked)
        for number in range(len(size) - 1, 0, -1):  # from the inside out
            parent = self.elements[number][0]
            size[parent] += size[number]
            heading[parent] |= heading[number]
        scores, outside = [0.0], [True]
        for number, (parent, own, unwanted, _) in enumerate(self.elements[1:], 1):
            outside.append(outside[parent] and not (unwanted and not (heading[number] and 2 * size[number] > size[0])))
            scores.append(scores[parent] + own if outside[number] else UNWANTED_SCORE)
        return scores


def content_score(text: str, linked: float, around: float) -> float:
    """How much speaks for a block being content, as log-odds; below zero it is boilerplate."""
    return around + 0.6 * (math.log1p(len(text)) - 3.5) + (0.5 if text[-1] in ".!?:…\"”»" else -0.3) - 4.0 * linked


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are on the source's side of a minimum cut.

    A positive score is the capacity from the source to the node, a negative one
    that to the sink; edges carry flow both ways.
    """
    left = list(scores)
    capacity: list[dict[int, float]] = [{} for _ in scores]
    for a, b, c in edges:
        capacity[a][b] = capacity[a].get(b, 0.0) + c
        capacity[b][a] = capacity[b].get(a, 0.0) + c
    inside = [False] * len(scores)
    for start in range(len(scores)):
        while left[start] > 1e-9 and not inside[start]:
            came, queue, end = {start: start}, [start], -1
            for node in queue:
                if left[node] < -1e-9:
                    end = node
                    break
                for other, c in capacity[node].items():
                    if c > 1e-9 and other not in came and not inside[other]:
                        came[other] = node
                        queue.append(other)
            if end < 0:  # nothing more flows out of what was reached
                for node in queue:
                    inside[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(left[start], -left[end], *(capacity[b][a] for a, b in zip(path, path[1:])))
            left[start] -= flow
            left[end] += flow
            for a, b in zip(path, path[1:]):
                capacity[b][a] -= flow
                capacity[a][b] += flow
    return inside


def main_text(html: str | None) -> str:
    """The content blocks of a page, a line for each; empty if there are none."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    around = page.surroundings()
    edges, last = [], {}
    for i, (_, _, _, parent) in enumerate(page.blocks):
        if i:
            edges.append((i - 1, i, NEXT))
        if parent in last:
            edges.append((last[parent], i, SIBLING))
        last[parent] = i
    content = minimum_cut([content_score(text, linked, around[i]) for text, linked, i, _ in page.blocks], edges)
    return "\n".join(block[0] for block, keep in zip(page.blocks, content) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    ``text`` is the article without menus, page headers and footers, sidebars,
    notices, adverts, forms, scripts, styles and readers' comments: one line for
    each block, character references decoded, white space within a block as one
    space.  It is empty where nothing looks like content and for null or empty
    html.  Other columns are ignored.
    """
    ship_package(pages.sparkSession)

    def run(batches):
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return pages.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the pages table."""
    return extract_pages(read_table(spark, data_dir, "pages"))
