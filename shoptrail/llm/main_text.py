"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is cut into blocks of text.  A classifier gives each block a cost for being
called boilerplate and one for being called content, from the elements around it, its
links and its length; these are its capacities from the source and to the sink.  Blocks
that follow each other, and siblings under one parent, are joined by edges that cost
something to cut.  The minimum cut is the cheapest labelling of the whole page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements within a line of text; all others begin a block of their own.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNREAD = set("script style noscript template title svg math iframe object canvas select textarea button".split())
# Evidence that the text inside an element is content (above 0) or not.
ELEMENTS = {"article": 7.0, "main": 4.0, "nav": -20.0, "header": -5.0, "footer": -20.0, "aside": -20.0, "form": -20.0,
            "dialog": -20.0, "menu": -20.0}
# A class or id names boilerplate as a whole, such as "sidebar" or "site-footer"; in
# "has-sidebar" or "comments-open" the word only tells the state of something else.
BOILERPLATE = (
    r"(?:ads?|advert[a-z0-9]*|banner|sponsor[a-z0-9]*|promo[a-z0-9]*|nav[a-z0-9]*|menu|sidebar|side|footer|header|masthead|"
    r"cookies?|consent|"
    r"notices?|alert|popup|modal|newsletter|subscribe|share|social|related|recommended|comments?|disqus|replies|breadcrumbs?|"
    r"login|search|pagination|copyright)")
PART = (r"(?:site|page|blog|main|post|posts|article|articles|entry|global|top|bottom|left|right|primary|secondary|inner|outer|"
        r"wrap|wrapper|container|content|body|text|area|section|box|block|bar|widget|list|item|items|links?|buttons?|form|"
        r"title|thread|respond|[0-9]+)")
NAMED_BOILERPLATE = re.compile(rf"(?:^|\s)(?:{PART}[_-]+)*{BOILERPLATE}(?:[_-]+(?:{PART}|{BOILERPLATE}))*(?:$|\s)", re.I)
# Comments of readers have many names: any word may stand before, but for those that tell a state.
NAMED_COMMENTS = re.compile(
    rf"(?:^|\s)(?:(?!(?:has|no|with|without|show|hide|allow)[_-])[a-z0-9]+[_-]+)*(?:comments?|replies|discussion)"
    rf"(?:[_-]+(?:{PART}|{BOILERPLATE}))*(?:$|\s)", re.I)
NAMED_CONTENT = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main)(?:[\s_-]?(?:body|text|content))?(?:$|\s)", re.I)
WORD_END = re.compile(r"(?<=[a-z])(?=[A-Z])")
NEXT, SIBLING = 0.8, 0.8


class Blocks(HTMLParser):
    """Blocks of a page: text, share of it in links, evidence from its elements, parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # element, evidence down to it, its number, how much of the evidence is from boilerplate
        # names, and how much of that is from names around its article
        self.open: list[tuple[str, float, int, float, float]] = []
        self.blocks: list[tuple[str, float, float, int, float]] = []
        self.marked = False   # some element says that it is content
        self.unnamed = False  # an article or main element stands outside named boilerplate
        self.text: list[str] = []
        self.linked = self.unread = self.links = self.elements = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            outer = [e for e in self.open if e[0] not in INLINE]
            evidence, around = (outer[-1][1], outer[-1][4]) if outer else (0.0, 0.0)
            self.blocks.append((text, min(1.0, self.linked / len(text)), evidence, outer[-2][2] if len(outer) > 1 else 0, around))
        self.text, self.linked = [], 0

    def _close(self, depth: int) -> None:
        for name, *_ in self.open[depth:]:
            self.unread -= name in UNREAD
            self.links -= name == "a"
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
            for depth in range(len(self.open) - 1, -1, -1):  # a block ends an open paragraph
                if self.open[depth][0] == "p":
                    self._close(depth)
                    break
                if self.open[depth][0] not in INLINE:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, evidence, _, names, around = self.open[-1] if self.open else ("", 0.0, 0, 0.0, 0.0)
        if tag in ("article", "main") and not any(e[0] in ("article", "main") for e in self.open):
            around = names
            self.unnamed |= names == 0
        evidence += ELEMENTS.get(tag, 0.0)
        self.marked |= tag in ("article", "main")
        if tag not in INLINE and tag not in ("html", "body"):
            values = dict(attrs)
            named = f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}"
            named = WORD_END.sub("-", named)
            if named != "  ":
                if NAMED_BOILERPLATE.search(named) or NAMED_COMMENTS.search(named):
                    evidence -= 20.0
                    names -= 20.0
                elif NAMED_CONTENT.search(named):
                    evidence += 4.0
                    self.marked = True
            if "hidden" in values:
                evidence -= 20.0
        self.elements += 1
        self.open.append((tag, evidence, self.elements, names, around))
        self.unread += tag in UNREAD
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                if tag not in INLINE:
                    self.flush()
                self._close(depth)
                return

    def handle_data(self, data):
        if not self.unread:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def content_evidence(text: str, linked: float, evidence: float, marked: bool) -> float:
    """The classifier: above 0 for content.  On a page that marks its content, other text
    is content only if it is long; on a plain page all text is, unless it is links."""
    return evidence + min(len(text) / 100, 3.0) + (-1.0 if marked else 0.5) - 4.0 * linked


def minimum_cut(terminal: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source, where a positive capacity joins a node to the
    source and a negative one to the sink; edges cut either way cost the same."""
    near: list[dict[int, float]] = [{} for _ in terminal]
    for a, b, cost in edges:
        near[a][b] = near[a].get(b, 0.0) + cost
        near[b][a] = near[b].get(a, 0.0) + cost
    left = list(terminal)

    # Nodes that no longer reach the sink: they stay with the source, and no later flow needs them.
    closed: set[int] = set()
    for start in range(len(left)):
        while left[start] > 1e-9 and start not in closed:
            came, queue, end = {start: start}, [start], None
            for node in queue:
                if left[node] < -1e-9:
                    end = node
                    break
                for other, room in near[node].items():
                    if room > 1e-9 and other not in came and other not in closed:
                        came[other] = node
                        queue.append(other)
            if end is None:
                closed.update(came)
                break
            path, node = [], end
            while node != start:
                path.append((came[node], node))
                node = came[node]
            flow = min([left[start], -left[end], *(near[a][b] for a, b in path)])
            left[start] -= flow
            left[end] += flow
            for a, b in path:
                near[a][b] -= flow
                near[b][a] += flow
    return [k in closed for k in range(len(terminal))]


def main_text(html: str | None) -> str:
    """The content blocks of a page in order, one to a line; empty for null or none."""
    if not html:
        return ""
    cut_off = html.rfind("<")   # a tag that the end of the page cuts off is no text
    if cut_off > html.rfind(">") and re.match("<[A-Za-z/!?]", html[cut_off:cut_off + 2]):
        html = html[:cut_off]
    page = Blocks()
    page.feed(html)
    page.close()
    page.flush()
    # An article in named boilerplate is a comment or a teaser beside the main one, but where
    # all articles are inside such names, the names are of wrappers and say nothing.
    terminal = [content_evidence(text, linked, evidence if page.unnamed else evidence - around, page.marked)
                for text, linked, evidence, _, around in page.blocks]
    edges, last = [], {}
    for k, (*_, parent, _) in enumerate(page.blocks):
        if k:
            edges.append((k - 1, k, NEXT))
        if parent in last:
            edges.append((last[parent], k, SIBLING))
        last[parent] = k
    return "\n".join(block[0] for block, kept in zip(page.blocks, minimum_cut(terminal, edges)) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``.  Null and empty pages
    give an empty text; rows repeated in the table are extracted one by one."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
