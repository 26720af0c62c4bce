"""The main text of web pages, chosen by boosted trees over the nodes of the page.

A page becomes a list of elements in page order. Trees score each element by its tag, the words in
its class and id, its place among its siblings, and how dense text and links are below it. The
decoder then takes the best set of elements in which everything kept has kept ancestors, so a
paragraph cannot survive inside a dropped sidebar.

The trees learn from page layouts that this module arranges itself, where each part's role is known.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import common, trees

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head title script style noscript template svg iframe object canvas button select option textarea math audio video".split())
RAW = frozenset("script style textarea title iframe noscript".split())
#: What an opening tag closes when it stands directly inside.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Words in class, id and role that name a part beside the text, and the text itself.
BESIDE = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion footer form header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related reply replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
TEXT = frozenset("article articlebody body content entry main post prose story text".split())

_TEXT = re.compile(r"[^<]+")
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
#: The rest of most tags. Longer ones are read step by step.
_SHORT = re.compile(r"""[^>"']{0,99}+(?:(?:"[^"]{0,999}+"|'[^']{0,999}+')[^>"']{0,99}+){0,9}+>""")
_STOP = re.compile("[>\"']")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[A-Za-z][a-z]*")


class Tokens:
    """Reads a page's tags and texts in order, in time that grows with its length.

    A tag ends at the first ``>`` outside quotes; a ``<`` without such an end is text. On broken
    markup every ``<`` could search the whole rest of the page for its end. So the quotes at which
    a search failed are remembered, and a later search that comes to one of them gives up.
    """

    def __init__(self, source: str):
        self.source, self.last_end = source, source.rfind(">")
        self.dead: set[int] = set()
        self.stop = -1

    def _end(self, at: int) -> int:
        """The place after the ``>`` that ends the tag, or -1."""
        if at > self.last_end:
            return -1
        if short := _SHORT.match(self.source, at):
            return short.end()
        if self.stop < at:
            self.stop = _STOP.search(self.source, at).start()
        stop, passed = self.stop, []
        while stop not in self.dead:
            if self.source[stop] == ">":
                return stop + 1
            passed.append(stop)
            closing = self.source.find(self.source[stop], stop + 1)
            found = _STOP.search(self.source, closing + 1) if closing >= 0 else None
            if found is None:
                break
            stop = found.start()
        self.dead.update(passed)
        return -1

    def __call__(self, at: int) -> tuple[int, str | None, str, bool]:
        """What stands at ``at``: its end, a tag's name or None, its attributes or the text, and whether it closes."""
        source = self.source
        if text := _TEXT.match(source, at):
            return text.end(), None, text[0], False
        if source.startswith("<!--", at):
            end = source.find("-->", at + 4)
            return (end + 3 if end >= 0 else len(source)), None, "", False
        if source.startswith(("<!", "<?"), at) and at < self.last_end:
            return source.find(">", at) + 1, None, "", False
        if (tag := _TAG.match(source, at)) and (end := self._end(tag.end())) >= 0:
            return end, tag[2].lower(), source[tag.end() : end - 1], bool(tag[1])
        return at + 1, None, "<", False


class Page:
    """Block elements in page order, with their parents, and the text blocks they hold."""

    def __init__(self, source: str | None):
        self.tags, self.parents, self.names = ["html"], [-1], [frozenset()]
        self.blocks: list[tuple[int, str]] = []
        self.links = [0]
        self._read(source or "")

    def _read(self, source: str) -> None:
        stack, hidden, linked, words = [("html", 0)], 0, 0, []
        # how many elements of each kind are open, and of inline ones within each block, with its depth
        opened, within = Counter(), [(0, Counter())]

        def end_block() -> None:
            text = " ".join(html.unescape("".join(words)).split())
            if text:
                self.blocks.append((stack[-1][1], text))
            words.clear()

        def push(tag: str, element: int) -> None:
            if tag in INLINE:
                within[-1][1][tag] += 1
            else:
                opened[tag] += 1
                within.append((len(stack), Counter()))
            stack.append((tag, element))

        def close(depth: int) -> None:
            nonlocal hidden, linked
            while len(stack) > depth:
                tag = stack[-1][0]
                if tag in HIDDEN:
                    hidden -= 1
                elif tag == "a":
                    linked -= 1
                elif tag not in INLINE and not hidden:
                    end_block()
                if tag in INLINE:
                    within[-1][1][tag] -= 1
                else:
                    opened[tag] -= 1
                    within.pop()
                stack.pop()

        at, read = 0, Tokens(source)
        while at < len(source):
            at, tag, rest, closing = read(at)
            if tag is None:
                if not hidden and rest:
                    words.append(rest)
                    if linked:
                        self.links[stack[-1][1]] += len(rest)
                continue
            if closing:
                if (within[-1][1] if tag in INLINE else opened)[tag]:
                    close(next(d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag))
                continue
            if tag == "br" or tag == "wbr":
                words.append(" " if tag == "br" else "")
                continue
            if tag in INLINE:
                push(tag, stack[-1][1])
                linked += tag == "a"
                continue
            if tag in HIDDEN:
                if tag in RAW:
                    end = re.compile(f"</{tag}", re.I).search(source, at)
                    at = end.start() if end else len(source)
                if not rest.endswith("/"):
                    push(tag, stack[-1][1])
                    hidden += 1
                continue
            if hidden and tag == "body":
                close(1)
            if hidden:
                continue
            depth = within[-1][0]
            if depth and (stack[depth][0] == "p" or stack[depth][0] in CLOSES.get(tag, ())):
                close(depth)
            end_block()
            if tag not in VOID and tag not in ("html", "body"):
                values = " ".join(a or b or c for a, b, c in _NAMES.findall(rest))
                self.parents.append(stack[-1][1])
                self.tags.append(tag)
                self.names.append(frozenset(x.lower() for x in _PARTS.findall(values)))
                self.links.append(0)
                push(tag, len(self.tags) - 1)
        close(1)
        end_block()


#: Tags that say what a part is; each is a feature of its own.
TAGS = ("nav", "header", "footer", "aside", "form", "article", "main", "section", "div", "p", "li", "ul")


def features(page: Page) -> np.ndarray:
    """One row per element: own tag and names, those above, place, and density of the subtree."""
    n = len(page.tags)
    parents = np.array(page.parents)
    own = np.zeros((n, len(TAGS) + 3))
    for i, (tag, names) in enumerate(zip(page.tags, page.names)):
        if tag in TAGS:
            own[i, TAGS.index(tag)] = 1
        own[i, -3:] = tag[0] == "h" and tag[1:].isdigit(), bool(names & BESIDE), bool(names & TEXT)
    chars, stops, links, below = np.zeros(n), np.zeros(n), np.array(page.links, float), np.ones(n)
    for i, text in page.blocks:
        chars[i] += len(text)
        stops[i] += text.count(".") + text.count(",")
    depth, siblings, place = np.zeros(n), np.zeros(n), np.zeros(n)
    for i in range(1, n):
        depth[i], place[i] = depth[parents[i]] + 1, siblings[parents[i]]
        siblings[parents[i]] += 1
    for i in range(n - 1, 0, -1):
        for column in (chars, stops, links, below):
            column[parents[i]] += column[i]
    above = np.where(parents >= 0, parents, 0)
    size = np.maximum(chars, 1)
    rest = [depth, siblings, place, siblings[above], np.log1p(chars), links / size, stops / size, below / size, chars / max(chars[0], 1)]
    return np.hstack([own, own[above], np.stack(rest, 1)])


def _layouts(count: int, seed: int = 11) -> Iterator[str]:
    """Pages in many arrangements. Words that belong to the main text begin with ``k``."""
    rng = np.random.default_rng(seed)
    pick = lambda *options: options[rng.integers(len(options))]
    chance = lambda p: rng.random() < p

    def text(kept: bool, most: int) -> str:
        n = int(rng.integers(1, most))
        return " ".join(("k" if kept else "x") * int(rng.integers(2, 9)) + pick("", "", "", "", ",", ".") for _ in range(n)) + "."

    def named(kind: str, names: tuple) -> str:
        return f'{kind} {pick("class", "id")}="{pick(*names)}"' if chance(0.8) else f'{kind} class="{pick(*names)} box"'

    def wrap(opening: str, inner: str) -> str:
        return f"<{opening}>{inner}</{opening.split()[0]}>"

    links = lambda: wrap("ul", "".join(f'<li><a href="#">{text(False, 3)}</a></li>' for _ in range(rng.integers(2, 9))))
    paragraphs = lambda kept, most: "".join(wrap("p", text(kept, pick(4, 30, 120))) for _ in range(rng.integers(1, most)))
    beside = sorted(BESIDE)

    def part() -> str:
        inner = pick(links, lambda: text(False, 25), lambda: paragraphs(False, 4))()
        return wrap(pick("nav", "aside", "form", "footer", *(named(pick("div", "section", "div"), beside) for _ in range(5))), inner)

    for _ in range(count):
        inner = wrap(pick("h1", "h1", "h2"), text(True, 10)) if chance(0.9) else ""
        for _ in range(rng.integers(1, 7)):
            inner += pick(lambda: paragraphs(True, 6), lambda: paragraphs(True, 6), lambda: wrap("h2", text(True, 6)), lambda: wrap(pick("ul", "ol"), "".join(wrap("li", text(True, 15)) for _ in range(4))), lambda: wrap("blockquote", paragraphs(True, 3)), lambda: wrap(pick("section", "div"), paragraphs(True, 4)), lambda: wrap("table", wrap("tr", wrap("td", text(True, 8)) * 2)))()
            if chance(0.2):
                inner += part()
        body = wrap(pick("article", "article", "main", "div", *(named("div", sorted(TEXT)) for _ in range(2))), inner)
        if chance(0.4):
            body = wrap(pick("main", "div", named("div", ("page", "wrapper", "container"))), body + (part() if chance(0.5) else ""))
        before = "".join(part() for _ in range(rng.integers(0, 4)))
        yield pick("", wrap("header", links() + text(False, 6))) + before + body + "".join(part() for _ in range(rng.integers(0, 4))) + pick("", wrap("footer", text(False, 15)))


@functools.cache
def model(pages: int = 700) -> list:
    """Boosted trees that tell elements with main text below them from all others."""
    xs, ys = [], []
    for source in _layouts(pages):
        page = Page(source)
        kept = np.zeros(len(page.tags))
        for i, text in page.blocks:
            while text[0] == "k" and i >= 0:
                kept[i], i = 1, page.parents[i]
        xs.append(features(page)[1:])
        ys.append(kept[1:])
    return trees.boost(np.vstack(xs), np.concatenate(ys))


def decode(page: Page, scores: np.ndarray) -> str:
    """Blocks of the best set of elements in which each has its parent: keep a subtree if it gains."""
    gain = scores.copy()
    for i in range(len(gain) - 1, 0, -1):
        gain[page.parents[i]] += max(gain[i], 0.0)
    kept = [True]
    for i in range(1, len(gain)):
        kept.append(kept[page.parents[i]] and gain[i] > 0)
    return "\n\n".join(text for i, text in page.blocks if kept[i])


def extract(sources: list[str | None], boosted: list) -> list[str]:
    pages = [Page(x) for x in sources]
    if not pages:
        return []
    rows = [features(p) for p in pages]
    scores = sum(trees.predict(t, np.vstack(rows)) for t in boosted)
    return [decode(p, s) for p, s in zip(pages, np.split(scores, np.cumsum([len(r) for r in rows])[:-1]))]


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the page's main text with blocks two line feeds apart.

    Null and empty pages give an empty text. Unclosed and misnested tags are repaired as browsers
    do for paragraphs and list items. Other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for k in range(0, rows.num_rows, 500):
                part = rows.slice(k, 500)
                texts = extract(part.column("html").to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and the number of characters."""
    return main_text(common.table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
