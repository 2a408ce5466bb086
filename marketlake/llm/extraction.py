"""Main text of web pages, by boosted trees over the nodes of the document tree.

Each element is described by its tag, the words of its class, id and role, its depth, its place among
its siblings, and how much text, links and markup its subtree holds. The trees tell whether a
subtree holds any main text. Decisions are made from the top down: below an element that is dropped
nothing is kept, and a child needs clear evidence to differ from its parent.

Training needs no labelled pages. Pages that mark their main text with `<article>` or `<main>` are the
examples; typical page furniture is added around them, and lists, tables and captions within. Tags and
attributes are hidden in half of them, so that the trees also learn from structure alone.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.boosting import Trees, fit_trees
from marketlake.sources.raw import read_raw

#: About how many pages the trees learn from.
SAMPLE_PAGES = 400
#: Pages of up to so many characters can be examples; longer ones would only slow the training down.
SAMPLE_CHARS = 200_000
#: Comments and elements without text for readers are single tokens. A head may lack its end tag, and an
#: svg that closes itself is an ordinary empty element.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<head\b(?:(?!<(?:head|body)\b).)+?</head\s*>|<title\b[^<]*(?:<(?!/?(?:title|head|body)\b)[^<]*)*(?:</title\s*>)?"
    r"|<(script|style|noscript|template|textarea|iframe|svg(?!(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>))\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
#: A tag that ends at the next `>`, in quotes or not.
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>")
_HIDDEN_STARTS = frozenset("!hHtTsSnNiI")
ATTRIBUTES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup svg "
                   "time tt u var wbr".split())
#: These are no elements of the tree: it stands for the body, and the others hold no text.
LEFT_OUT = frozenset("html head body base link meta".split())
PLAIN = frozenset("article main p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Starting one of these ends an open one of the same group.
ENDED_BY_NEXT = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: Tags and attribute words that features count, by kind.
TAGS = ["article main", "p", "h1 h2 h3 h4 h5 h6", "nav menu", "header", "footer", "aside", "form button input select", "ul ol li", "a", "div section",
        "blockquote pre figure table"]
WORDS = [r"article|content|entry|main|post|story|text|body", r"nav|menu|breadcrumb|toolbar|pagination|pager|tabs", r"head|banner|masthead|logo",
         r"foot|copyright|legal|imprint", r"side|aside|widget|related|recommend|trending|popular", r"comment|reply|replies|disqus|discussion|respond",
         r"cookie|consent|notice|alert|popup|modal|overlay|gdpr|message", r"\bads?\b|advert|sponsor|promo|teaser|outbrain|taboola",
         r"form|login|signup|subscribe|newsletter|search", r"share|social|tags|meta|author|byline"]
_KNOWN_TAGS = {tag: k for k, tags in enumerate(TAGS) for tag in tags.split()}
_KNOWN_WORDS = [re.compile(w) for w in WORDS]
_MEANING: dict[str, tuple[int, ...]] = {}


def tags_of(source: str) -> Iterator[tuple[int, int, str | None, bool, str]]:
    """Markup in page order: start, end, tag (None for comments and the like), whether it closes, attributes.

    From a tag on whose quotes never close, quotes are no longer heeded in tags. So every part of a page is scanned a
    few times at most, however broken it is.
    """
    at, last, form = 0, source.rfind(">"), TAG
    while (start := source.find("<", at)) >= 0:
        at = start + 1
        following = source[at : at + 1]
        if hidden := HIDDEN.match(source, start) if following in _HIDDEN_STARTS else None:
            yield start, (at := hidden.end()), None, False, ""
        elif start > last:
            continue
        elif following in ("!", "?"):
            yield start, (at := source.index(">", start) + 1), None, False, ""
        elif following == "/" or following.isalpha():
            tag = form.match(source, start)
            if not tag and (tag := PLAIN_TAG.match(source, start)):
                form = PLAIN_TAG
            if tag:
                at = tag.end()
                yield start, at, tag[2].lower(), tag[1] == "/", tag[3]


class Page:
    """Elements in page order: parent, tag and attribute words; and pieces of text with their element.

    Text and inline elements that stand directly in the body form paragraphs, as if `<p>` were around
    them, up to the next block; `loose` has these.
    """

    def __init__(self, source: str):
        self.parents, self.tags, self.words, self.pieces = [-1], ["html"], [""], []
        self.loose: set[int] = set()
        stack, at = [0], 0
        for start, end, tag, closes, attributes in tags_of(source):
            if start > at:
                self._say(stack, source[at:start])
            at = end
            if tag is None:
                continue
            if closes:
                self._close(stack, tag)
            elif tag not in LEFT_OUT:
                if tag not in INLINE and len(stack) > 1 and stack[1] in self.loose:
                    del stack[1:]
                elif tag in INLINE and tag not in VOID and len(stack) == 1:
                    self._open_loose(stack)
                if tag in ENDED_BY_NEXT:
                    self._end_open(stack, ENDED_BY_NEXT[tag].split())
                elif tag not in INLINE and any(self.tags[n] == "p" for n in stack[-4:]):
                    self._close(stack, "p")
                self.parents.append(stack[-1])
                self.tags.append(tag)
                self.words.append(" ".join(a[1] or a[2] or a[3] for a in ATTRIBUTES.findall(attributes)).lower() if attributes else "")
                if tag not in VOID and not attributes.endswith("/"):
                    stack.append(len(self.tags) - 1)
                elif tag == "br":
                    self.pieces.append((stack[-1], " "))
        if at < len(source):
            self._say(stack, source[at:])

    def _say(self, stack: list[int], piece: str) -> None:
        if len(stack) == 1 and not piece.isspace():
            self._open_loose(stack)
        self.pieces.append((stack[-1], piece))

    def _open_loose(self, stack: list[int]) -> None:
        self.parents.append(0)
        self.tags.append("p")
        self.words.append("")
        stack.append(len(self.tags) - 1)
        self.loose.add(stack[-1])

    def _close(self, stack: list[int], tag: str) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if self.tags[stack[depth]] == tag:
                del stack[depth:]
                return

    def _end_open(self, stack: list[int], group: list[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if self.tags[stack[depth]] in group:
                del stack[depth:]
                return
            if self.tags[stack[depth]] in ("ul", "ol", "dl", "table", "select"):
                return

    def features(self) -> np.ndarray:
        """A row of numbers for each element."""
        n = len(self.tags)
        parents = np.array(self.parents)
        text, marks, links, nodes, depth = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n), np.zeros(n)
        for node, piece in self.pieces:
            size = len(piece)
            text[node] += size
            marks[node] += piece.count(".") + piece.count(",")
        is_link = np.array([t == "a" for t in self.tags])
        own = text.copy()
        for node in range(n - 1, 0, -1):  # children come after their parents
            parent = self.parents[node]
            if is_link[node]:
                links[node] = text[node]
            text[parent] += text[node]
            marks[parent] += marks[node]
            links[parent] += links[node]
            nodes[parent] += nodes[node]
        siblings = np.bincount(parents[1:], minlength=n) if n > 1 else np.zeros(n)
        place, seen = np.zeros(n), np.zeros(n)
        kinds = np.zeros((n, len(TAGS) + len(WORDS)))
        inside = np.zeros((n, len(TAGS) + len(WORDS)))
        for node in range(n):
            parent = self.parents[node]
            if parent >= 0:
                depth[node] = depth[parent] + 1
                place[node] = seen[parent]
                seen[parent] += 1
                inside[node] = np.maximum(inside[parent], kinds[parent])
            held = _meaning(self.tags[node], self.words[node])
            if held:
                kinds[node, held] = 1
        up = np.maximum(parents, 0)
        total = max(text[0], 1)
        return np.column_stack((
            np.log1p(text), text / total, own / (text + 1), links / (text + 1), marks / (text + 1), np.log1p(nodes), text / nodes, depth, place,
            siblings[up], place / np.maximum(siblings[up], 1), np.log1p(text[up]), text[up] / total, links[up] / (text[up] + 1), kinds, inside))

    def kept(self, trees: Trees, features: np.ndarray | None = None) -> list[bool]:
        """Whether each element's own text is main text: top-down, with part of the parent's evidence."""
        margin = trees.margin(self.features() if features is None else features).tolist()
        out, evidence = [True], [0.0]
        for node in range(1, len(margin)):
            parent = self.parents[node]
            if self.tags[node] in INLINE:  # goes with the block that it stands in
                out.append(out[parent])
                evidence.append(evidence[parent])
            else:
                evidence.append(margin[node] + 0.5 * max(-6.0, min(6.0, evidence[parent])))
                out.append(out[parent] and evidence[node] > 0)
        out[0] = False  # holds only space between blocks
        if not any(out):  # without clear evidence anywhere, plain text directly in the body is the main text
            for node in range(1, len(out)):
                out[node] = out[self.parents[node]] or self.parents[node] == 0 and self.tags[node] in PLAIN
        return out

    def text(self, kept: list[bool]) -> str:
        """Blocks of kept text in page order, one a line."""
        blocks: list[list[str]] = []
        last, count = None, len(self.tags)
        block = list(range(count))
        for node in range(1, count):
            if self.tags[node] in INLINE:
                block[node] = block[self.parents[node]]
        for node, piece in self.pieces:
            if kept[node]:
                if block[node] != last:
                    blocks.append([])
                    last = block[node]
                blocks[-1].append(piece)
            elif not piece.isspace():
                last = None
        lines = (" ".join("".join(html.unescape(piece) for piece in b).split()) for b in blocks)
        return "\n".join(line for line in lines if line)


def _meaning(tag: str, words: str) -> tuple[int, ...]:
    """The features that a tag and its attribute words set."""
    key = f"{tag} {words}"
    if key not in _MEANING:
        if len(_MEANING) > 20_000:
            _MEANING.clear()
        tags = [_KNOWN_TAGS[tag]] if tag in _KNOWN_TAGS else []
        _MEANING[key] = (*tags, *(len(TAGS) + k for k, w in enumerate(_KNOWN_WORDS) if words and w.search(words)))
    return _MEANING[key]


#: Typical page furniture for training pages: markup with places for text, before (0), inside at the end
#: of (1) or after (2) the main text.
FURNITURE = [
    (0, '<header class="site-header"><div class="logo">{0}</div><p>{1}</p></header>'), (0, '<div class="top-menu"><a href="/">{0}</a> <a href="/">{1}</a></div>'),
    (0, '<div id="cookie-notice"><p>{1}</p><button>{0}</button></div>'), (1, '<div class="comments"><h3>{0}</h3><div class="comment"><p>{1}</p><p>{2}</p></div></div>'),
    (1, '<div class="share"><a href="/">{0}</a></div>'), (1, '<aside class="related"><h3>{0}</h3><ul><li><a href="/">{1}</a></li></ul></aside>'),
    (1, '<form class="newsletter"><p>{1}</p><input name="mail"><button>{0}</button></form>'), (2, '<section id="comments"><p>{2}</p><p>{1}</p></section>'),
    (2, '<div class="sidebar"><h3>{0}</h3><p>{1}</p></div>'), (2, '<aside><p>{1}</p><a href="/">{0}</a></aside>'), (2, '<div class="advert">{1}</div>'),
    (2, '<form><label>{0}</label><input name="q"></form>'), (2, '<div class="footer"><p>{1}</p></div>'),
]


#: What articles hold besides headings and paragraphs, with places for text.
CONTENT = [
    "<ul><li>{0}</li><li>{1}</li></ul>", "<ol><li><p>{1}</p></li><li>{0}</li><li>{0}</li></ol>", '<ul class="list"><li>{0}</li><li><a href="/">{0}</a> {1}</li></ul>',
    "<table><tr><th>{0}</th><th>{0}</th></tr><tr><td>{0}</td><td>{1}</td></tr></table>", "<table><tbody><tr><td>{0}</td></tr><tr><td>{0}</td></tr></tbody></table>",
    '<figure><img src="/i.png"><figcaption>{0}</figcaption></figure>', '<div class="image"><img src="/i.png"><p class="caption">{1}</p></div>',
    "<dl><dt>{0}</dt><dd>{1}</dd></dl>", "<blockquote><p>{1}</p></blockquote>", "<pre><code>{0}</code></pre>", "<h3>{0}</h3>", "<section><h2>{0}</h2><p>{1}</p></section>",
]
#: Articles may begin with a header of their own.
OPENING = ["<header><h1>{0}</h1></header>", "<header><h1>{0}</h1><p>{1}</p></header>", '<div class="title"><h1>{0}</h1></div>']


def training_rows(source: str, draw: random.Random) -> tuple[np.ndarray, np.ndarray] | None:
    """Features and answers for the elements of a page that marks its main text; None for others."""
    opened = re.search(r"<(article|main)\b[^>]*>", source)
    closed = source.rfind(f"</{opened[1]}>") if opened else -1
    if closed < 0:
        return None
    if draw.random() < 0.3:  # very short articles occur too
        short = source.find("</p>", opened.end(), closed)
        if short > 0:
            source = source[: min(short, opened.end() + draw.randint(20, 400))] + source[closed:]
            closed = source.rfind(f"</{opened[1]}>")
    words = re.sub(r"<[^>]*>", " ", source[opened.end() : closed]).split() or ["text"]

    def said(count: int) -> str:
        begin = draw.randrange(len(words))
        return " ".join(words[begin : begin + count])

    inner = source[opened.end() : closed]
    if draw.random() < 0.7:
        places = [m.end() for m in re.finditer(r"</(?:p|h[1-6])>", inner)] + [len(inner)] * 2
        for place in sorted(draw.choices(places, k=draw.randint(1, 3)), reverse=True):
            inner = inner[:place] + draw.choice(CONTENT).format(said(draw.randint(1, 6)), said(draw.randint(3, 30))) + inner[place:]
    if draw.random() < 0.2:
        inner = draw.choice(OPENING).format(said(draw.randint(1, 6)), said(draw.randint(3, 20))) + inner
    source, closed = source[: opened.end()] + inner + source[closed:], opened.end() + len(inner)

    added = ["", "", ""]
    for where, markup in draw.sample(FURNITURE, draw.randint(0, 4)):
        added[where] += "<x-out>" + markup.format(said(3), said(draw.randint(5, 40)), said(draw.randint(3, 60))) + "</x-out>"
    page = Page(source[: opened.start()] + added[0] + "<x-main>" + source[opened.start() : closed] + added[1] + source[closed:].replace(
        ">", "></x-main>" + added[2], 1))
    # The two marks only tell the answers; they leave the tree before features are made.
    main, out, plain = [False], [False], [0]
    for node in range(1, len(page.tags)):
        parent = page.parents[node]
        main.append(main[parent] or page.tags[node] == "x-main")
        out.append(out[parent] or page.tags[node] == "x-out")
        plain.append(plain[parent] if page.tags[node][:2] == "x-" else node)
    kept = [n for n in range(len(page.tags)) if plain[n] == n]
    number = {n: i for i, n in enumerate(kept)}
    parents = [-1, *(number[plain[page.parents[n]]] for n in kept[1:])]
    answers = np.array([main[n] and not out[n] for n in kept], float)
    page.pieces = [(number[plain[n]], piece) for n, piece in page.pieces]
    page.tags, page.words, page.parents = [page.tags[n] for n in kept], [page.words[n] for n in kept], parents
    for node in range(len(kept) - 1, 0, -1):
        answers[parents[node]] = max(answers[parents[node]], answers[node])
    if draw.random() < 0.5:
        page.tags = [t if t in INLINE or t in ("p", "li", "ul") else "div" for t in page.tags]
        if draw.random() < 0.5:
            page.words = [""] * len(kept)
    blocks = np.array([t not in INLINE for t in page.tags])
    return page.features()[blocks], answers[blocks]


def learn_extraction(pages: DataFrame) -> Trees | None:
    """Train on about 400 different pages that mark their main text, chosen by a hash; None if there are none.

    Examples have fewer than 200,000 characters. Lists, tables, captions and other parts of articles are added to them.
    """
    marked = pages.where(F.length("html") < SAMPLE_CHARS).where(F.col("html").rlike(r"(?s)<(article|main)\b[^>]*>.*</\1>"))
    marked = marked.select("html", F.xxhash64("html").alias("hash"))
    share = min(1.0, SAMPLE_PAGES / max(1, marked.select("hash").distinct().count()))
    chosen = marked.where(F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000).select("html").distinct()
    draw, found = random.Random(9), []
    for source in sorted(r["html"] for r in chosen.collect()):
        found += [r for r in (training_rows(source, draw) for _ in range(2)) if r]
    if not found:
        return None
    rows, answers = np.concatenate([r for r, _ in found]), np.concatenate([a for _, a in found])
    weights = np.where(answers == 1, 0.5 / max(answers.mean(), 1e-6), 0.5 / max(1 - answers.mean(), 1e-6))
    return fit_trees(rows, answers, weights)


def extract_text(source: str | None, trees: Trees | None) -> str:
    """Main text of a page; without trained trees, all of its text."""
    page = Page(source or "")
    return page.text(page.kept(trees) if trees else [True] * len(page.tags))


def main_text(source: Column, trees: Trees | None) -> Column:
    """The main text of each whole page, blocks joined by line feeds; empty for NULL."""
    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([extract_text(p.as_py(), trees) for p in pages], pa.string())

    return texts(source)


def run_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_raw(spark, sf_dir, "pages")
    found = pages.select("page_id", "url", main_text(F.col("html"), learn_extraction(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
