"""The main text of web pages, found by the ratios of their tag paths.

A page is cut into blocks of text, each with the path of tags from the root down to
it. Blocks of an article share few paths and hold long, punctuated text; those of
menus and notices hold short text, or links. So text length and punctuation are
summed for each path, their ratios are fused into one score, scores are smoothed within
and below each container (a short list item counts as part of the article around it),
and paths above a threshold are the article. What a page itself declares to be something
else (a navigation, form, advert or comment element) is left out before.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from cratedigger.llm.arrow_text import slices

#: Bytes of pages taken from a batch at once; a longer page goes alone.
PAGE_BYTES = 4 << 20

#: Weights of a path's mean text length, mean punctuation and text in all, each against the page's best.
WEIGHTS = (0.5, 0.2, 0.3)
#: How much of a container's score the containers in it have at least.
SMOOTHING = 0.5
#: Share of the page's best score that a path must reach.
THRESHOLD = 0.4
#: Share of linked text above which a path is a list of links.
LINKED = 0.8

#: Elements whose content is never text of an article.
SKIPPED = frozenset("script style noscript template head title iframe object canvas svg select datalist button textarea form nav footer aside dialog menu".split())
#: Elements whose raw content holds no markup.
RAW = frozenset("script style textarea title noscript iframe".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a block of text; all others start a block of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that group blocks; blocks side by side in one support each other.
CONTAINERS = frozenset("html body main article section div td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An element that a later start tag closes without an end tag.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that such a start tag doesn't reach across.
SCOPES = frozenset("ul ol dl table td th div article section main body html blockquote".split())

#: Words in a class, id or role that declare an element to be no part of an article.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner banners sponsor sponsored promo promotion promoted "
    "cookie cookies consent gdpr notice notices alert disclaimer menu menus nav navbar navigation breadcrumb breadcrumbs "
    "sidebar aside footer masthead topbar toolbar pagination pager search login signup subscribe subscription newsletter "
    "popup modal overlay widget widgets share sharing social related recommended trending copyright complementary contentinfo".split()
)
COMMENT_WORDS = frozenset("comment comments commentlist disqus respond replies discussion".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""",
    re.DOTALL,
)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW}
_NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NUMBERS = re.compile(r"\d+")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PUNCTUATION = re.compile(r"[.,;:!?…、。！，：；？،؟।]")


# --------------------------------------------------------------------------- blocks


@dataclass(slots=True, eq=False)
class Path:
    """A tag path, with what the blocks on it hold together."""

    container: Path | None  # the nearest path around it that groups blocks
    groups: bool
    in_body: bool = False
    steps: dict[str, Path] = field(default_factory=dict)
    blocks: int = 0
    length: int = 0
    linked: int = 0
    marks: int = 0
    score: float = 0.0


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    path: Path
    parent: Element | None = None
    block: Element | None = None  # the element itself, or the one that this inline one lies in
    words: frozenset[str] = frozenset()
    article: Element | None = None  # the outermost article around it
    holds_article: bool = False
    aside: bool = False


@dataclass(slots=True, eq=False)
class Block:
    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class PageReader:
    """Cuts a page into blocks of text. Broken markup is read as browsers do: what isn't
    closed ends with what is around it, and an end tag without a start counts for nothing.
    """

    def __init__(self, page: str):
        top = Element("", Path(None, True))
        top.block = top
        self.stack, self.elements, self.blocks = [top], [top], []
        self.open: Counter[str] = Counter()
        self.links = self.skipping = 0
        self.current: Block | None = None
        at = 0
        while at < len(page):
            found = _MARKUP.search(page, at)
            if text := page[at : found.start() if found else len(page)]:
                self._text(text)
            if not found:
                break
            at, tag = found.end(), (found[2] or "").lower()
            if not tag:  # a comment or declaration
                continue
            if tag == "br":
                self._text(" ")
            elif tag not in INLINE:
                self.current = None
            if found[1]:
                if self.open[tag]:
                    self._close(next(i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i].tag == tag))
            elif tag not in EMPTY:
                self._start(tag, found[3])
                if tag in RAW:
                    close = _RAW_END[tag].search(page, at)
                    at = close.start() if close else len(page)

    def _text(self, text: str) -> None:
        if self.skipping:
            return
        if self.current is None:
            self.current = Block(self.stack[-1].block)
            self.blocks.append(self.current)
        self.current.parts.append(text)
        if self.links:
            self.current.linked += len(text)

    def _close(self, place: int) -> None:
        for gone in self.stack[place:]:
            self.open[gone.tag] -= 1
            self.links -= gone.tag == "a"
            self.skipping -= gone.tag in SKIPPED
        del self.stack[place:]

    def _start(self, tag: str, attributes: str) -> None:
        inline = tag in INLINE
        closes = CLOSES.get(tag) or (set() if inline else {"p"} | (HEADINGS & {tag}))
        if any(self.open[t] for t in closes):
            for place in range(len(self.stack) - 1, 0, -1):
                if self.stack[place].tag in closes:
                    self._close(place)
                    break
                if self.stack[place].tag in SCOPES:
                    break
        parent = self.stack[-1]
        if inline:
            element = Element(tag, parent.path, parent, parent.block)
        else:
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
            step, steps = f"{tag}.{_NUMBERS.sub('', names)}", parent.path.steps  # item-1 and item-2 are one path
            if step not in steps:
                steps[step] = Path(parent.path if parent.path.groups else parent.path.container, tag in CONTAINERS, tag in ("html", "body"))
            words = frozenset() if tag in ("html", "body", "main") else frozenset(w.lower() for w in _WORDS.findall(names))
            element = Element(tag, steps[step], parent, None, words)
            element.block = element
        element.article = parent.article or (element if tag in ("article", "main") else None)
        self.stack.append(element)
        self.elements.append(element)
        self.open[tag] += 1
        self.links += tag == "a"
        self.skipping += tag in SKIPPED
        if tag in ("main", "h1") or (tag == "article" and not element.words & (SIDE_WORDS | COMMENT_WORDS)):
            while parent and not parent.holds_article:
                parent.holds_article, parent = True, parent.parent


def article_blocks(page: str) -> list[Block]:
    """The page's blocks of text, without what it declares to be no part of its article. A
    wrapper that holds the article is part of it whatever its name, and a page's header
    is none unless it lies in the article. A page with one article has no text outside."""
    reader = PageReader(page)
    for element in reader.elements[1:]:
        side = element.words & SIDE_WORDS and not element.holds_article
        comments = element.words & COMMENT_WORDS and not (element.holds_article and element.parent.path.in_body)
        element.aside = bool(element.parent.aside or side or comments or (element.tag == "header" and not element.article))
    blocks = []
    for block in reader.blocks:
        block.text = " ".join(unescape("".join(block.parts)).split())
        if block.text and not block.element.aside:
            blocks.append(block)
    articles = {b.element.article for b in blocks} - {None}
    return [b for b in blocks if b.element.article] if len(articles) == 1 else blocks


# --------------------------------------------------------------------------- paths


def score_paths(blocks: list[Block]) -> None:
    """Give the path of each block its score."""
    paths = list(dict.fromkeys(b.element.path for b in blocks))
    for block in blocks:
        path, size = block.element.path, sum(map(len, block.parts))
        own = len(block.text) * (size - block.linked) // size
        path.blocks += 1
        path.length += own
        path.linked += len(block.text) - own
        path.marks += len(_PUNCTUATION.findall(block.text)) if own else 0
    ratios = [(p.length / p.blocks, p.marks / p.blocks, p.length) for p in paths]
    best = [max(r) or 1 for r in zip(*ratios)]
    grouped: dict[Path, float] = {}
    for path, values in zip(paths, ratios):
        path.score = sum(w * value / most for w, value, most in zip(WEIGHTS, values, best))
        group = path if path.groups else path.container
        grouped[group] = max(grouped.get(group, 0.0), path.score)
    for path in paths:
        around, share = path if path.groups else path.container, 1.0
        if path.linked > LINKED * (path.linked + path.length):
            path.score = 0.0
            continue
        while around and (share == 1.0 or not around.in_body) and share > THRESHOLD:
            path.score = max(path.score, share * grouped.get(around, 0.0))
            around, share = around.container, share * SMOOTHING


def main_text(page: str | None) -> str:
    """The text of the page's article: its blocks in page order, joined by one space, each
    with character references decoded and white space made single."""
    blocks = article_blocks(page or "")
    if not blocks:
        return ""
    score_paths(blocks)
    least, chosen, follows = THRESHOLD * max(b.element.path.score for b in blocks), [], False
    for block in reversed(blocks):
        fits = block.element.path.score >= least
        if block.element.tag in HEADINGS:  # a heading goes with the block that it heads
            fits = fits or follows
        else:
            follows = fits
        if fits:
            chosen.append(block.text)
    return " ".join(reversed(chosen))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, the main text of ``html`` and its length n_chars in code points.

    One row per input row. A null, empty or textless page gives an empty text. A page
    whose only text is links keeps it. Other columns aren't read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "html", PAGE_BYTES)):
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    chosen = pages.select(pages["page_id"].cast("bigint").alias("page_id"), pages["url"], pages["html"])
    return chosen.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
