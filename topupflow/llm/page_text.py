"""The main text of web pages by two passes over their blocks.

A page is cut into blocks of text at its block-level tags. The first pass
decides the clear cases: blocks inside menus, footers, forms, adverts and the
like are boilerplate, and so are blocks that are mostly links, while long blocks
with many function words are content. Short blocks, such as headings and one-line
paragraphs, say too little about themselves. The second pass gives each of them
the label of the nearest decided block.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.tables import read_table

# A block of this many characters with this share of function words is content.
CONTENT_CHARS = 70
CONTENT_STOP_SHARE = 0.15
# A block with a larger share of its characters inside links is boilerplate.
MAX_LINK_SHARE = 0.5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about after all an and are as at be been but by can for from had has have he her his if in into is it its more no
not of on or she so than that the their there they this to was we were what when which who will with would you
aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im in ist
mit nach nicht noch nur oder sich sie sind so über um und von vor war wie wir wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ont ou où par pas plus
pour qu que qui sa se ses son sont sur un une vous y
al como con de del el ella en entre era es esta este ha hay la las le lo los más me muy no o para pero por que se sin
sobre son su sus también un una y ya
""".split())

# Tags that begin and end a block of text.
BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td
tfoot th thead tr ul
""".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Tags whose text no reader sees as prose.
HIDDEN_TAGS = frozenset("button head iframe noscript object script select style svg template textarea title".split())
# Those whose text is not markup either.
RAW_TAGS = frozenset("iframe script style textarea title".split())
# Tags that hold page furniture, and names that sites give to such elements.
FURNITURE_TAGS = frozenset("aside dialog footer form header menu nav".split())
FURNITURE_NAMES = frozenset("""
ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo
promoted recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
# Furniture that can hold articles of its own, such as reader comments.
LISTING_TAGS = frozenset("aside footer nav".split())
LISTING_NAMES = frozenset("comment comments disqus recommended related replies".split())
# Names such as with-sidebar say what a page has, not what the element is.
ABOUT_OTHERS = frozenset("has is no not with without".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)|<!--|<[!?/]")
# The rest of a tag. A > inside quotes does not end it, if the quotes close within QUOTED characters.
REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
QUOTED = 4_000
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def furniture_names(attributes: str) -> set[str]:
    """The names of page furniture in an element's class, id or role."""
    names: set[str] = set()
    for found in NAMES.finditer(attributes):
        for name in "".join(filter(None, found.groups())).split():
            parts = [p.lower() for p in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
            if parts and parts[0] not in ABOUT_OTHERS:
                names |= FURNITURE_NAMES.intersection(parts)
    return names


@dataclass
class Block:
    """A run of text without a block-level tag inside."""

    tag: str
    article: int
    furniture: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def close(self) -> None:
        self.text = " ".join("".join(self.parts).split())


class Place(NamedTuple):
    """Where in the page an open element stands; 0 is no article."""

    tag: str = ""
    article: int = 0
    furniture: bool = False
    listing: bool = False
    hidden: bool = False


class BlockReader:
    """Cuts a page into blocks, in time in proportion to its length.

    Missing end tags and broken markup are tolerated, as browsers do: a tag or
    comment that never ends hides the rest of the page.
    """

    def __init__(self):
        self.blocks: list[Block] = []
        self.open = [Place()]
        self.count: Counter[str] = Counter()
        self.articles = 0
        self.in_link = False
        self.block = Block("", 0, False)

    def read(self, html: str) -> list[Block]:
        at = 0
        while (tag := TAG.search(html, at)) is not None:
            self._text(html[at:tag.start()])
            if tag[0] == "<!--":
                at = html.find("-->", tag.end()) + 3
                if at < 3:
                    break
                continue
            rest = REST.match(html, tag.end(), tag.end() + QUOTED)
            at = rest.end() if rest else html.find(">", tag.end()) + 1
            if not at:
                break
            name = (tag[2] or "").lower()
            if tag[1]:
                self._end(name)
            elif name in RAW_TAGS:
                end = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
                if end is None:
                    break
                at = end.start()
            elif name:
                self._start(name, html[tag.end():at])
        else:
            self._text(html[at:])
        self._cut()
        for block in self.blocks:
            block.close()
        return [b for b in self.blocks if b.text]

    def _text(self, text: str) -> None:
        if text and not self.open[-1].hidden:
            text = unescape(text)
            self.block.parts.append(text)
            self.block.linked += len(text) * self.in_link

    def _cut(self) -> None:
        """The next text begins a block."""
        if self.block.parts:
            self.blocks.append(self.block)
        place = self.open[-1]
        self.block, self.in_link = Block(place.tag, place.article, place.furniture), False

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self._text(" ")
        elif tag == "hr":
            self._cut()
        elif tag not in VOID_TAGS and (tag in BLOCK_TAGS or tag in HIDDEN_TAGS):
            if tag == self.open[-1].tag and tag in ("p", "li"):
                self._end(tag)
            self.open.append(self._place(tag, attributes))
            self.count[tag] += 1
            if tag in BLOCK_TAGS:
                self._cut()

    def _place(self, tag: str, attributes: str) -> Place:
        _, article, furniture, listing, hidden = self.open[-1]
        if tag in ("article", "main"):
            # A form, or a wrapper with a misleading name, can enclose a whole article.
            furniture = listing or bool(article) and furniture
            if not article:
                self.articles += 1
                article = self.articles
        names = furniture_names(attributes) if tag not in ("html", "body") else set()
        # An article's own header holds its title.
        furniture |= bool(names) or tag in FURNITURE_TAGS and not (tag == "header" and article)
        listing |= tag in LISTING_TAGS or not names.isdisjoint(LISTING_NAMES)
        return Place(tag, article, furniture, listing, hidden or tag in HIDDEN_TAGS)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.count[tag]:
            while True:
                closed = self.open.pop().tag
                self.count[closed] -= 1
                if closed == tag:
                    break
            if tag in BLOCK_TAGS:
                self._cut()


def first_label(block: Block) -> bool | None:
    """True for content, False for boilerplate, None if the block says too little."""
    if block.furniture:
        return False
    if block.linked > MAX_LINK_SHARE * len(block.text):
        # A paragraph of an article may well be one link; a list of links is a menu.
        return None if block.article and block.tag != "li" else False
    if block.article and block.tag in HEADINGS:
        return True
    if len(block.text) >= CONTENT_CHARS:
        words = re.findall(r"\w+", block.text.lower())
        if words and sum(w in STOP_WORDS for w in words) >= CONTENT_STOP_SHARE * len(words):
            return True
    return None


def label_blocks(blocks: list[Block]) -> list[bool]:
    """Which blocks are content.

    An undecided block takes the label of the nearest decided one, the content of
    two that are equally near. Blocks of an article ask only their own article,
    furniture in it aside. Where nothing is decided, all is content.
    """
    first = [first_label(b) for b in blocks]
    nearest: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            article = blocks[i].article
            if first[i] is None:
                if article in last:
                    at, label = last[article]
                    nearest[i].append((abs(i - at), not label))
            elif not (article and blocks[i].furniture):
                last[article] = (i, first[i])
                if article:
                    last[0] = (i, first[i])
    return [label if label is not None else not near or not min(near)[1]
            for label, near in zip(first, nearest, strict=True)]


def page_text(html: str | None) -> str:
    """The blocks of a page's main text, one a line; white space in a block is one space."""
    blocks = BlockReader().read(html or "")
    return "\n".join(b.text for b, content in zip(blocks, label_blocks(blocks), strict=True) if content)


def extract_text(pages: DataFrame) -> DataFrame:
    """The pages' page_id and url with the main text of their ``html`` and its length.

    Null and empty pages have an empty text, as have pages of boilerplate alone.
    Rows are judged one by one, so repeated ones have equal results.
    """
    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(page_text)

    return (pages.select("page_id", "url", texts("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
