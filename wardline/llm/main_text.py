"""Main text of web pages by block rules in two passes.

A page is read into blocks, the text between block-level tags. Menus, notices
and the like are left out by where they stand. The first pass decides clear blocks by their share of
linked characters, their length and their density of stop words; the last doesn't count on pages in
languages whose stop words aren't known. Short or unclear blocks then take
the class of the nearest decided blocks around them, and stay if these disagree.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession

from wardline.llm.text_batches import measured, per_text

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from had has have he her his i in is it not of on or she that the their they
    this to was were which will with you
    auch auf aus das dem den der des die ein eine einer er es für im in ist mit nicht sich sie und von war wie zu
    au aux avec ce ces dans de des du elle en est et il la le les ne nous ou par pas pour qui que se sur un une
    al como con de del el en es esta la las lo los más no o para pero por que se su un una y
""".split())

SKIPPED_TAGS = frozenset("aside button dialog footer iframe menu nav noscript object script select style "
                         "svg template textarea title".split())
ARTICLE_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose end may be left out; they don't nest.
LOOSE_TAGS = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
BLOCK_TAGS = LOOSE_TAGS | SKIPPED_TAGS | ARTICLE_TAGS | frozenset(
    "address blockquote body caption center dl div details fieldset figcaption figure form h1 h2 h3 h4 h5 h6 head header "
    "hgroup hr html ol pre search section summary table ul".split())

#: Words in class, id or role that mark parts outside the article.
_OUTSIDE = re.compile(r"""(?:^|[\s_-])(?:
    ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|menu|modal|
    nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|share|sharing|sidebar|signup|
    social|sponsored|subscribe|widget)(?:$|[\s_-])""", re.VERBOSE | re.IGNORECASE)
#: What a layout has or lacks, as in "has-sidebar"; says nothing about the part itself.
_LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S*", re.IGNORECASE)

MOST_LINKED = 0.5
SHORT, LONG = 70, 200
#: Entries of a menu are no longer than this; sources and the like are.
MENU_ENTRY = 40
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.15, 0.25


@dataclass
class Block:
    text: str
    linked: float
    outside: bool
    in_article: bool
    wrappers: tuple[int, ...]
    heading: bool = False


@dataclass
class Wrapper:
    """A form or an element named like a part outside the article, which may still wrap the whole page."""

    holds_article: bool


class BlockReader(HTMLParser):
    """Collects the blocks of one page; character references are decoded by the parser."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, tuple[int, ...]]] = []  # tag, outside, in article, wrappers
        self.wrappers: list[Wrapper] = []
        self.parts: list[str] = []
        self.links: list[int] = []  # for each open link, how many elements were open around it
        self.linked = 0

    def around(self) -> tuple[bool, bool, tuple[int, ...]]:
        return self.open[-1][1:] if self.open else (False, False, ())

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.linked / len(text), *self.around(),
                                         heading=bool(self.open) and self.open[-1][0] in HEADINGS))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        outside, in_article, wrappers = self.around()
        # Site generators derive ids of headings and paragraphs from their words.
        names = ("class", "role") if tag == "p" or tag in HEADINGS else ("class", "id", "role")
        named = " ".join(v for k, v in attrs if v and k in names)
        named_outside = bool(named and _OUTSIDE.search(_LAYOUT.sub("", named)))
        hidden = any(k == "hidden" for k, _ in attrs)
        starts_outside = tag in SKIPPED_TAGS or tag == "header" and not in_article or hidden
        may_wrap = not starts_outside and (tag == "form" or named_outside and tag not in ("html", "body", *ARTICLE_TAGS))
        if tag in ("h1", "main") or tag == "article" and not named_outside:
            for w in wrappers:
                self.wrappers[w].holds_article = True
        if tag in BLOCK_TAGS or starts_outside or may_wrap:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in LOOSE_TAGS and self.open and self.open[-1][0] == tag:  # the one before ends here
            self.end_elements(len(self.open) - 1)
            outside, in_article, wrappers = self.around()
        if tag == "a" and any(k == "href" for k, _ in attrs):
            self.links.append(len(self.open))
        if tag not in VOID_TAGS and (tag in BLOCK_TAGS or starts_outside or may_wrap):
            if may_wrap:
                wrappers = (*wrappers, len(self.wrappers))
                self.wrappers.append(Wrapper(holds_article=tag == "form"))
            self.open.append((tag, outside or starts_outside, in_article or tag in ARTICLE_TAGS, wrappers))

    def end_elements(self, at: int) -> None:
        """End the elements from ``at`` on, and links left open in them."""
        del self.open[at:]
        while self.links and self.links[-1] > at:
            self.links.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" and self.links:
            self.links.pop()
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if tag in BLOCK_TAGS or at is not None and (self.open[at][1] or self.open[at][3]):
            self.end_block()
        if at is not None:
            self.end_elements(at)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links:
            self.linked += len(data.strip())

    def inside(self) -> list[Block]:
        """The blocks outside menus, notices and the like.

        A form, or an element that holds an article or the page's heading, is no such part if most of
        the page's text is in it.
        """
        blocks = [b for b in self.blocks if not b.outside]
        sizes = [0] * len(self.wrappers)
        for b in blocks:
            for w in b.wrappers:
                sizes[w] += len(b.text)
        half = sum(len(b.text) for b in blocks) / 2
        whole_page = [w.holds_article and n > half for w, n in zip(self.wrappers, sizes, strict=True)]
        return [b for b in blocks if all(whole_page[w] for w in b.wrappers)]


def stop_word_density(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)


def menu_entries(blocks: list[Block]) -> list[bool]:
    """Which blocks are short links next to others of their kind."""
    short = [b.linked > MOST_LINKED and len(b.text) <= MENU_ENTRY and not b.heading for b in blocks]
    around = [False, *short, False]
    return [one and (around[i] or around[i + 2]) for i, one in enumerate(short)]


def first_pass(block: Block, density: float, known_language: bool, in_menu: bool) -> bool | None:
    """Whether the block belongs to the main text; None if it can't tell alone."""
    if block.linked > MOST_LINKED:
        return None if block.in_article and not in_menu else False
    if len(block.text) < SHORT:
        return None
    if not known_language or density >= MANY_STOP_WORDS or density >= FEW_STOP_WORDS and len(block.text) >= LONG:
        return True
    return None if block.in_article or density >= FEW_STOP_WORDS or len(block.text) < LONG else False


def main_text(html: str) -> str:
    """The page's main text, blocks joined by one line feed; empty if there is none."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    inside = reader.inside()
    blocks = [b for b in inside if b.in_article] or inside  # where the page itself names its article
    densities = [stop_word_density(b.text) for b in blocks]
    known_language = any(d >= FEW_STOP_WORDS and len(b.text) >= SHORT and b.linked <= MOST_LINKED
                         for b, d in zip(blocks, densities, strict=True))
    first = [first_pass(b, d, known_language, m) for b, d, m in zip(blocks, densities, menu_entries(blocks), strict=True)]
    before, after, last = [], [], None
    for verdict in first:
        before.append(last)
        last = verdict if verdict is not None else last
    last = None
    for verdict in reversed(first):
        after.append(last)
        last = verdict if verdict is not None else last
    kept = []
    for block, verdict, a, b in zip(blocks, first, before, reversed(after), strict=True):
        if verdict is None:
            # An article's own short blocks only go with what is left out on both sides of them.
            verdict = (a, b) != (False, False) if block.in_article else {a, b} - {None} != {False}
        if verdict:
            kept.append(block.text)
    return "\n".join(kept)


def _prepare() -> Callable[[bytes], tuple]:
    def extract(html: bytes) -> tuple:
        text = main_text(html.decode("utf-8", "replace"))
        return text, len(text)
    return extract


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    A null or empty page and one without main text give an empty text. Pages are read alone, so
    repeated rows give repeated results; other columns are ignored.
    """
    return measured(pages, [key, url], html, per_text(_prepare, "text string, n_chars long"))


def extract_main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
