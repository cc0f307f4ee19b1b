"""Main text of web pages by two-pass block rules.

A page is cut into blocks at block-level tags. The first pass decides the clear
cases from three measures of each block: its length in words, its share of stop
words and its share of linked text. Running prose is content; blocks that are
mostly links, and blocks inside markup that names itself a menu, header, footer,
sidebar, notice, advert, form or comment section, are not. An article inside such
markup is content all the same, unless it is a comment, a teaser or the like; so is
the prose of a page that stands in one form as a whole. In the second pass
the ambiguous blocks (headings, one-line paragraphs, tables, text without stop
words) inherit the label of their nearest decided neighbour within the same
region of the page; equally near ones settle for content. A region without any
decided block is content if it is the page's article, or if the page marks no
article at all.

The text is the content blocks in page order, one per line: character references
decoded, white space within a block turned into single spaces, nothing shortened.
Null pages and pages without content give the empty text. Repeated rows give
repeated results.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.llm.common import whole_text

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their
    there they this to was were which will with you
    aber als am auch auf aus bei das dem den der des die ein eine einen einer er es für hat ich im ist mit nach nicht
    noch sich sie sind so über um und von war wie wird zu zum zur
    au aux avec ce cette ces dans de du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu
    que qui sa se ses son sont sur un une vous
    al como con del el ella era esta este fue ha hay las lo los más muy no o para pero por se sin son su sus también
    una y ya""".split()
)
#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
#: Elements whose content is never text of the page.
HIDDEN_TAGS = frozenset("button head iframe noscript object option select style script svg template textarea title".split())
#: Elements that hold no article text by their meaning.
SIDE_TAGS = frozenset("aside dialog footer header menu nav".split())
#: Those whose articles are not the page's own either.
APART_TAGS = frozenset("aside dialog footer menu nav".split())
#: Words in class, id and role attributes that say the same.
SIDE_NAMES = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disclaimer disqus footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice notification pagination popup promo promotion related replies respond search share
    sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split()
)
#: Words that add nothing to such a name.
PART_NAMES = frozenset(
    """area bar block bottom box button buttons col column container content form group inner item items left link links
    list main outer panel post posts primary right row secondary section site slot text top unit wrap wrapper""".split()
)
#: Words among them whose articles are comments or teasers, and names that say so only if nothing is added to them.
APART_WORDS = frozenset("comment comments disqus related replies respond sponsored".split())
APART_NAMES = frozenset("complementary sidebar".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# a comment, a declaration, or a tag with its attributes; what is left open runs to the end, as in browsers
_MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""",
    re.DOTALL,
)
_NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE)
_WORD = re.compile(r"\w+")
_NAME = re.compile(r"[a-z]+")
#: Elements that end where one of these begins, if their end tag is left out.
_ENDED_BY = {
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "option": {"option"}, "head": (BLOCK_TAGS | {"body"}) - {"head"},
}
#: Names that tell what else is on the page, such as has-sidebar.
_LAYOUT = re.compile(r"(?:has|no|with|without)[-_]")


@dataclass
class Block:
    """A run of text between block-level tags and where it stands."""

    text: str
    words: int
    stop_share: float
    link_share: float
    region: int
    in_article: bool
    aside: bool
    in_form: bool = False


@dataclass(slots=True)
class _Scope:
    """An open element and what it says about the text inside."""

    tag: str
    region: int = 0
    in_article: bool = False
    aside: bool = False
    #: articles inside are not the page's own
    apart: bool = False
    in_form: bool = False
    #: a header of the article itself: its headings are content, the rest is not
    titled: bool = False
    hidden: bool = False


def _side_names(attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether class, id or role name a side part of the page, and one whose articles are not the page's own.

    Outside an article one word of a name is enough. Inside, all its words must say so, as in ``related-posts``:
    ``related-work`` is a section of the text.
    """
    found = _NAMING.findall(attributes) if "=" in attributes else ()
    names = [set(_NAME.findall(name)) for groups in found for name in "".join(groups).lower().split() if not _LAYOUT.match(name)]
    if in_article:
        names = [words for words in names if words <= SIDE_NAMES | PART_NAMES]
    side = any(not SIDE_NAMES.isdisjoint(words) for words in names)
    return side, any(not APART_WORDS.isdisjoint(words) or len(words) == 1 and words <= APART_NAMES for words in names)


def page_blocks(page: str) -> list[Block]:
    """The blocks of visible text in page order."""
    blocks: list[Block] = []
    scopes = [_Scope("")]
    open_tags: dict[str, int] = {}
    parts: list[str] = []
    linked = [0]
    regions = links = 0

    def close_block(heading: bool = False) -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            scope = scopes[-1]
            words = _WORD.findall(text.lower())
            stops = sum(word in STOP_WORDS for word in words)
            blocks.append(Block(text, len(words), stops / max(len(words), 1), min(linked[0] / len(text), 1.0),
                                scope.region, scope.in_article, scope.aside and not (heading and scope.titled), scope.in_form))
        parts.clear()
        linked[0] = 0

    def add_text(piece: str) -> None:
        if piece and not scopes[-1].hidden:
            parts.append(piece)
            if links:
                linked[0] += len(piece.strip())

    position = 0
    while match := _MARKUP.search(page, position):
        add_text(page[position : match.start()])
        position = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in ("script", "style", "title", "textarea") and not closing:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(page, position)
            position = end.end() if end else len(page)
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in BLOCK_TAGS:
            close_block(heading=bool(closing) and tag in HEADINGS)
            links = 0
        if tag in VOID_TAGS:
            continue
        if not closing:
            while tag in _ENDED_BY.get(scopes[-1].tag, ()):
                open_tags[scopes.pop().tag] -= 1
        if closing:
            if open_tags.get(tag):
                while True:
                    ended = scopes.pop()
                    open_tags[ended.tag] -= 1
                    if ended.tag == tag:
                        break
        elif tag in HIDDEN_TAGS or tag in BLOCK_TAGS - {"p", "html", "body"} - HEADINGS:
            outer = scopes[-1]
            article = tag in ("article", "main")
            named, apart = (False, False) if article else _side_names(attributes, outer.in_article and not outer.aside)
            side = tag in SIDE_TAGS or named
            own = article and not outer.apart
            if article or side or tag == "form":
                regions += 1
            scopes.append(_Scope(
                tag,
                region=regions if article or side or tag == "form" else outer.region,
                in_article=article or outer.in_article,
                aside=(outer.aside or side) and not own,
                apart=outer.apart or apart or tag in APART_TAGS,
                in_form=(outer.in_form or tag == "form") and not own,
                titled=outer.titled or (tag == "header" and outer.in_article and not outer.aside),
                hidden=outer.hidden or tag in HIDDEN_TAGS,
            ))
            open_tags[tag] = open_tags.get(tag, 0) + 1
    add_text(page[position:])
    close_block()
    # a form is a side part unless the page's prose stands in it and nothing but side parts outside
    whole = all(block.in_form or block.aside for block in blocks) and any(first_pass(block) for block in blocks)
    for block in blocks:
        block.aside = block.aside or (block.in_form and not whole)
    return blocks


def first_pass(block: Block, min_words: int = 10, min_stops: float = 0.2, max_links: float = 0.3) -> bool | None:
    """True for content, False for boilerplate, None if the measures do not tell."""
    if block.aside or block.link_share > 0.6:
        return False
    if block.words >= min_words and block.stop_share >= min_stops and block.link_share <= max_links:
        return True
    return None


def content_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that both passes call content."""
    labels = [first_pass(block) for block in blocks]
    # a page that marks its article has no content outside it, unless what it marks is a mere teaser
    prose = lambda marked: sum(b.words for b, label in zip(blocks, labels, strict=True) if label and b.in_article == marked)
    marked = any(block.in_article for block in blocks) and prose(True) >= prose(False)
    regions: dict[int, list[int]] = {}
    for i, block in enumerate(blocks):
        regions.setdefault(block.region, []).append(i)
    for members in regions.values():
        default = blocks[members[0]].in_article or not marked
        before: list[tuple[int, bool] | None] = []
        last = None
        for n, i in enumerate(members):
            last = (n, labels[i]) if labels[i] is not None else last
            before.append(last)
        last = None
        for n in range(len(members) - 1, -1, -1):
            i = members[n]
            if labels[i] is not None:
                last = (n, labels[i])
                continue
            near = [(abs(n - m), not label) for m, label in filter(None, (before[n], last))]
            labels[i] = not min(near)[1] if near else default
    return [b for b, label in zip(blocks, labels, strict=True) if label and (b.in_article or not marked)]


def main_text(page: str) -> str:
    """The main text of one page, a block per line."""
    return "\n".join(block.text for block in content_blocks(page_blocks(page)))


def extract_text(page: Column) -> Column:
    """The main text of an html column."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return texts(page)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and its length in code points, for every page."""
    extracted = pages.select("page_id", "url", extract_text(whole_text("html")).alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
