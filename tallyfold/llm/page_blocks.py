"""Split an HTML page into text blocks and classify each block's zone from its markup."""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from enum import Enum, auto
from html import unescape
from itertools import takewhile
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
# Class, id and role keywords that conventionally mark boilerplate, followed by names that mark the article itself.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_NAMES = frozenset(
    "article article-body article-content articlebody entry-content post-body post-content".split()
)
# Names such as "has-sidebar" or "tag-social" describe a layout or a topic, not the element.
_MODIFIER_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)
# Headings that introduce comment or related-content sections, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"""[\d\W]*+(?:(?:reader\ |user\ )?comments?|replies|leave\ a\ (?:comment|reply)|related\ (?:articles|posts|stories)
      | (?:leser)?kommentare?|commentaires?|comentarios?)[\d\W]*+""",
    re.IGNORECASE | re.VERBOSE,
)
# Layout wrappers are often named after the boilerplate they contain, e.g. "content-sidebar-wrap".
_LAYOUT_NAME = re.compile("sidebar|widget", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python cannot parse integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Zone(Enum):
    PAGE = auto()
    MAIN = auto()
    ARTICLE = auto()
    ARTICLE_HEADER = auto()
    FURNITURE = auto()


class Block(NamedTuple):
    """A text block. ``container`` is the index of the nearest enclosing div, section or table cell, or 0 if none."""

    text: str
    link_chars: int
    zone: Zone
    container: int
    is_heading: bool


class _Element(NamedTuple):
    """An open HTML element.

    ``suspect`` is the index of the outermost enclosing boilerplate element if it may be a layout wrapper, else 0.
    """

    tag: str
    zone: Zone
    container: int
    suspect: int


def _split_identifier(name: str) -> set[str]:
    """Tokenize a name with and without camelCase splitting: "sideBar" may be one word and "cookieBanner" two."""
    return {
        *re.findall("[a-z]+", name.lower()),
        *map(str.lower, _NAME_WORD.findall(name)),
    }


def _classify_zone(tag: str, attributes: str, parent_zone: Zone) -> Zone:
    if tag in ("html", "body"):
        return parent_zone
    names, words = [], ()
    if attributes:
        attr_values = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        if "hidden" in attr_values or _HIDDEN_STYLE.search(
            attr_values.get("style", "").lower()
        ):
            return Zone.FURNITURE
        # A heading or section id is usually generated from its title, so it does not indicate the element's role.
        attr_keys = (
            ("class", "role", "itemprop")
            if tag in _HEADING_TAGS
            else ("class", "role", "itemprop", "id")
        )
        raw_names = " ".join(attr_values.get(key, "") for key in attr_keys)
        names = raw_names.lower().split()
        word_sets = map(_split_identifier, raw_names.split())
        words = {
            word
            for word_set in word_sets
            if _MODIFIER_WORDS.isdisjoint(word_set)
            for word in word_set
        }
    if tag == "main" or (
        "main" in names
        and _BOILERPLATE_WORDS.isdisjoint(words)
        and tag not in _BOILERPLATE_TAGS
    ):
        return parent_zone if parent_zone is Zone.ARTICLE else Zone.MAIN
    if parent_zone is Zone.FURNITURE or not _BOILERPLATE_WORDS.isdisjoint(words):
        return Zone.FURNITURE
    if tag == "header" or "header" in words:
        return (
            Zone.ARTICLE_HEADER
            if parent_zone in (Zone.ARTICLE, Zone.ARTICLE_HEADER)
            else Zone.FURNITURE
        )
    if tag in _BOILERPLATE_TAGS:
        return Zone.FURNITURE
    is_title = tag == "h1" and parent_zone is Zone.ARTICLE_HEADER
    return (
        Zone.ARTICLE
        if tag == "article" or is_title or not _ARTICLE_NAMES.isdisjoint(names)
        else parent_zone
    )


class _OpenElementStack:
    """Stack of elements open at the current parse position. Tolerates missing and unmatched end tags."""

    def __init__(self, layout_indices: Collection[int] = ()):
        self._stack = [_Element("", Zone.PAGE, 0, 0)]
        self._tags = Counter()
        self._layouts = layout_indices
        self._titled = set()
        self._divided = set()
        self._opened = self._opened_at_last_block = 0

    def layouts(self) -> set[int]:
        """Return the candidate layout wrappers that, like a full page, contain an h1 and zones of their own."""
        return self._titled & self._divided

    def judge_heading(self, block: Block) -> Block:
        """Mark a div or section as boilerplate if ``block`` is its first block and a heading like "12 Comments"."""
        is_first, self._opened_at_last_block = (
            block.container > self._opened_at_last_block,
            self._opened,
        )
        if not (
            is_first
            and block.is_heading
            and not self._tags["h1"]
            and _BOILERPLATE_HEADING.fullmatch(block.text)
        ):
            return block
        elements = list(
            takewhile(
                lambda element: element.container == block.container,
                reversed(self._stack),
            )
        )
        if not elements or elements[-1].tag not in ("div", "section"):
            return block
        self._stack[-len(elements) :] = [
            element._replace(zone=Zone.FURNITURE) for element in reversed(elements)
        ]
        return block._replace(zone=Zone.FURNITURE)

    def run_of(self, text: str) -> Block:
        """Create a text run with the zone and container of the current parse position."""
        _, zone, container, _ = self._stack[-1]
        link_chars = len(" ".join(text.split())) if self._tags["a"] else 0
        return Block(
            text, link_chars, zone, container, any(map(self._tags.get, _HEADING_TAGS))
        )

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._tags[tag] and closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._tags[closed_tag] -= 1

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag == "a" or (tag in _OPTIONAL_END_TAGS and self._stack[-1].tag == tag):
            self.close(tag)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._push(tag, attributes)

    def _push(self, tag: str, attributes: str) -> None:
        self._opened += 1
        parent, index = self._stack[-1], self._opened
        zone = (
            parent.zone
            if index in self._layouts
            else _classify_zone(tag, attributes, parent.zone)
        )
        layout_candidate = parent.suspect
        if zone is Zone.FURNITURE and parent.zone is not Zone.FURNITURE:
            layout_candidate = (
                index
                if tag == "form" or (tag == "div" and _LAYOUT_NAME.search(attributes))
                else 0
            )
        elif layout_candidate and tag == "h1":
            self._titled.add(layout_candidate)
        elif (
            layout_candidate
            and tag in _BLOCK_TAGS
            and _classify_zone(tag, attributes, Zone.PAGE) is not Zone.PAGE
        ):
            self._divided.add(layout_candidate)
        self._stack.append(
            _Element(
                tag,
                zone,
                index if tag in _CONTAINER_TAGS else parent.container,
                layout_candidate,
            )
        )
        self._tags[tag] += 1


def _merge_text_runs(runs: list[Block]) -> Iterator[Block]:
    """Merge text runs into one block. Inline boilerplate, such as a button, does not split the block."""
    runs = [run for run in runs if run.zone is not Zone.FURNITURE] or runs
    if text := " ".join("".join(run.text for run in runs).split()):
        longest = max(runs, key=lambda run: len(run.text.strip()))
        yield longest._replace(
            text=text, link_chars=sum(run.link_chars for run in runs)
        )


def _split_into_blocks(html: str, stack: _OpenElementStack) -> Iterator[Block]:
    """Yield non-empty text blocks in document order, with HTML entities decoded and whitespace collapsed.

    A block ends at a block-level tag or two consecutive ``<br>`` tags. Scripts, styles and comments are skipped.
    """
    runs, after_break = [], False
    parts = [*_MARKUP.split(html), None, "/", "html", ""]
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            runs.append(stack.run_of(unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))))
            after_break = after_break and text.isspace()
        if not tag:
            continue
        tag = tag.lower()
        if runs and (tag in _BLOCK_TAGS or (tag == "br" and after_break)):
            yield from map(stack.judge_heading, _merge_text_runs(runs))
            runs = []
        if tag == "br":
            runs.append(stack.run_of(" "))
            after_break = True
        elif closing:
            stack.close(tag)
        else:
            stack.open(tag, attributes)


def iter_page_parses(html: str) -> Iterator[list[Block]]:
    """Yield the page's blocks, followed by a fallback parse if a form or apparent sidebar wraps the page.

    The fallback parse does not treat those wrappers as boilerplate.
    """
    stack = _OpenElementStack()
    yield list(_split_into_blocks(html, stack))
    if layout_indices := stack.layouts():
        yield list(_split_into_blocks(html, _OpenElementStack(layout_indices)))
