"""A lenient HTML parser that splits a page, even a malformed one, into block-level elements and text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import xxhash

# Block-level elements, which end a text block; void elements; and the elements each start tag implicitly closes.
_CONTAINER_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Elements that can be the article container or one of its ancestors.
LAYOUT_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags, and words in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sidebar signup social sponsor sponsored subscribe".split()
)
# Generic layout words that are ignored when classifying a name such as user-comments-list.
_NEUTRAL_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content form global inline inner item items "
    "left links list main outer page panel post posts primary reader right secondary section site slot stories text "
    "thread top unit user widget wrap wrapper".split()
)

_ATTRIBUTES_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?
    |[!?][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Python raises an error when parsing integers with thousands of digits, and no valid code point is that large.
_OVERSIZED_CHAR_REF_RE = re.compile("&#[0-9]{1000,};?")
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier names such as has-sidebar or tag-cookies don't describe the element's role.
_MODIFIER_RE = re.compile(r"\b(?:has|with|without|no|is|tag|category)[-_][\w-]*")
_HIDDEN_RE = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true|\shidden\s*(?:=|$)""",
    re.IGNORECASE,
)

# Sentinels for start and end tags in ``Page.sizes``. A text block's size is its length excluding link text.
OPENS, CLOSES = -1, -2
ROOT_TOKEN = 0


@dataclass(eq=False)
class Element:
    """A block-level HTML element.

    Attributes:
        kind: The tag and the words in its class, id and role attributes.
        token: A hash of the kinds on the path from the root. Layout elements also include their position
            among siblings of the same kind.
        furniture: Whether the markup identifies it as boilerplate.
        chars: The total length of the text inside, of which ``link_chars`` belong to its ``links`` hyperlinks.
        landmark: Whether it is or contains an ``h1`` or ``main`` element.
        header: Whether the markup identifies it as a header, of either the site or the article.
    """

    tag: str
    kind: str
    token: int
    parent: Element | None
    furniture: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    landmark: bool = False
    header: bool = False


@dataclass(eq=False)
class Block:
    """A contiguous block of text. Its ``token`` is a hash of the text and its element's token."""

    element: Element
    token: int
    text: str
    prose: int


class Page:
    """A parsed page: ``elements`` and ``blocks`` in document order, and a sequence of ``tokens`` with ``sizes``.

    If ``hints`` is false, tags and class, id and role names don't mark elements as boilerplate or headers.
    """

    def __init__(self, source: str | None, hints: bool = True):
        self.hints = hints
        self.elements = [Element("", "", ROOT_TOKEN, None)]
        self.blocks = []
        self.tokens, self.sizes = [ROOT_TOKEN], [OPENS]
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._positions = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._muted, self._muted_depth = None, 0

        parts = _MARKUP_RE.split(
            _OVERSIZED_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", source or "")
        )
        self._add_text(parts[0].lstrip("\ufeff"))
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                (
                    self._end_tag(tag.lower())
                    if closing
                    else self._start_tag(tag.lower(), attributes)
                )
            if text:
                self._add_text(text)
        self._end_block()
        while self._open:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._end_block()
            return
        name_words, boilerplate, header = _classify_element(tag, attributes)
        boilerplate = (
            boilerplate
            and self.hints
            or bool(attributes and _HIDDEN_RE.search(attributes))
        )
        if tag not in _CONTAINER_TAGS:
            if tag == self._muted or boilerplate and not self._muted:
                self._muted, self._muted_depth = tag, self._muted_depth + 1
            if tag == "a":
                self._in_link = True
                self._open.links += 1
            return
        self._end_block()
        while self._open.tag == "p" or self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        kind, position = f"<{tag} {name_words}", 0
        if tag in LAYOUT_TAGS:
            position = self._positions[self._open, kind] = (
                self._positions[self._open, kind] + 1
            )
        token = _hash_token(f"{kind} {position}", self._open.token)
        self._open = Element(
            tag, kind, token, self._open, boilerplate, landmark=tag in ("h1", "main")
        )
        self._open.header = header and self.hints
        self._open_tags[tag] += 1
        self.elements.append(self._open)
        self.tokens.append(token)
        self.sizes.append(OPENS)

    def _end_tag(self, tag: str) -> None:
        if tag in _CONTAINER_TAGS:
            self._end_block()
            if self._open_tags[tag]:
                while self._close().tag != tag:
                    pass
            self._muted, self._muted_depth, self._in_link = None, 0, False
            return
        if tag == self._muted:
            self._muted_depth -= 1
            self._muted = self._muted if self._muted_depth else None
        if tag == "a":
            self._in_link = False

    def _add_text(self, text: str) -> None:
        if text and not self._muted:
            self._pieces.append(html.unescape(text))
            self._linked += len(text.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._linked, len(text))
            self.blocks.append(
                block := Block(
                    self._open,
                    _hash_token(text, self._open.token),
                    text,
                    len(text) - link_chars,
                )
            )
            self._open.chars += len(text)
            self._open.link_chars += link_chars
            self.tokens.append(block.token)
            self.sizes.append(block.prose)
        self._pieces, self._linked = [], 0

    def _close(self) -> Element:
        element, self._open = self._open, self._open.parent
        self.tokens.append(~element.token)
        self.sizes.append(CLOSES)
        if parent := self._open:
            self._open_tags[element.tag] -= 1
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.landmark |= element.landmark
        return element


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return the words in an element's class, id and role names, and whether it is marked as boilerplate or a header.

    All non-neutral words in a name must match, so ``related-work`` is not boilerplate. The names of
    headings are not classified, because they describe the topic.
    """
    boilerplate = tag in _BOILERPLATE_TAGS or tag == "form"
    header = tag == "header"
    if not attributes:
        return "", boilerplate, header
    names = _MODIFIER_RE.sub(
        "", " ".join(_NAME_ATTRIBUTE_RE.findall(attributes))
    ).split()
    names = [[word.lower() for word in _NAME_WORD_RE.findall(name)] for name in names]
    for keywords in (
        ()
        if tag in HEADING_TAGS
        else filter(None, (set(name) - _NEUTRAL_WORDS for name in names))
    ):
        boilerplate = boilerplate or keywords <= _BOILERPLATE_WORDS
        header = header or keywords == {"header"}
    return " ".join(word for name in names for word in name), boilerplate, header


def _hash_token(content: str, parent_token: int) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(errors="replace"), parent_token) >> 1


def is_boilerplate(element: Element, page: Page) -> bool:
    """Return whether an element has the link density of a menu or is marked as boilerplate.

    A form, or a name such as ``sidebar-layout``, is exempt if it wraps the headline and most of the text.
    """
    if (
        element.links > 1
        and element.link_chars > 0.8 * element.chars
        and element.tag != "p"
    ):
        return True
    is_wrapper = (
        element.landmark
        and 2 * element.chars > page.elements[0].chars
        and element.tag not in _BOILERPLATE_TAGS
    )
    return element.furniture and not is_wrapper
