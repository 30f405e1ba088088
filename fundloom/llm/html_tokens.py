"""Parse HTML into the tokens used for template inference: start tags, end tags and text blocks.

A token's *role* is a hash of its content and DOM path, so the same tag or text at different paths produces different
tokens. Inline markup, scripts, styles and form controls do not produce tokens.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
# Elements whose content is not rendered as page text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noframes noscript object script select style svg template textarea title video".split()
)
# Elements that can contain a whole article.
CONTAINER_TAGS = frozenset("article center div form main section td".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Boilerplate indicators: tag names, ARIA roles, and keywords in the class or id attribute.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu nav navbar navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)

LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Kind(IntEnum):
    """Token type. Values greater than or equal to BLOCK are start tags."""

    TEXT = 0
    END = 1
    BLOCK = 2
    HEADLINE = 3
    CONTAINER = 4
    ARTICLE = 5
    # A form, or an element flagged only by its class or id. Treated as boilerplate unless it wraps the article.
    SUSPECT = 6
    FURNITURE = 7


class Tokens(NamedTuple):
    """Page tokens as parallel lists. ``chars`` and ``link_chars`` are text lengths; ``blocks`` holds the text."""

    roles: list[int]
    kinds: list[int]
    chars: list[int]
    link_chars: list[int]
    blocks: list[str] | None = None


def tokenise(html: str) -> Tokens:
    """Return a page's tokens, properly nested under a single root container even if the HTML is malformed."""
    parser = _PageReader()
    # HTMLParser fails on unknown marked sections; browsers treat them as comments.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    return parser.tokens


@dataclass
class _Element:
    tag: str
    role: int
    children: Counter = field(default_factory=Counter)


class _PageReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.tokens = Tokens([], [], [], [], [])
        self.open = [_Element("", 0)]
        self.open_tags = Counter()
        self.text = []
        self.link_chars = 0
        self.in_link = False
        self.unseen: list[str] = []
        self._add(0, Kind.CONTAINER)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in NON_CONTENT_TAGS:
            self.unseen.append(tag)
        elif tag == "body":
            self.unseen.clear()
        elif self.unseen:
            pass
        elif tag in BLOCK_TAGS:
            self._end_block()
            while self.open[-1].tag == "p" or self.open[-1].tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end_element()
            self._start_element(tag, {name: value or "" for name, value in attrs})
        elif tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self.text.append(" ")
        elif tag == "hr":
            self._end_block()

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            while (
                tag in NON_CONTENT_TAGS
                and tag in self.unseen
                and self.unseen.pop() != tag
            ):
                pass
        elif tag in BLOCK_TAGS:
            self._end_block()
            while self.open_tags[tag] and self._end_element() != tag:
                pass
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            self.link_chars += len(data) if self.in_link else 0

    def close(self) -> None:
        # Any remaining buffered input is text, unless the page was truncated inside a tag or comment.
        if not re.match(r"<[A-Za-z/!]", self.rawdata):
            super().close()
        self._end_block()
        while self.open:
            self._end_element()

    def _start_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self.open[-1]
        names = (attributes.get("class") or attributes.get("id", "")).split()
        path_segment = f"{tag}.{SERIAL_NUMBER.sub('', names[0])}" if names else tag
        if not names and tag in CONTAINER_TAGS:
            # Containers without a class or id can only be distinguished by sibling position.
            parent.children[tag] += 1
            path_segment = f"{tag}[{parent.children[tag]}]"
        kind = self._kind(tag, attributes)
        self.open.append(_Element(tag, _hash_role(parent, f"<{path_segment}")))
        self.open_tags[tag] += 1
        self._add(self.open[-1].role, kind)

    def _kind(self, tag: str, attributes: dict[str, str]) -> Kind:
        if tag in BOILERPLATE_TAGS and not (
            tag == "header" and self.open_tags["article"]
        ):
            return Kind.FURNITURE
        if attributes:
            is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
                attributes.get("style", "")
            )
            if is_hidden or attributes.get("role") in BOILERPLATE_ROLES:
                return Kind.FURNITURE
            words = LABEL_WORD.findall(
                f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
            if not BOILERPLATE_WORDS.isdisjoint(map(str.lower, words)):
                return Kind.SUSPECT
        if tag == "form":
            return Kind.SUSPECT
        if tag == "article":
            return Kind.ARTICLE
        if tag == "h1":
            return Kind.HEADLINE
        return Kind.CONTAINER if tag in CONTAINER_TAGS else Kind.BLOCK

    def _end_element(self) -> str:
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        self.in_link = False
        self._add(~element.role, Kind.END)
        return element.tag

    def _end_block(self) -> None:
        if self.text and (block := " ".join("".join(self.text).split())):
            self._add(
                _hash_role(self.open[-1], f">{block}"),
                Kind.TEXT,
                len(block),
                min(self.link_chars, len(block)),
            )
            self.tokens.blocks.append(block)
        self.text, self.link_chars = [], 0

    def _add(self, role: int, kind: Kind, chars: int = 0, link_chars: int = 0) -> None:
        self.tokens.roles.append(role)
        self.tokens.kinds.append(kind)
        self.tokens.chars.append(chars)
        self.tokens.link_chars.append(link_chars)


def _hash_role(parent: _Element, content: str) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(), seed=parent.role) >> 1
