"""Tokenization of possibly malformed HTML into a balanced stream of block elements and text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Inline elements, which do not break a line of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Void elements that end a line.
VOID_TAGS = frozenset("area base br col embed hr link meta param track".split())
# Layout elements, which carry no semantic information about their content.
LAYOUT_TAGS = frozenset(
    "body center div form html main section table tbody td tr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Elements nested deeper than this still end lines, but emit no start or end tokens.
MAX_DEPTH = 64

_ATTRIBUTES_REGEX = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_REGEX = re.compile(
    rf"""<(?:
        (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_REGEX}(?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
        | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_REGEX})(?:>|\Z)
        | !--.*?(?:-->|\Z)
        | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_REGEX = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_REGEX = re.compile(
    r"(?:[A-Z]?[a-z]+|[A-Z]+(?![a-z]))(?:[0-9]{1,2}(?![0-9]))?"
)
# Modifier classes such as ``has-comments`` or ``tag-social`` describe an element's properties rather than its role.
_MODIFIER_CLASS_REGEX = re.compile(
    r"(?<![\w-])(?:category|has|no|overflow|tag|with|without)[-_][\w-]*"
)
_HIDDEN_STYLE_REGEX = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A line of page text and the number of its characters that are inside links."""

    text: str
    linked: int


# An element label for a start tag, a block of text, or None for the end of the innermost open element.
Token = str | Block | None


def element_label(tag: str, attributes: str) -> str:
    """Build a label such as ``div.col2.post`` from an element's tag and identifying attributes, dropping numeric IDs.

    A heading's ``id`` is ignored because it is an anchor generated from the heading text.
    """
    words = set()
    for name, value in _ATTRIBUTE_REGEX.findall(attributes):
        name = name.lower()
        if (
            name in ("class", "role", "itemprop")
            or name == "id"
            and tag not in HEADING_TAGS
        ):
            words.update(
                word.lower()
                for word in _NAME_PART_REGEX.findall(
                    _MODIFIER_CLASS_REGEX.sub("", value)
                )
            )
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE_REGEX.search(value):
            words.add("hidden")
    return ".".join([tag, *sorted(words)])


def _iter_block_tags(page: str) -> Iterator[tuple[Block | None, bool, str, str]]:
    """Yield ``(preceding_text, is_closing, tag, attributes)`` for each block-level tag, then an empty sentinel tag."""
    parts = iter([*_MARKUP_REGEX.split(page), None, "/", "", ""])
    fragments, link_chars, in_link = [], 0, False
    for text, _, closing, tag, attributes in zip(*[parts] * 5, strict=True):
        if text:
            fragments.append(html.unescape(text))
            link_chars += len(text.strip()) if in_link else 0
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag not in INLINE_TAGS:
            line = " ".join("".join(fragments).split())
            yield Block(line, min(link_chars, len(line))) if line else None, bool(
                closing
            ), tag, attributes
            fragments, link_chars = [], 0
            in_link = in_link and not closing


def tokenize(page: str) -> Iterator[Token]:
    """Tokenize a page, inserting missing end tags and dropping unmatched end tags, comments, scripts and styles."""
    stack, open_counts = [], Counter()
    for block, is_closing, tag, attributes in _iter_block_tags(page):
        if block:
            yield block
        if tag in VOID_TAGS:
            continue
        depth = len(stack) if tag else 0
        if not is_closing:
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while depth and (
                stack[depth - 1] in ("p", "head")
                or stack[depth - 1] in implied_end_tags
            ):
                depth -= 1
        elif open_counts[tag]:
            depth -= 1
            while stack[depth] != tag:
                depth -= 1
        while len(stack) > depth:
            open_counts[stack.pop()] -= 1
            if len(stack) < MAX_DEPTH:
                yield None
        if not is_closing and not attributes.endswith("/"):
            if len(stack) < MAX_DEPTH:
                yield element_label(tag, attributes) if attributes else tag
            stack.append(tag)
            open_counts[tag] += 1
