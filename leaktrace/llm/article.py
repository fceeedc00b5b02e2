"""Main content extraction: identify the wrapper slots that contain a page's article.

Text shared across a host's pages is treated as template text, and slots with high link density as menus. Variable
boilerplate, such as ads and comments, is detected by its element names or by its position outside the element that
contains most of the remaining text.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from leaktrace.llm.markup import HEADING_TAGS, LAYOUT_TAGS
from leaktrace.llm.wrappers import TEXT_LABEL, Pattern

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form head header menu nav noembed noframes object select svg "
    "template video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer header hidden masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Tags and keywords that indicate an article.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_PROSE_TAGS = HEADING_TAGS | {
    "blockquote",
    "dd",
    "dt",
    "figcaption",
    "p",
    "pre",
    "td",
    "th",
}
# The current page is already in its host's wrapper and counts twice, so this means that page plus two others.
_MIN_TEMPLATE_PAGES = 4
_MENU_LINK_DENSITY = 0.8
# Minimum fraction of the content text for an element to be the main region, without and with a headline.
_MAIN_SHARE, _HEADED_SHARE = 0.6, 0.3


@dataclass
class _Region:
    """An element's content on the current page. ``prose`` is its average non-template text length per page."""

    tag: str
    words: list[str]
    blocks: list[int]
    inner: list[_Region]
    prose: float

    def walk(
        self, skip_children: Callable[[_Region], bool] = lambda _: False
    ) -> Iterator[_Region]:
        yield self
        if not skip_children(self):
            for child in self.inner:
                yield from child.walk(skip_children)

    def holds(self, tag: str) -> bool:
        return any(region.tag == tag for region in self.walk())

    def has_own_paragraphs(self) -> bool:
        return any(child.tag == "p" for child in self.inner)

    def names_an_article(self) -> bool:
        has_article_marker = self.tag == "main" or not _ARTICLE_NAMES.isdisjoint(
            [self.tag, *self.words]
        )
        return has_article_marker and self.tag not in ("html", "body")


def _is_content(slot: Pattern, tag: str) -> bool:
    is_template = (
        slot.constant is not None
        and slot.story is None
        and slot.pages >= _MIN_TEMPLATE_PAGES
    )
    is_menu = tag not in _PROSE_TAGS and slot.linked >= _MENU_LINK_DENSITY * slot.chars
    return bool(slot.blocks) and not is_menu and not is_template


def _flatten_groups(pattern: Pattern) -> Iterator[Pattern]:
    for part in pattern.parts:
        yield from _flatten_groups(part) if part.is_group else [part]


def _build_region(element: Pattern, in_article: bool = False) -> _Region:
    tag, *keywords = element.label.split(".")
    region = _Region(
        tag, [keyword.rstrip(string.digits) for keyword in keywords], [], [], 0.0
    )
    for part in _flatten_groups(element):
        if part.label != TEXT_LABEL:
            if (child := _build_region(part, in_article or tag == "article")).prose:
                region.inner.append(child)
                region.prose += child.prose
        elif _is_content(part, tag) or in_article and tag == "h1" and part.blocks:
            region.blocks += part.blocks
            region.prose += part.chars / part.pages
    return region


def _is_boilerplate(region: _Region, page_text_length: float) -> bool:
    """Detect boilerplate. Tags are trusted, but keywords (``class="sidebar-left"``) and page-wide forms can mislead."""
    if region.tag in BOILERPLATE_TAGS and region.tag != "form":
        return True
    if (
        region.tag in ("html", "body")
        or region.tag != "form"
        and BOILERPLATE_KEYWORDS.isdisjoint(region.words)
    ):
        return False
    if (
        region.tag == "form"
        and BOILERPLATE_KEYWORDS.isdisjoint(region.words)
        and region.holds("article")
    ):
        return False
    return not (
        region.holds("main")
        or region.holds("h1")
        and region.prose >= _HEADED_SHARE * page_text_length
    )


def _strip_boilerplate(
    region: _Region, page_text_length: float, in_article: bool = False
) -> None:
    """Remove boilerplate regions in place, keeping only the headline from an article's own header."""
    content_children = []
    for child in region.inner:
        region.prose -= child.prose
        if not _is_boilerplate(child, page_text_length):
            _strip_boilerplate(
                child, page_text_length, in_article or child.names_an_article()
            )
            content_children += [child] if child.blocks or child.inner else []
        elif in_article and "header" in (child.tag, *child.words):
            content_children += [
                heading for heading in child.walk() if heading.tag == "h1"
            ]
    region.inner = content_children
    region.prose += sum(child.prose for child in content_children)


def _find_largest_tagged_region(region: _Region, tag: str) -> _Region:
    matches = (
        node for node in region.walk(lambda node: node.tag == tag) if node.tag == tag
    )
    return max(matches, key=lambda node: node.prose, default=region)


def _merge_sibling_sections(region: _Region, parent: _Region) -> _Region:
    """Merge a section into one article with the sibling sections that share its keywords and contain paragraphs."""
    siblings = [
        child
        for child in parent.inner
        if child.tag == "section" and child.words == region.words
    ]
    sections = [
        sibling
        for sibling in siblings
        if sibling is region or sibling.has_own_paragraphs()
    ]
    if region.tag != "section" or len(sections) == 1:
        return region
    return _Region(
        "article", [], [], sections, sum(section.prose for section in sections)
    )


def _find_main_region(region: _Region) -> _Region:
    """Find the innermost layout element with most of the text, or with the headline and a sufficient share of it."""
    while region.tag != "article" and not region.has_own_paragraphs():
        shares = [
            (child, child.prose / region.prose)
            for child in region.inner
            if child.tag in LAYOUT_TAGS
        ]
        titled = [
            child
            for child, share in shares
            if share >= _HEADED_SHARE and child.holds("h1") and child.holds("p")
        ]
        if not (
            candidates := titled
            or [child for child, share in shares if share >= _MAIN_SHARE]
        ):
            break
        region = _merge_sibling_sections(candidates[0], region)
    return region


def _find_article(page: _Region) -> _Region:
    """Return the largest ``<article>``, or the main region if it is absent or a teaser beside a longer, titled text."""
    root = _find_largest_tagged_region(page, "main")
    article = _find_largest_tagged_region(root, "article")
    main_region = _find_main_region(root)
    outside_main = all(region is not article for region in main_region.walk())
    is_teaser = (
        outside_main
        and article.prose < main_region.prose
        and main_region.holds("h1")
        and not article.holds("h1")
    )
    return article if article.tag == "article" and not is_teaser else main_region


def get_article_block_indices(aligned_pattern: Pattern) -> list[int]:
    """Return the article's block indices, given a page pattern already merged with its host's wrapper."""
    page = _build_region(aligned_pattern)
    _strip_boilerplate(page, page.prose)
    article_roots = [_find_article(page)]
    if not article_roots[0].holds("h1"):
        article_roots += [region for region in page.walk() if region.tag == "h1"][:1]
    return sorted(
        block
        for root in article_roots
        for region in root.walk()
        for block in region.blocks
    )
