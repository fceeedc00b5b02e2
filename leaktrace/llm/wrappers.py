"""Wrappers: union-free regular expressions over page tokens (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is initialised from one page and generalised by aligning further pages with it. Differing text becomes a
slot, recurring elements become a repeated group, and elements present on only one side become optional.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher

from leaktrace.llm.markup import LAYOUT_TAGS, Block, Token

TEXT_LABEL = "#text"
# Maximum number of elements in a repeating group, such as a heading and its paragraphs.
_MAX_GROUP_LENGTH = 4


@dataclass
class Pattern:
    """A wrapper tree node (an element, a group of elements or text) and its match statistics.

    Attributes:
        shape: for a layout element, a checksum of its children when first seen. Siblings with the same label but
            different shapes, such as a menu and an article in bare ``div`` elements, are not treated as repeats.
        pages: number of pages that contain the pattern.
        chars: total length of the matched text, of which ``linked`` characters were inside links.
        constant: checksum of the text if it is identical in every match; None marks a variable slot.
        story: like ``constant``, for the longest text block of each matching page. Distinguishes duplicate pages
            from distinct ones.
        blocks: indices of the matched text blocks in the current page.
    """

    label: str
    parts: list[Pattern] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    shape: int = 0
    pages: int = 1
    chars: int = 0
    linked: int = 0
    constant: int | None = None
    story: int | None = None
    blocks: list[int] = field(default_factory=list)

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    def size(self) -> int:
        return 1 + sum(part.size() for part in self.parts)

    def __str__(self) -> str:
        """The expression, such as ``<ul><li>#slot</li>+</ul>?``."""
        inner = "".join(map(str, self.parts))
        if self.label == TEXT_LABEL:
            body = "#slot" if self.constant is None else "#constant"
        elif self.is_group:
            body = f"({inner})"
        else:
            body = (
                f"<{self.label}>{inner}</{self.label.partition('.')[0]}>"
                if self.label
                else inner
            )
        return body + (("", "?"), ("+", "*"))[self.repeated][self.optional]

    def absorb(self, other: Pattern, same_page: bool = False) -> None:
        """Generalise this pattern in place to also match everything ``other`` matches. ``other`` is not modified."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        if same_page:
            self.blocks += other.blocks
        else:
            self.pages += other.pages
        if self.label == TEXT_LABEL:
            self.chars += other.chars
            self.linked += other.linked
            self.constant = self.constant if self.constant == other.constant else None
            self.story = self.story if self.story == other.story else None
        else:
            self.parts = _align_patterns(self.parts, other.parts, same_page)

    def to_json(self) -> str:
        def to_dict(pattern: Pattern) -> dict:
            return {
                name: value for name, value in vars(pattern).items() if name != "blocks"
            }

        return json.dumps(self, default=to_dict, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> Pattern:
        return json.loads(text, object_hook=lambda attrs: cls(**attrs))


def _labels(parts: list[Pattern]) -> list[str]:
    return [part.label for part in parts]


def _shapes(parts: list[Pattern]) -> list[tuple[str, int]]:
    return [(part.label, part.shape) for part in parts]


def _make_group(parts: list[Pattern]) -> Pattern:
    return Pattern(f"({' '.join(_labels(parts))})", parts)


def _group_matching_runs(
    parts: list[Pattern], group_labels: Iterable[list[str]]
) -> list[Pattern]:
    """Group each run of ``parts`` whose label sequence appears in ``group_labels``."""
    for labels in group_labels:
        grouped = []
        for part in parts:
            grouped.append(part)
            if part.label == labels[-1] and _labels(grouped[-len(labels) :]) == labels:
                grouped[-len(labels) :] = [_make_group(grouped[-len(labels) :])]
        parts = grouped
    return parts


def _diff_patterns(
    left: list[Pattern], right: list[Pattern], key=_shapes
) -> Iterator[tuple[bool, list, list]]:
    """Split both sequences into matching and non-matching runs, comparing by shape and falling back to label."""
    # Disable autojunk, which would ignore frequent labels among 200 or more siblings.
    matcher = SequenceMatcher(None, key(left), key(right), autojunk=False)
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_run = left[left_start:left_end]
        right_run = right[right_start:right_end]
        if opcode == "replace" and key is _shapes:
            yield from _diff_patterns(left_run, right_run, _labels)
        else:
            yield opcode == "equal", left_run, right_run


def _align_patterns(
    left: list[Pattern], right: list[Pattern], same_page: bool
) -> list[Pattern]:
    if _labels(left) == _labels(right):
        alignment = [(True, left, right)]
    else:
        group_labels = {
            part.label: _labels(part.parts) for part in left + right if part.is_group
        }.values()
        left, right = _group_matching_runs(left, group_labels), _group_matching_runs(
            right, group_labels
        )
        alignment = _diff_patterns(left, right)
    merged = []
    for is_match, left_run, right_run in alignment:
        if is_match:
            for part, match in zip(left_run, right_run, strict=True):
                part.absorb(match, same_page)
            merged += left_run
        else:
            merged += [replace(part, optional=True) for part in left_run + right_run]
    return merged


def _collapse_repeats(parts: list[Pattern]) -> list[Pattern]:
    """Merge adjacent runs with identical shapes into repeated patterns, shortest runs first."""
    for width in range(1, _MAX_GROUP_LENGTH + 1):
        if len(parts) < 2 * width:
            break
        shapes, collapsed, start = _shapes(parts), [], 0
        while start < len(parts):
            end = start + width
            while shapes[start : start + width] == shapes[end : end + width]:
                end += width
            if end == start + width:
                collapsed.append(parts[start])
                start += 1
                continue
            runs = (
                parts[offset : offset + width] for offset in range(start, end, width)
            )
            first, *repeats = (
                _make_group(run) if width > 1 else run[0] for run in runs
            )
            for repeat in repeats:
                first.absorb(repeat, same_page=True)
            first.repeated = True
            collapsed.append(first)
            start = end
        parts = collapsed
    return parts


def build_page_pattern(tokens: Iterable[Token]) -> tuple[Pattern, list[str]]:
    """Return the wrapper and text blocks of a single page. Elements without text are omitted."""
    stack, texts, slots = [Pattern("")], [], []
    for token in tokens:
        if isinstance(token, Block):
            text, link_chars = token
            checksum = zlib.crc32(text.encode())
            slot = Pattern(
                TEXT_LABEL,
                chars=len(text),
                linked=link_chars,
                constant=checksum,
                blocks=[len(texts)],
            )
            stack[-1].parts.append(slot)
            slots.append(slot)
            texts.append(text)
        elif token is not None:
            stack.append(Pattern(token))
        elif (element := stack.pop()).parts:
            element.parts = _collapse_repeats(element.parts)
            if element.label.partition(".")[0] in LAYOUT_TAGS:
                element.shape = zlib.crc32(repr(_shapes(element.parts)).encode())
            stack[-1].parts.append(element)
    (page,) = stack
    page.parts = _collapse_repeats(page.parts)
    longest_text_checksum = zlib.crc32(max(texts, key=len, default="").encode())
    for slot in slots:
        slot.story = longest_text_checksum
    return page, texts
