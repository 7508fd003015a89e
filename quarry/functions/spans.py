"""Span helpers over one text: literal and pattern matches, overlap resolution.

Spans are half-open [start, stop) code-point ranges with a class. These are
small per-row helpers used inside Arrow-batched pandas UDFs and as plain
Python for tests.
"""

from __future__ import annotations

import math
import re


def simple_lower(text: str) -> str:
    """Lower-case one character at a time, keeping the length unchanged.

    Characters whose full lower-case form is longer than one character keep
    their first lower-case character, so offsets in the lowered text are
    offsets in the original.
    """
    if text.isascii():
        return text.lower()
    out = []
    for ch in text:
        low = ch.lower()
        out.append(low if len(low) == 1 else low[0])
    return "".join(out)


def literal_starts(haystack_lower: str, needle_lower: str) -> list[int]:
    """Starts of non-overlapping matches, scanning left to right; '' matches nothing."""
    if not needle_lower:
        return []
    starts = []
    step = len(needle_lower)
    i = haystack_lower.find(needle_lower)
    while i >= 0:
        starts.append(i)
        i = haystack_lower.find(needle_lower, i + step)
    return starts


def pattern_spans(text: str, pattern: re.Pattern[str]) -> list[tuple[int, int, str]]:
    """(start, stop, match) for every non-empty match, left to right."""
    return [(m.start(), m.end(), m.group(0)) for m in pattern.finditer(text) if m.end() > m.start()]


class _Least:
    """The least value put so far at any of a range of places, each step in logarithmic time."""

    def __init__(self, places: int):
        self.places = places
        self.tree = [math.inf] * (2 * places)

    def put(self, place: int, value: int) -> None:
        place += self.places
        while place and value < self.tree[place]:
            self.tree[place] = value
            place //= 2

    def among(self, first: int, end: int) -> float:
        least, first, end = math.inf, first + self.places, end + self.places
        while first < end:
            if first % 2:
                least = min(least, self.tree[first])
                first += 1
            if end % 2:
                end -= 1
                least = min(least, self.tree[end])
            first //= 2
            end //= 2
        return least


def resolve_overlaps(spans: list[tuple[int, int, str | None]]) -> list[tuple[int, int, str | None]]:
    """Drop each span with exactly one end strictly inside an already kept span.

    Nesting is allowed, so the order of ``spans`` matters. Kept spans are indexed by
    both ends: a span is crossed by one that stops within it but starts before it, or
    starts within it but stops after it.
    """
    kept: list[tuple[int, int, str | None]] = []
    offsets = sorted({offset for span in spans for offset in span[:2]})
    place = {offset: i for i, offset in enumerate(offsets)}
    starts_by_stop, stops_by_start = _Least(len(offsets)), _Least(len(offsets))
    for span in spans:
        start, stop = place[span[0]], place[span[1]]
        low, high = min(start, stop), max(start, stop)
        if starts_by_stop.among(low + 1, high + 1) >= low and -stops_by_start.among(low, high) <= high:
            kept.append(span)
            starts_by_stop.put(stop, start)
            stops_by_start.put(start, -stop)
    return kept


def escape_markup(text: str) -> str:
    return text.replace("<", "&lt;").replace(">", "&gt;")


def mark_spans(text: str, spans: list[tuple[int, int, str | None]]) -> str:
    """Markup with <mark> tags at span ends; closing tags first at one offset."""
    bounds = []
    for i, (start, stop, cls) in enumerate(spans):
        bounds.append((start, 1, i, cls))
        bounds.append((stop, 0, i, cls))
    bounds.sort(key=lambda b: (b[0], b[1], b[2]))
    out, pos = [], 0
    for off, kind, _, cls in bounds:
        out.append(escape_markup(text[pos:off]))
        pos = off
        if kind == 0:
            out.append("</mark>")
        else:
            out.append("<mark>" if cls is None else f'<mark class="{cls}">')
    out.append(escape_markup(text[pos:]))
    return "".join(out)
