"""Stretches of a text, as (start, end) in code points."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable


def apart_from(spans: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """The test whether a stretch touches none of ``spans``, which may overlap."""
    starts: list[int] = []
    ends: list[int] = []
    for a, b in sorted(spans):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)

    def is_apart(a: int, b: int) -> bool:
        k = bisect_right(ends, a)
        return k == len(ends) or b <= starts[k]

    return is_apart


def replace_spans(text: str, changes: Iterable[tuple[int, int, str]]) -> str:
    """The text with new text in place of each (start, end, new), ordered by start. A stretch
    that begins inside an earlier one goes with it."""
    out, at = [], 0
    for a, b, new in changes:
        if a >= at:
            out += [text[at:a], new]
        at = max(at, b)
    return "".join([*out, text[at:]])
