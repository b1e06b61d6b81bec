"""Recover JSON objects written back to back in one text.

A candidate is a top-level span from ``{`` to its matching ``}``; braces inside JSON string
literals (double-quoted, with backslash escapes) do not count.  Text between candidates and
an unclosed last candidate are ignored.
"""

from __future__ import annotations

import re

_TOKENS = re.compile(r'[{}"\\]')


def split_concatenated(text: str | None) -> list[str]:
    """The candidate spans of ``text`` in order."""
    if not text:
        return []
    spans: list[str] = []
    depth, start, in_string, skip = 0, -1, False, -1
    for m in _TOKENS.finditer(text):
        i = m.start()
        if i == skip:
            continue
        ch = text[i]
        if in_string:
            if ch == "\\":
                skip = i + 1
            elif ch == '"':
                in_string = False
            continue
        if depth == 0:
            if ch == "{":
                depth, start = 1, i
            continue
        if ch == '"':
            in_string = True
        elif ch == "{":
            depth += 1
        elif ch == "}":
            depth -= 1
            if depth == 0:
                spans.append(text[start:i + 1])
    return spans
