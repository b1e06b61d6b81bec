"""String expressions: Unicode-aware stripping and splitting of joined lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tabs, no-break and ideographic spaces included) plus the four
# information separators U+001C..U+001F, which Python's str.strip also removes.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

LIST_SEPARATOR = "; "


def unicode_strip(col: Column) -> Column:
    """Remove leading and trailing white space by the Unicode definition."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def split_joined(col: Column, sep: str = ";") -> Column:
    """Split a joined list on ``sep``, strip every piece and drop the empty ones.

    A name that itself contains the separator splits too; duplicates are kept.
    """
    pieces = F.split(F.coalesce(col.cast("string"), F.lit("")), sep, -1)
    stripped = F.transform(pieces, lambda p: unicode_strip(p))
    return F.filter(stripped, lambda p: p != F.lit(""))


def join_list(arr: Column) -> Column:
    """Join list elements with ``"; "``; null elements are skipped, a null or empty list is ``""``."""
    return F.coalesce(F.array_join(arr, LIST_SEPARATOR), F.lit(""))


def last_path_segment(col: Column) -> Column:
    """``https://ids.example.org/C123`` -> ``C123``: the text after the last ``/``."""
    return F.substring_index(col, "/", -1)
