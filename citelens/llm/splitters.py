"""Find key boundaries that cut a table at given weights, by refining histograms.

Each round counts the exact weight in ``FAN`` equal cells of every key interval that still holds
a wanted boundary, and narrows the interval to one cell.  The session only ever sees
``FAN`` sums for each boundary, whatever the size of the table, and no round moves a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys are whole numbers from 0 up to, not including, this one.
KEY_END = 1 << 60
FAN = 1 << 10


@dataclass(frozen=True)
class Splitter:
    """Rows with a key below ``key`` weigh ``below`` together."""
    key: int
    below: int


def find_splitters(rows: DataFrame, key: str, weight: str, targets: list[int],
                   tolerance: int) -> list[Splitter]:
    """One boundary for each target, at most ``tolerance`` away from it where the keys allow.

    Where rows of one key straddle a target, the nearer side of that key is taken.  ``rows``
    should be a stored, narrow table: it is read once a round, at most six times.
    """
    found: dict[int, Splitter] = {}
    wanted = {i: (0, KEY_END, 0) for i in range(len(targets))}  # first key, end, weight below
    while wanted:
        spans = sorted(set(wanted.values()))
        sums = _cell_sums(rows, F.col(key), F.col(weight), spans)
        for i, span in list(wanted.items()):
            low, end, below = span
            width = (end - low) // FAN or 1
            cells = sums.get(spans.index(span), {})
            at, total = 0, below
            for cell in sorted(cells):
                if total + cells[cell] > targets[i]:
                    at = cell
                    break
                total += cells[cell]
            else:  # the target is at or beyond all rows of the span
                found[i] = Splitter(end, total)
                del wanted[i]
                continue
            left = Splitter(low + at * width, total)
            right = Splitter(left.key + width, total + cells[at])
            near = min(left, right, key=lambda s: abs(s.below - targets[i]))
            if abs(near.below - targets[i]) <= tolerance or width == 1:
                found[i] = near
                del wanted[i]
            else:
                wanted[i] = (left.key, right.key, total)
    return [found[i] for i in range(len(targets))]


def _cell_sums(rows: DataFrame, key: Column, weight: Column,
               spans: list[tuple[int, int, int]]) -> dict[int, dict[int, int]]:
    cell = F.lit(None).cast("struct<span:int,cell:long>")
    for i, (low, end, _) in enumerate(spans):
        width = (end - low) // FAN or 1
        at = F.struct(F.lit(i).alias("span"),
                      F.floor((key - low) / width if width == 1 else
                              F.shiftright(key - low, width.bit_length() - 1)).alias("cell"))
        cell = F.when((key >= low) & (key < end), at).otherwise(cell)
    sums: dict[int, dict[int, int]] = {}
    counted = (rows.select(cell.alias("at"), weight.alias("weight")).filter("at is not null")
               .groupBy("at").agg(F.sum("weight").alias("weight")))
    for (span, at), total in counted.collect():
        sums.setdefault(span, {})[at] = total
    return sums
