"""Cut landed files that hold many work objects in one JSON text into one text per object.

A whole document may be far larger than one value that Spark's JSON functions take, so each
object is cut out of the body first and parsed on its own.  The whole body is still checked:
one that is not valid JSON gives no objects.  Spark has no function that walks over a JSON text,
so this runs as an Arrow UDF over whole files.  Spark hands over many files at once, however many
there are; they are cut one by one and go back in small portions, so a worker needs memory for
the batch it was given and one portion, not for several copies of the batch.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citelens.functions import braces

_SPACE = re.compile(r"[ \t\r\n]*")
Span = tuple[int, int]
#: A portion of cut files goes back to Spark once their objects have so many characters.
PORTION_CHARS = 2 << 20
_CUT = pa.struct({"numbers": pa.list_(pa.int32()), "texts": pa.list_(pa.string()), "meta": pa.string(),
                  "valid": pa.bool_()})


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _decode(text: str, at: int) -> tuple[object, int]:
    """The JSON value that starts at ``at``, with numbers left as text, and where it ends."""
    decoder = json.JSONDecoder(parse_constant=_no_constant, parse_int=str, parse_float=str)
    return decoder.raw_decode(text, at)


def _next(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _members(text: str, at: int, close: str) -> tuple[list[tuple[str | None, Span, list[Span]]], int]:
    """The members of the array or object that opens at ``at``, and where it ends.

    Each has its key (None in an array), its span, and the spans of its elements if it is the
    array ``results`` of an object."""
    found, at = [], _next(text, at + 1)
    if text[at:at + 1] == close:
        return found, at + 1
    while True:
        key, elements = None, []
        if close == "}":
            if text[at:at + 1] != '"':
                raise ValueError("a key must be a string")
            key, at = _decode(text, at)
            at = _next(text, at)
            if text[at:at + 1] != ":":
                raise ValueError("a key needs a value")
            at = _next(text, at + 1)
        if key == "results" and text[at:at + 1] == "[":
            inner, end = _members(text, at, "]")
            elements = [span for _, span, _ in inner]
        else:
            end = _decode(text, at)[1]
        found.append((key, (at, end), elements))
        at = _next(text, end)
        if text[at:at + 1] == close:
            return found, at + 1
        if text[at:at + 1] != ",":
            raise ValueError("members need a comma between them")
        at = _next(text, at + 1)


def cut_objects(framing: str | None, body: str | None) -> tuple[list[int], list[str], str | None, bool]:
    """Numbers and texts of the objects in a body, the ``meta`` of a page, and whether the body is
    valid.  An invalid body is returned whole as number 0.  A repeated key counts with its last
    value."""
    text, meta = body or "", None
    if framing == "concatenated":
        texts = braces.split_concatenated(text)
        return list(range(len(texts))), texts, None, True
    try:
        at = _next(text, 0)
        opening = text[at:at + 1]
        if framing == "page" and opening == "{":
            members, end = _members(text, at, "}")
            by_key = {key: (span, elements) for key, span, elements in members}
            spans = by_key.get("results", (None, []))[1]
            if "meta" in by_key:
                meta = text[slice(*by_key["meta"][0])]
        elif framing == "document" and opening == "[":
            members, end = _members(text, at, "]")
            spans = [span for _, span, _ in members]
        else:
            end = _decode(text, at)[1]
            spans = [(at, end)] if framing == "document" else []
        if _next(text, end) != len(text):
            raise ValueError("text after the end")
    except (ValueError, RecursionError):
        return [0], [text], None, False
    kept = [(i, text[a:b]) for i, (a, b) in enumerate(spans) if text[a] == "{"]
    return [i for i, _ in kept], [t for _, t in kept], meta, True


# Ship the code of both modules with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(braces)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cut_in_portions(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """:func:`cut_objects` for batches of framings and bodies, in order."""
    for framings, bodies in batches:
        found, size = [], 0
        for framing, body in zip(framings, bodies, strict=True):
            found.append(cut_objects(framing.as_py(), body.as_py()))
            size += sum(map(len, found[-1][1]))
            if size >= PORTION_CHARS:
                yield pa.array(found, _CUT)
                found, size = [], 0
        yield pa.array(found, _CUT)


@F.arrow_udf(T.StructType([
    T.StructField("numbers", T.ArrayType(T.IntegerType())), T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("meta", T.StringType()), T.StructField("valid", T.BooleanType())]))
def _cut_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    yield from cut_in_portions(batches)


def cut_bodies(framing: Column, body: Column) -> Column:
    """:func:`cut_objects` as a struct column ``numbers, texts, meta, valid``."""
    return _cut_udf(framing, body)
