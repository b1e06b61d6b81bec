"""Strict JSON parsing on the JVM, with the type rules of landed work records.

Spark's JSON reader and ``parse_json`` accept trailing text after the first value
(``{"a": 1} {"b": 2}`` parses as the first object).  :func:`parse_single_value` therefore wraps
the text in an array followed by a sentinel element: the wrapped text only parses to a
two-element array ending in the sentinel when the original was exactly one JSON value.

Field rules:

* text fields: the JSON string after unescaping, else null (numbers are not turned into text);
* whole numbers: a JSON integer, or a string holding only an optionally signed decimal
  integer; anything else (fractions, exponents, ``"n/a"``, out of ``int`` range) is null;
* timestamps: ISO text, read as UTC when it carries no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SENTINEL = "citelens-end-of-unit-7f3c9a"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_JSON_SPACE = "[ \\t\\r\\n]*"


def parse_single_value(text: Column) -> Column:
    """A VARIANT holding the one JSON value ``text`` consists of, or null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + _SENTINEL + '"]')))
    ok = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL))
          & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def starts_with_brace(text: Column, brace: str = "{") -> Column:
    return text.rlike("^" + _JSON_SPACE + "\\" + brace)


def parse_single_object(text: Column) -> Column:
    """A VARIANT holding ``text`` when it is exactly one JSON object, else null."""
    return F.when(starts_with_brace(text, "{"), parse_single_value(text))


def value_type(v: Column, path: str) -> Column:
    """The variant type name at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``, ...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def text_field(v: Column, path: str) -> Column:
    return F.when(value_type(v, path) == F.lit("STRING"), F.try_variant_get(v, path, "string"))


def strict_int(s: Column) -> Column:
    """``s`` as int when it is only an optionally signed run of ASCII digits within range."""
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("int"))


def int_field(v: Column, path: str) -> Column:
    t = value_type(v, path)
    return (F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(v, path, "int"))
            .when(t == F.lit("STRING"), strict_int(F.try_variant_get(v, path, "string"))))


def long_field(v: Column, path: str) -> Column:
    t = value_type(v, path)
    return F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(v, path, "bigint"))


def utc_timestamp(s: Column) -> Column:
    """ISO date or date-time text as a timestamp; text without a zone is read as UTC."""
    has_zone = s.rlike(r"[T ][0-9:.]+ ?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)\z")
    start_of_day = F.when(s.rlike(r"^[0-9-]+\z"), F.concat(s, F.lit("T00:00:00Z")))
    return F.coalesce(start_of_day, F.when(has_zone, s), F.concat(s, F.lit("Z"))).try_cast("timestamp")


def timestamp_field(v: Column, path: str) -> Column:
    return utc_timestamp(text_field(v, path))


def date_field(v: Column, path: str) -> Column:
    return text_field(v, path).try_cast("date")


def typed_field(v: Column, path: str, ddl: str) -> Column:
    """Nested value cast to ``ddl``; a field of the wrong type becomes null."""
    return F.try_variant_get(v, path, ddl)


def list_length(v: Column, path: str) -> Column:
    """Length of the list at ``path``; 0 when absent, null or not a list."""
    return F.coalesce(F.array_size(F.try_variant_get(v, path, "array<variant>")), F.lit(0)).cast("int")
