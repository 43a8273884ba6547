"""JSON payload expressions for landed exchange responses.

A body is parsed once into a VARIANT with ``try_parse_json`` (strict JSON: a
truncated body or an HTML page gives NULL). A response is *usable* when its
HTTP status is 200 and its body is a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A number that is a cell of its own: it follows a bracket, or a comma after a cell that is no number.
_NUMBER_CELL = r'[\["el\]}](?:(?<=\[)|(?<!\[)\s*,)\s*-?[0-9]'


def parsed(body="body") -> Column:
    """The body as a VARIANT, NULL when it is not valid JSON."""
    c = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(c)


def is_object(v: Column) -> Column:
    """True when a parsed VARIANT is a JSON object (a cast to a struct succeeds only for objects)."""
    return F.try_variant_get(v, "$", "struct<stat variant>").isNotNull()


def is_json_object(body="body") -> Column:
    """True when the body parses as JSON and is an object."""
    c = F.col(body) if isinstance(body, str) else body
    return is_object(parsed(c))


def usable_variant(status: Column, v: Column) -> Column:
    """HTTP 200 with a parsed body that is a JSON object."""
    return F.coalesce(status == 200, F.lit(False)) & is_object(v)


def usable(status="http_status", body="body") -> Column:
    """HTTP 200 with a JSON-object body."""
    s = F.col(status) if isinstance(status, str) else status
    c = F.col(body) if isinstance(body, str) else body
    return usable_variant(s, parsed(c))


def stat_of(v: Column) -> Column:
    """Top-level ``stat`` when it is a JSON string, else NULL."""
    raw = F.try_variant_get(v, "$.stat", "variant")
    return F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(v, "$.stat", "string"))


def data_of(v: Column) -> Column:
    """Top-level ``data`` as an array of VARIANT elements, NULL when not an array."""
    return F.try_variant_get(v, "$.data", "array<variant>")


def cells_of(element: Column) -> Column:
    """A data element as an array of cell texts, NULL when it is not an array.

    JSON strings keep their value unchanged, numbers give their text and JSON
    null gives NULL.
    """
    arr = F.try_variant_get(element, "$", "array<variant>")
    return F.transform(arr, lambda x: F.try_variant_get(x, "$", "string"))


def rows_of(body="body", v: Column | None = None) -> Column:
    """``data`` of a valid body as an array of cell-text arrays (an element that is not an array is NULL).

    A number keeps its literal text (``1.50``, ``1e3``).

    Typed JSON parsing straight into ``array<array<string>>`` is the fast
    path; when a body cannot be typed that way as a whole, the VARIANT parse
    gives the same rows element by element. ``v``, the body as already parsed,
    tells when all cells are texts, which saves a search for numbers.
    """
    c = F.col(body) if isinstance(body, str) else body
    has_numbers = c.rlike(_NUMBER_CELL)
    if v is not None:
        kind = F.schema_of_variant(F.try_variant_get(v, "$.data", "variant"))
        has_numbers = ~kind.eqNullSafe(F.lit("ARRAY<ARRAY<STRING>>")) & has_numbers
    c = F.when(has_numbers, _numbers_as_strings(c)).otherwise(c)
    fast = F.from_json(c, "struct<data: array<array<string>>>").getField("data")
    slow = F.transform(data_of(parsed(c)), cells_of)
    return F.coalesce(fast, slow)


def _numbers_as_strings(body: Column) -> Column:
    """The same JSON with its numbers quoted, since parsers write numbers anew.

    Escaped backslashes and quotes become code points first, so that every
    quote left delimits a string and each second part lies outside strings.
    """
    plain = F.replace(F.replace(body, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    parts = F.transform(
        F.split(plain, '"', -1),
        lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, r"-?[0-9][0-9.eE+-]*", '"$0"')).otherwise(part),
    )
    return F.array_join(parts, '"')
