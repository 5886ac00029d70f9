"""JSON held in text columns.

Parsing goes through ``try_parse_json`` (Variant), which yields NULL for text
that is no JSON instead of failing the task.  Appends edit the text: existing
elements are kept byte for byte, so fields the reader does not know survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_json_object(col: Column | str) -> Column:
    """True when the whole text is one JSON object.

    The parser stops after the first value.  Inside an array and inside an object,
    whatever follows that value makes the text invalid or adds an element.
    """
    text = _c(col)
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    one = F.size(F.try_variant_get(alone, "$", "array<variant>")) == 1
    return F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT") & one & inside.isNotNull(), F.lit(False))


def json_string(value: Column) -> Column:
    """The JSON text of a string value (``null`` for NULL)."""
    return F.regexp_extract(F.to_json(F.array(value)), r"^\[(.*)\]$", 1)


def json_array_build(*values: Column) -> Column:
    """A JSON array in text holding the given values."""
    return F.to_json(F.array(*values))


def _append_text(array_text: Column, item_text: Column) -> Column:
    empty = F.coalesce(F.json_array_length(array_text) == 0, F.lit(False))
    return F.when(empty, F.concat(F.lit("["), item_text, F.lit("]"))).otherwise(
        F.concat(F.regexp_extract(array_text, r"(?s)\A(.*)\]\s*\z", 1), F.lit(", "), item_text, F.lit("]")))


def json_append_value(array_text: Column | str, value: Column) -> tuple[Column, Column]:
    """Append string ``value`` unless the raw text already contains it.

    Returns ``(new_text, appended)``; a NULL array stays NULL.  The containment
    test is on the raw text, so a longer entry that contains the value also
    blocks the append, and ``%`` or ``_`` are plain characters.
    """
    arr = _c(array_text)
    blocked = F.coalesce(F.contains(arr, value), F.lit(False))
    appended = arr.isNotNull() & ~blocked
    return F.when(appended, _append_text(arr, json_string(value))).otherwise(arr), appended


def json_append_object(array_text: Column | str, item: str, key: str, key_value: str) -> tuple[Column, Column]:
    """Append the JSON object text ``item`` unless an element has ``key == key_value``.

    Returns ``(new_text, appended)``; a NULL array stays NULL.
    """
    arr = _c(array_text)
    elements = F.try_variant_get(F.try_parse_json(arr), "$", "array<variant>")
    present = F.exists(elements, lambda e: F.try_variant_get(e, f"$.{key}", "string") == F.lit(key_value))
    appended = arr.isNotNull() & ~F.coalesce(present, F.lit(False))
    return F.when(appended, _append_text(arr, F.lit(item))).otherwise(arr), appended
