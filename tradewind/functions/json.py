"""Typed access to JSON attribute documents stored as text.

Attribute documents vary per product. They are parsed once into a VARIANT; a value's
JSON type is read with ``schema_of_variant`` so that ``4`` and ``4.0`` compare as numbers
while ``"4"`` stays a string and ``"true"`` never equals ``true``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_path(key: str) -> str:
    """A VARIANT path to one top-level key, quoted so any key text works."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def parsed(text) -> Column:
    """The document as VARIANT; NULL when the text is NULL or not valid JSON."""
    return F.try_parse_json(_c(text))


def is_json_object(text) -> Column:
    """True when the text parses as JSON and is an object (not an array or scalar)."""
    t = _c(text)
    return F.coalesce(parsed(t).isNotNull() & t.rlike(r"^\s*\{"), F.lit(False))


def attr_value(variant, key: str) -> Column:
    """The VARIANT value of a top-level key; SQL NULL when the key is absent.

    A JSON null value is a VARIANT null, which is not SQL NULL.
    """
    return F.variant_get(_c(variant), json_path(key), "variant")


def attr_value_type(variant, key: str) -> Column:
    """The JSON type name of a top-level value (BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, ...)."""
    return F.schema_of_variant(attr_value(variant, key))


def attr_is_number(variant, key: str) -> Column:
    """True when the key holds a JSON number."""
    return F.coalesce(attr_value_type(variant, key).rlike(NUMERIC_TYPE), F.lit(False))


def attr_number_double(variant, key: str) -> Column:
    """The key's value as a double when it is a JSON number, else NULL."""
    return F.when(attr_is_number(variant, key), F.try_variant_get(_c(variant), json_path(key), "double"))


def attr_text(variant, key: str, text=None) -> Column:
    """The value as text: string content, JSON text for arrays and objects, and for a number
    its text as written in ``text`` (the document), so ``2970.0`` stays ``2970.0``.

    Without ``text`` a number's text comes from the parsed value (``2970.0`` gives ``2970``).
    """
    v = attr_value(variant, key)
    kind = F.schema_of_variant(v)
    number = (
        F.get_json_object(_c(text), json_path(key))
        if text is not None
        else F.try_variant_get(_c(variant), json_path(key), "string")
    )
    return (
        F.when(v.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.to_json(v))
        .when(kind.rlike(NUMERIC_TYPE), number)
        .otherwise(F.try_variant_get(_c(variant), json_path(key), "string"))
    )
