"""Catalog queries over image lists and JSON attribute documents.

Image lists follow 1-based array semantics: the first image is position 1, an empty
list has no thumbnail, and appending to a missing list starts a new one. Attribute
documents are parsed once per row into a VARIANT and read by JSON type.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions import attr_number_double, attr_text, attr_value, attr_value_type
from tradewind.functions.json import INTEGER_TYPE, NUMERIC_TYPE, is_json_object, json_path, parsed


def one_per_id(docs: DataFrame, *cols: str) -> DataFrame:
    """One document per ``_id``, keeping ``cols`` (all columns when none are named).

    Repeated exports of a document are identical copies, so a distinct over the needed
    columns keeps exactly one row per ``_id``. Unlike keep-first deduplication this is a
    hash aggregate with every column as a grouping key: only the named columns are
    shuffled, and filters on them are pushed below it into the scan.
    """
    if cols:
        docs = docs.select("_id", *[c for c in cols if c != "_id"])
    return docs.distinct()


def with_attributes(docs: DataFrame) -> DataFrame:
    """Add ``_attrs``: the parsed attributes when they are a JSON object, else NULL; stored ones are used as they are."""
    if "_attrs" in docs.columns:
        return docs
    return docs.withColumn("_attrs", F.when(is_json_object("attributes"), parsed("attributes")))


# ---------------------------------------------------------------- image lists


def product_thumbnails(docs: DataFrame) -> DataFrame:
    """Products with an image list (empty included) and their first image, by name then id."""
    return (
        docs.where(F.col("images").isNotNull())
        .select("_id", "name", F.try_element_at("images", F.lit(1)).alias("thumbnail_url"))
        .orderBy("name", "_id")
    )


def products_by_image_count(docs: DataFrame, more_than: int = 2) -> DataFrame:
    """Products holding more than ``more_than`` images, repeats counted."""
    n = F.size("images")
    return docs.where(F.col("images").isNotNull() & (n > more_than)).select(
        "_id", "name", n.cast("int").alias("total_images")
    )


def products_with_image(docs: DataFrame, url: str | None) -> DataFrame:
    """Products whose image list holds ``url`` exactly."""
    if url is None:
        return docs.where(F.lit(False)).select("_id", "name")
    return docs.where(F.coalesce(F.array_contains("images", F.lit(url)), F.lit(False))).select("_id", "name")


def append_product_image(docs: DataFrame, doc_id: str, url: str) -> DataFrame:
    """Every document's images, with ``url`` appended for ``doc_id`` (a missing list becomes [url])."""
    empty = F.array().cast("array<string>")
    hit = F.col("_id") == F.lit(doc_id)
    images = F.when(hit, F.array_append(F.coalesce("images", empty), F.lit(url))).otherwise(F.col("images"))
    return docs.select("_id", images.alias("images"))


# ---------------------------------------------------------------- JSON attributes


def _pattern_match(v, key: str, value) -> F.Column:
    """One flat pattern entry: same JSON type and equal value (numbers by value)."""
    kind = attr_value_type(v, key)
    path = json_path(key)
    if value is None:
        return F.coalesce(kind == "VOID", F.lit(False))
    if isinstance(value, bool):
        return F.coalesce((kind == "BOOLEAN") & (F.try_variant_get(v, path, "boolean") == F.lit(value)), F.lit(False))
    if isinstance(value, (int, float)):
        return F.coalesce(
            kind.rlike(NUMERIC_TYPE) & (F.try_variant_get(v, path, "double") == F.lit(float(value))), F.lit(False)
        )
    if isinstance(value, str):
        return F.coalesce((kind == "STRING") & (F.try_variant_get(v, path, "string") == F.lit(value)), F.lit(False))
    raise ValueError("only flat patterns of scalars are supported")


def attributes_contain(docs: DataFrame, pattern: dict | str = '{"5g": true}') -> DataFrame:
    """Products whose attributes contain every key of a flat JSON pattern with an equal value."""
    if isinstance(pattern, str):
        pattern = json.loads(pattern)
    d = with_attributes(docs)
    cond = F.col("_attrs").isNotNull()
    for key, value in pattern.items():
        cond = cond & _pattern_match(F.col("_attrs"), key, value)
    return d.where(cond).select(
        "_id",
        "name",
        attr_text("_attrs", "color", "attributes").alias("color"),
        attr_text("_attrs", "storage_gb", "attributes").alias("storage"),
    )


def attributes_at_least(docs: DataFrame, key: str = "ram_gb", minimum: int = 8) -> DataFrame:
    """Products whose value text is an integer numeral of at least ``minimum``, largest first."""
    d = with_attributes(docs)
    kind = attr_value_type("_attrs", key)
    text = (
        F.when(kind == "STRING", F.try_variant_get("_attrs", json_path(key), "string"))
        .when(kind.rlike(INTEGER_TYPE), F.try_variant_get("_attrs", json_path(key), "string"))
    )
    value = F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("int"))
    return (
        d.select("_id", "name", value.alias("ram_gb"))
        .where(F.col("ram_gb") >= minimum)
        .orderBy(F.col("ram_gb").desc(), "_id")
    )


def attribute_keys(docs: DataFrame) -> DataFrame:
    """Distinct top-level keys over all attribute objects, in code-point order."""
    if "_attrs" in docs.columns:
        keys = _values_by_key(docs.select("_attrs")).select(F.col("key").alias("attribute_key"))
    else:
        keys = docs.where(is_json_object("attributes")).select(F.explode(F.json_object_keys("attributes")).alias("attribute_key"))
    return keys.distinct().orderBy("attribute_key")


def _values_by_key(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, once for every ``key`` of their parsed attributes, with its ``value``."""
    return docs.lateralJoin(docs.sparkSession.tvf.variant_explode(F.col("_attrs").outer())).drop("pos")


def attribute_values(docs: DataFrame) -> DataFrame:
    """One typed row per document and top-level attribute key.

    A number's JSON text is as written in the document; strings are without quotes in
    ``text_value`` and with them in ``json_value``.
    """
    d = with_attributes(docs).where(F.col("_attrs").isNotNull())
    written = F.from_json("attributes", "map<string,string>")
    rows = _values_by_key(d.select("_id", "_attrs", written.alias("written")))
    kind = F.schema_of_variant("value")
    name = (F.when(kind == "VOID", "null").when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "BOOLEAN", "boolean").when(kind.rlike(NUMERIC_TYPE), "number").otherwise("string"))
    typed = rows.select("_id", F.col("key").alias("attribute_key"), name.alias("value_type"), "value", F.try_element_at("written", "key").alias("as_written"))
    scalar = F.col("value_type").isin("string", "boolean")
    return typed.select(
        "_id", "attribute_key", "value_type", F.when(scalar, F.try_variant_get("value", "$", "string")).alias("text_value"),
        F.when(F.col("value_type") == "number", F.try_variant_get("value", "$", "double")).alias("number_value"),
        F.when(F.col("value_type") == "number", F.col("as_written")).otherwise(F.to_json("value")).alias("json_value"))


def attributes_with_key(docs: DataFrame, key: str = "sizes") -> DataFrame:
    """Products whose attributes hold ``key`` (null and [] included), with the value as JSON text."""
    d = with_attributes(docs)
    v = attr_value("_attrs", key)
    return d.where(v.isNotNull()).select("_id", "name", F.to_json(v).alias("available_sizes"))


def attributes_contain_number(docs: DataFrame, key: str = "photos_qty", value: float = 4) -> DataFrame:
    """Products whose numeric attribute equals ``value`` by value (4 equals 4.0; "4" does not)."""
    d = with_attributes(docs)
    hit = F.coalesce(attr_number_double("_attrs", key) == F.lit(float(value)), F.lit(False))
    return d.where(hit).select("_id", "name", attr_text("_attrs", "weight_g", "attributes").alias("weight_g"))


NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def attributes_top_k(docs: DataFrame, key: str = "weight_g", above: float = 1000, k: int = 20) -> DataFrame:
    """The ``k`` largest values above ``above`` of a numeric (or numeric-text) attribute."""
    d = with_attributes(docs)
    kind = attr_value_type("_attrs", key)
    as_text = F.try_variant_get("_attrs", json_path(key), "string")
    value = F.when(kind.rlike(NUMERIC_TYPE), F.try_variant_get("_attrs", json_path(key), "double")).when(
        (kind == "STRING") & as_text.rlike(NUMERIC_TEXT), F.trim(as_text).try_cast("double")
    )
    return (
        d.select("_id", "name", value.alias("weight_g"))
        .where(F.col("weight_g") > above)
        .orderBy(F.col("weight_g").desc(), "_id")
        .limit(k)
    )


def ram_gb_number(docs: DataFrame) -> DataFrame:
    """Add ``ram_gb`` (double) when the attribute is a JSON number, else NULL."""
    d = with_attributes(docs)
    return d.withColumn("ram_gb", attr_number_double("_attrs", "ram_gb")).drop("_attrs")


def ram_gb_integral(docs: DataFrame) -> DataFrame:
    """Add ``ram_gb`` (int) when the attribute is a JSON number with an integral value."""
    d = ram_gb_number(docs)
    integral = F.col("ram_gb") == F.floor("ram_gb")
    return d.withColumn("ram_gb", F.when(integral, F.col("ram_gb").try_cast("int")))
