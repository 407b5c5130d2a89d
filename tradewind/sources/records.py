"""Read exported CSV and JSON files record by record, setting aside those that can't be read.

Every field is read as text and then converted, so that a record's fate depends on the record
alone and not on which columns a query happens to need. Readable records keep their values;
the others are returned with their file, text and the reason.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions.json import is_json_object

RECORD = "_unparsed_record"
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "", "enforceSchema": False, "columnNameOfCorruptRecord": RECORD,
               "columnPruning": False}  # else a record's fields are only counted where all columns are read
JSON_OPTIONS = {"allowSingleQuotes": False, "columnNameOfCorruptRecord": RECORD}
UNREADABLE = ["source", "record_id", "reason", "file", "record"]


def _any(conditions: list[Column]) -> Column:
    return F.coalesce(reduce(Column.__or__, conditions, F.lit(False)), F.lit(False))


def _as_text(kind: T.DataType) -> T.DataType:
    """The type under which a JSON value is read first: structs by field, all else as its text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in kind.fields])
    return T.StringType()


def _converted(value: Column, kind: T.DataType) -> tuple[Column, list[Column]]:
    """A value read as text in its own type, and the conditions under which some part of it doesn't fit."""
    if isinstance(kind, T.StringType):
        return value, []
    if isinstance(kind, T.StructType):
        parts = {f.name: _converted(value[f.name], f.dataType) for f in kind.fields}
        whole = F.when(value.isNotNull(), F.struct(*(part.alias(name) for name, (part, _) in parts.items())))
        return whole, [c for _, conditions in parts.values() for c in conditions]
    typed = F.from_json(value, kind) if isinstance(kind, T.ArrayType) else value.try_cast(kind)
    return typed, [value.isNotNull() & typed.isNull()]


def _split(rows: DataFrame, schema: T.StructType, source: str, reason: Callable[[Column], Column], record_id: Column,
           text: Column) -> tuple[DataFrame, DataFrame]:
    """The rows in their declared types, and those for which `reason(some value doesn't fit)` names a reason."""
    present = [f for f in schema.fields if f.name in rows.columns]
    typed = {f.name: _converted(F.col(f.name), f.dataType) for f in present}
    why = reason(_any([c for _, conditions in typed.values() for c in conditions]))
    good = rows.where(why.isNull()).select(*(
        (typed[f.name][0] if f.name in typed else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields))
    bad = rows.select(F.lit(source).alias("source"), record_id.alias("record_id"), why.alias("reason"),
                      F.col("_metadata.file_path").alias("file"), text.alias("record")).where("reason is not null")
    return good, bad


def csv_records(spark: SparkSession, path: str, schema: T.StructType, source: str, multiline: bool = True) -> tuple[DataFrame, DataFrame]:
    """(readable, unreadable) records of headered CSV files; columns are matched by name.

    Only empty fields are NULL (the text ``NA`` is kept), and a declared column that the files
    lack is NULL throughout. `multiline` keeps line breaks inside quotes, at the cost of files
    that can't be split. Files whose headers differ are an error. The unreadable records have
    record_id (their first field) and a reason: `missing_columns` if the record ends early,
    `extra_columns` if it has too many fields, else `bad_value`; their text may be quoted anew.
    """
    options = {**CSV_OPTIONS, "multiLine": multiline}
    columns = spark.read.options(**options).csv(path).columns
    rows = spark.read.options(**options).schema(T.StructType([T.StructField(c, T.StringType()) for c in [*columns, RECORD]])).csv(path)
    fields = ", ".join(f"_{i} string" for i in range(len(columns) + 1))
    beyond = F.from_csv(RECORD, fields, {"escape": '"', "nullValue": ""})[f"_{len(columns)}"]

    def reason(misfit: Column) -> Column:
        cut = F.col(RECORD).isNotNull()
        return F.when(cut & beyond.isNotNull(), "extra_columns").when(cut, "missing_columns").when(misfit, "bad_value")

    whole = F.to_csv(F.struct(*(F.col(f"`{c}`") for c in columns)), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return _split(rows, schema, source, reason, F.col(f"`{columns[0]}`"), F.coalesce(F.col(RECORD), whole))


def json_records(spark: SparkSession, path: str, schema: T.StructType, source: str, key: str = "_id",
                 objects: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(readable, unreadable) records of files with one JSON document per line.

    `objects` names text columns that must hold a JSON object or null. The unreadable records
    have record_id (the key, also where the rest can't be parsed) and a reason: `bad_json` for
    broken documents and misshapen objects, else `bad_value`. Blank lines are no records.
    """
    read = T.StructType([*_as_text(schema).fields, T.StructField(RECORD, T.StringType())])
    rows = spark.read.options(**JSON_OPTIONS).schema(read).json(path)

    def reason(misfit: Column) -> Column:
        misshapen = _any([F.col(c).isNotNull() & ~is_json_object(c) for c in objects])
        return F.when(F.col(RECORD).isNotNull() | misshapen, "bad_json").when(misfit, "bad_value")

    found = F.nullif(F.regexp_extract(RECORD, rf'"{key}"\s*:\s*"([^"]*)"', 1), F.lit(""))
    return _split(rows, schema, source, reason, F.coalesce(F.col(key), found), F.coalesce(F.col(RECORD), F.to_json(F.struct(*schema.names))))
