"""Raw marketplace exports: declared schemas and readers.

Each export is read with its declared schema, so columns bind by name (never by
position) and a missing column reads as NULL instead of shifting the others. The
readers are lazy; filters and projections of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradewind.sources.records import csv_records, json_records

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "geolocation": _schema(
        ("src_line", L), ("geolocation_zip_code_prefix", S), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S),
    ),
    "category_translation": _schema(("product_category_name", S), ("product_category_name_english", S)),
    "customers": _schema(
        ("src_line", L), ("customer_id", S), ("customer_unique_id", S),
        ("customer_zip_code_prefix", S), ("customer_state", S),
    ),
    "sellers": _schema(("src_line", L), ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_state", S)),
    "products": _schema(
        ("src_line", L), ("product_id", S), ("product_category_name", S), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D), ("product_photos_qty", D),
    ),
    "shop_orders": _schema(
        ("src_line", L), ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S), ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S), ("order_estimated_delivery_date", S), ("exported_at", TS),
    ),
    "order_items": _schema(
        ("src_line", L), ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("price", MONEY), ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("src_line", L), ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("src_line", L), ("review_id", S), ("order_id", S), ("review_score", S),
        ("review_comment_title", S), ("review_comment_message", S), ("review_creation_date", S),
    ),
    "catalog_docs": _schema(
        ("_id", S), ("product_id", S), ("name", S), ("category", S), ("images", T.ArrayType(S)),
        ("attributes", S), ("description", S), ("created_at", TS), ("updated_at", TS),
    ),
    "review_docs": _schema(
        ("_id", S), ("review_id", S), ("order_id", S), ("product_id", S), ("score", I),
        ("comment", _schema(("title", S), ("message", S))),
        ("metadata", _schema(("creation_date", TS), ("synced_at", TS))),
    ),
}

# The next product export, and the review documents as the document store holds them.
RAW_SCHEMAS["products_next"] = RAW_SCHEMAS["products"]
RAW_SCHEMAS["synced_review_docs"] = RAW_SCHEMAS["review_docs"]

# The nine relational exports, in load order, and the two document collections.
RELATIONAL_EXPORTS = [
    "geolocation", "category_translation", "customers", "sellers", "products",
    "shop_orders", "order_items", "order_payments", "order_reviews",
]
COLLECTIONS = ["catalog_docs", "review_docs"]


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one export stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


# Exports whose texts hold line breaks. The files of all others can be split over many tasks.
MULTILINE_EXPORTS = {"order_reviews"}


def read_csv_export(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """(readable, unreadable) records of one export in headered CSV files, with its declared types."""
    return csv_records(spark, path, RAW_SCHEMAS[name], name, name in MULTILINE_EXPORTS)


def read_documents(spark: SparkSession, path: str, name: str, objects: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(readable, unreadable) documents of a collection exported as JSON lines, with its declared types."""
    return json_records(spark, path, RAW_SCHEMAS[name], name, "_id", objects)


class RawTables:
    """Lazy access to every export under one folder: ``raw["shop_orders"]``.

    ``file_format`` is parquet (``<name>.parquet``) or csv (``<name>.csv``). Of CSV files, only
    the readable records are taken; ``unreadable`` has the others.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self._cache: dict[str, tuple[DataFrame, DataFrame | None]] = {}

    def _read(self, name: str) -> tuple[DataFrame, DataFrame | None]:
        if name not in self._cache:
            if self.file_format == "csv":
                self._cache[name] = read_csv_export(self.spark, f"{self.root.rstrip('/')}/{name}.csv", name)
            else:
                self._cache[name] = read_raw(self.spark, self.root, name), None
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)[0]

    def unreadable(self, name: str) -> DataFrame | None:
        """Records of the export that can't be read, or None for formats that have none."""
        return self._read(name)[1]
