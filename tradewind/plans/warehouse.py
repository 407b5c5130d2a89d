"""The conformed warehouse as a set of lazily built DataFrames.

``Warehouse.from_raw`` wires the loaders together parents first: order lines see only
loaded orders, payments and reviews only loaded orders, and so on. Nothing runs until a
job asks for a table, and every analytics job composes these plans into one Spark plan.
``Warehouse.from_tables`` wraps tables already written (a published snapshot).
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators import load
from tradewind.sources.raw import RawTables

TABLES = [
    "geolocations", "categories", "customers", "sellers", "products",
    "product_details", "orders", "order_items", "order_payments", "reviews",
]


class Warehouse:
    """Lazy warehouse tables derived from the raw exports (or given directly)."""

    def __init__(self, raw: RawTables | None = None, as_of=load.DEFAULT_AS_OF, tables: dict | None = None):
        self.raw = raw
        self.as_of = as_of
        self._given = dict(tables or {})

    @classmethod
    def from_raw(cls, spark: SparkSession, root: str, as_of=load.DEFAULT_AS_OF) -> "Warehouse":
        return cls(RawTables(spark, root), as_of)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], as_of=load.DEFAULT_AS_OF) -> "Warehouse":
        return cls(None, as_of, tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        return getattr(self, name)

    def _get(self, name, build):
        return self._given[name] if name in self._given else build()

    @cached_property
    def geolocations(self) -> DataFrame:
        return self._get("geolocations", lambda: load.load_geolocations(self.raw["geolocation"]))

    @cached_property
    def categories(self) -> DataFrame:
        return self._get(
            "categories", lambda: load.load_categories(self.raw["category_translation"], self.raw["products"])
        )

    @cached_property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: load.load_customers(self.raw["customers"], self.geolocations))

    @cached_property
    def sellers(self) -> DataFrame:
        return self._get("sellers", lambda: load.load_sellers(self.raw["sellers"], self.geolocations))

    @cached_property
    def products(self) -> DataFrame:
        return self._get("products", lambda: load.load_products(self.raw["products"]))

    @cached_property
    def product_details(self) -> DataFrame:
        return self._get("product_details", lambda: load.load_product_details(self.raw["products"]))

    @cached_property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: load.load_orders(self.raw["shop_orders"], self.raw["customers"]))

    @cached_property
    def order_items(self) -> DataFrame:
        return self._get(
            "order_items",
            lambda: load.load_order_items(
                self.raw["order_items"], self.orders, self.raw["products"], self.raw["sellers"]
            ),
        )

    @cached_property
    def order_lines_unmatched(self) -> DataFrame:
        """Lines checked against products, sellers and price but not yet against orders.

        Equal to ``order_items`` once inner-joined to loaded orders; with written tables it
        is ``order_items`` itself.
        """
        if "order_items" in self._given or self.raw is None:
            return self.order_items
        return load.load_order_lines_unmatched(self.raw["order_items"], self.raw["products"], self.raw["sellers"])

    @cached_property
    def order_payments_unmatched(self) -> DataFrame:
        """Payments (first row per sequence) not yet checked against loaded orders.

        Equal to ``order_payments`` once inner-joined to loaded orders.
        """
        if "order_payments" in self._given or self.raw is None:
            return self.order_payments
        first = load.first_rows(self.raw["order_payments"], ["order_id", "payment_sequential"])
        return load.order_payments_shape(first, self.as_of)

    @cached_property
    def order_payments(self) -> DataFrame:
        return self._get(
            "order_payments", lambda: load.load_order_payments(self.raw["order_payments"], self.orders, self.as_of)
        )

    @cached_property
    def reviews(self) -> DataFrame:
        return self._get("reviews", lambda: load.load_reviews(self.raw["order_reviews"], self.orders, self.as_of))


# Declared keys of the warehouse tables, checked before a load is published.
KEYS = {
    "geolocations": ["zip_code_prefix"],
    "categories": ["name"],
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "product_details": ["product_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "item_sequence"],
    "order_payments": ["order_id", "payment_sequential"],
    "reviews": ["review_id"],
}


def keys_of(table: str) -> list[list[str]]:
    """The natural key of a table, and its generated id where it has one."""
    return [KEYS[table], *([] if table in ("product_details", "order_items") else [["id"]])]


def _rejected(table: str, rows: DataFrame, reason) -> DataFrame:
    from pyspark.sql import functions as F

    return rows.select(
        F.lit(table).alias("table_name"),
        (F.lit(reason) if isinstance(reason, str) else reason).alias("reason"),
        F.col("src_line"),
    )


def rejected_rows(raw: RawTables, source: str, checked: DataFrame | None = None, orphans: DataFrame | None = None) -> DataFrame:
    """(table, reason, src_line) of every row of one export that the load leaves out.

    ``checked`` holds the considered row of each key, with a reject reason where the loader has
    one; without it the first row of each key is taken. ``orphans`` were set aside before that.
    """
    from pyspark.sql import functions as F

    from tradewind.functions import pad_zip

    rows, parts = raw[source], []
    if (broken := getattr(raw, "unreadable", lambda _: None)(source)) is not None:
        parts.append(_rejected(source, broken.select("reason", F.col("record_id").try_cast("long").alias("src_line")), F.col("reason")))
    if source == "geolocation":
        usable = F.coalesce(~(F.isnan("geolocation_lat") | F.isnan("geolocation_lng")), F.lit(False))
        parts.append(_rejected(source, rows.where(~usable), "invalid"))
        rows = rows.where(usable).select(pad_zip("geolocation_zip_code_prefix").alias("zip"), "src_line")
        checked = load.first_rows(rows, ["zip"])
    elif checked is None:
        key = {"customers": "customer_id", "sellers": "seller_id", "products": "product_id"}[source]
        checked = load.first_rows(rows.select(key, "src_line"), [key])
    if orphans is not None:
        parts.append(_rejected(source, orphans, "orphan"))
        rows = rows.join(orphans.select("src_line"), "src_line", "left_anti")
    parts.append(_rejected(source, rows.select("src_line").join(checked.select("src_line"), "src_line", "left_anti"), "duplicate"))
    if "reject_reason" in checked.columns:
        parts.append(_rejected(source, checked.where(F.col("reject_reason").isNotNull()), F.col("reject_reason")))
    return reduce(DataFrame.unionByName, parts)


def write_table(spark: SparkSession, raw: RawTables, table: str, path: str, as_of=load.DEFAULT_AS_OF) -> DataFrame:
    """Load one warehouse table into a new version under ``path``, next to its ``_quarantine``, and publish both.

    The key is checked on the written rows; the category table is built from names and rejects none.
    """
    from tradewind.sources import snapshots

    warehouse = Warehouse(raw, as_of)
    orders = warehouse.orders
    rejects = {
        "geolocations": lambda: rejected_rows(raw, "geolocation"),
        "customers": lambda: rejected_rows(raw, "customers"),
        "sellers": lambda: rejected_rows(raw, "sellers"),
        "products": lambda: rejected_rows(raw, "products"),
        "product_details": lambda: rejected_rows(raw, "products"),
        "orders": lambda: rejected_rows(raw, "shop_orders", load.check_orders(raw["shop_orders"], raw["customers"])),
        "order_items": lambda: rejected_rows(
            raw, "order_items", load.check_order_items(raw["order_items"], orders, raw["products"], raw["sellers"])),
        "order_payments": lambda: rejected_rows(raw, "order_payments", load.check_order_payments(raw["order_payments"], orders)),
        "reviews": lambda: rejected_rows(raw, "order_reviews", *load.check_reviews(raw["order_reviews"], orders)),
    }
    tables = {table: warehouse[table], **({"_quarantine": rejects[table]()} if table in rejects else {})}
    return snapshots.publish_tables(spark, tables, path, {table: keys_of(table)})[table]


def write_warehouse(spark: SparkSession, raw: RawTables, path: str, as_of=load.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Load all ten tables into one new warehouse version, parents first, and publish it.

    Every child is built from the parent tables as written in this run, so it sees
    exactly the parents this run loaded, and each table's lineage is cut at the write.
    Tables of one level do not depend on each other and are written concurrently; a
    level starts only when its parents are written. Rejected raw rows go to a
    ``_quarantine`` table (table, reason, src_line). Keys and ids are checked on the
    written files; the version is published only when all of it is written.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import functions as F

    from tradewind.sources import snapshots

    version = snapshots.next_version(spark, path)
    written: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        return spark.read.parquet(snapshots.write_version(df, path, version, name))

    def level(plans: dict) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(max_workers=len(plans)) as pool:
            futures = {name: pool.submit(write, name, build()) for name, build in plans.items()}
            return {name: f.result() for name, f in futures.items()}

    def accepted(df: DataFrame) -> DataFrame:
        return df.where(F.col("reject_reason").isNull())

    geo = raw["geolocation"]
    out = level({
        "geolocations": lambda: load.load_geolocations(geo),
        "categories": lambda: load.load_categories(raw["category_translation"], raw["products"]),
        "_checked_orders": lambda: load.check_orders(raw["shop_orders"], raw["customers"]),
    })
    written.update({k: v for k, v in out.items() if not k.startswith("_")})
    checked_orders = out["_checked_orders"]
    geolocations = written["geolocations"]

    written.update(level({
        "customers": lambda: load.load_customers(raw["customers"], geolocations),
        "sellers": lambda: load.load_sellers(raw["sellers"], geolocations),
        "products": lambda: load.load_products(raw["products"]),
        "orders": lambda: load.orders_shape(accepted(checked_orders)),
    }))
    orders = written["orders"]

    reviews_firsts, review_orphans = load.check_reviews(raw["order_reviews"], orders)
    out = level({
        "product_details": lambda: load.load_product_details(raw["products"]),
        "_checked_order_items": lambda: load.check_order_items(
            raw["order_items"], orders, raw["products"], raw["sellers"]
        ),
        "_checked_order_payments": lambda: load.check_order_payments(raw["order_payments"], orders),
        "_checked_reviews": lambda: reviews_firsts,
    })
    written["product_details"] = out["product_details"]
    items, payments, firsts = out["_checked_order_items"], out["_checked_order_payments"], out["_checked_reviews"]

    def quarantine() -> DataFrame:
        return reduce(DataFrame.unionByName, [
            *(rejected_rows(raw, source) for source in ("geolocation", "customers", "sellers", "products")),
            rejected_rows(raw, "shop_orders", checked_orders),
            rejected_rows(raw, "order_items", items),
            rejected_rows(raw, "order_payments", payments),
            rejected_rows(raw, "order_reviews", firsts, review_orphans),
        ])

    out = level({
        "order_items": lambda: load.order_items_shape(accepted(items)),
        "order_payments": lambda: load.order_payments_shape(accepted(payments), as_of),
        "reviews": lambda: load.reviews_shape(accepted(firsts), as_of),
        "_quarantine": quarantine,
    })
    written.update({k: v for k, v in out.items() if not k.startswith("_")})

    # Every declared key and id, checked on the written files in one job before publishing.
    snapshots.assert_unique_all(written, {name: keys_of(name) for name in TABLES})
    snapshots.publish(spark, path, version)
    return {name: written[name] for name in TABLES}


def read_warehouse(spark: SparkSession, path: str, as_of=load.DEFAULT_AS_OF) -> Warehouse:
    """The published warehouse version as a ``Warehouse``."""
    from tradewind.sources import snapshots

    version = snapshots.published_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no published warehouse under {path}")
    return Warehouse.from_tables(
        {name: spark.read.parquet(snapshots.version_path(path, version, name)) for name in TABLES}, as_of
    )
