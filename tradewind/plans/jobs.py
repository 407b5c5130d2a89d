"""Job entry points: each takes a session and the folder holding the raw exports.

These are the functions a scheduler or notebook calls. Each builds its inputs lazily
from the exports under ``root`` and returns a DataFrame; jobs that publish tables write
under the session's shared checkpoint folder and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import functions as F

from tradewind.operators import analytics, catalog, documents, insight, integrity, load, mutations, profile, search, sync
from tradewind.plans.warehouse import TABLES, Warehouse, read_warehouse, write_table, write_warehouse
from tradewind.session import checkpointed, scratch_path, utc_job
from tradewind.sources import layout, parts, relational, snapshots
from tradewind.sources.raw import COLLECTIONS, RELATIONAL_EXPORTS, RawTables, read_csv_export, read_documents, read_raw
from tradewind.streaming import orders as orders_stream
from tradewind.streaming import reviews as reviews_stream
from tradewind.streaming import sales as sales_stream


def _wh(spark: SparkSession, root: str, warehouse: str | None = None) -> Warehouse:
    """The tables published under ``warehouse``, or without it those derived from the exports."""
    return read_warehouse(spark, warehouse) if warehouse else Warehouse.from_raw(spark, root)


# ---------------------------------------------------------------- loads


def _load(spark: SparkSession, root: str, table: str, path: str | None, as_of=load.DEFAULT_AS_OF) -> DataFrame:
    """Write one warehouse table and its quarantine under ``path``, check its key and publish both."""
    return write_table(spark, RawTables(spark, root), table, path or scratch_path(spark, table), as_of)


@utc_job
def load_geolocations(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """One geolocation per zero-padded zip prefix: coordinates and city/state from their first non-null rows."""
    return _load(spark, root, "geolocations", path)


@utc_job
def load_categories(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every distinct local, English and product category name as a category, spelling kept."""
    return _load(spark, root, "categories", path)


@utc_job
def load_customers(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """One row per customer account with display name and its zip's geolocation when known."""
    return _load(spark, root, "customers", path)


@utc_job
def load_sellers(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """One row per seller with display name and its zip's geolocation when known."""
    return _load(spark, root, "sellers", path)


@utc_job
def load_products(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """One row per product with display name and category link; image lists start empty."""
    return _load(spark, root, "products", path)


@utc_job
def load_product_details(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Each product's measures packed as a JSON attributes document."""
    return _load(spark, root, "product_details", path)


@utc_job
def load_orders(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """First version of each order with a known customer and a valid purchase time."""
    return _load(spark, root, "orders", path)


@utc_job
def load_order_items(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """First row of each order line whose order, product and seller were loaded and price is known."""
    return _load(spark, root, "order_items", path)


@utc_job
def load_order_payments(spark: SparkSession, root: str, path: str | None = None, as_of=load.DEFAULT_AS_OF) -> DataFrame:
    """First row of each payment of a loaded order, stamped with the load time."""
    return _load(spark, root, "order_payments", path, as_of)


@utc_job
def load_reviews(spark: SparkSession, root: str, path: str | None = None, as_of=load.DEFAULT_AS_OF) -> DataFrame:
    """Reviews of loaded orders: first copy per id, valid scores only, missing dates defaulted."""
    return _load(spark, root, "reviews", path, as_of)


@utc_job
def quarantine_unreadable_records(spark: SparkSession, root: str, path: str | None = None,
                                  csv: tuple[str, ...] = ("order_items", "order_payments"),
                                  json: tuple[str, ...] = ("catalog_docs",)) -> DataFrame:
    """Load exports from CSV and JSON files; records that can't be read go to quarantine and are listed.

    ``root`` holds ``<export>.csv`` and ``<collection>.json``. The readable rows of each and the
    quarantine (with file, text and reason) are published together under ``path``.
    """
    read = {name: read_csv_export(spark, f"{root}/{name}.csv", name) for name in csv}
    for name in json:
        read[name] = read_documents(spark, f"{root}/{name}.json", name, ("attributes",) if name == "catalog_docs" else ())
    tables = {name: good for name, (good, _) in read.items()}
    tables["_quarantine"] = reduce(DataFrame.unionByName, [bad for _, bad in read.values()])
    written = snapshots.publish_tables(spark, tables, path or scratch_path(spark, "records"))
    return written["_quarantine"].select("source", "record_id", "reason")


# ---------------------------------------------------------------- analytics


@utc_job
def sales_by_category_monthly(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Distinct orders, revenue and freight per category and purchase month."""
    wh = _wh(spark, root, warehouse)
    return analytics.sales_by_category_monthly(wh.orders, wh.order_lines_unmatched, wh.products)


@utc_job
def approx_sales_by_category_monthly(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Monthly category sales with a sketch-based distinct order count, for very large inputs."""
    wh = _wh(spark, root, warehouse)
    return analytics.approx_sales_by_category_monthly(wh.orders, wh.order_lines_unmatched, wh.products)


@utc_job
def customer_orders_paid(spark: SparkSession, root: str,
                         customer_id: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Every paid order with its total, newest first per customer."""
    wh = _wh(spark, root, warehouse)
    return analytics.customer_orders_paid(wh.orders, wh.order_payments_unmatched, customer_id)


@utc_job
def order_detail(spark: SparkSession, root: str,
                 order_id: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Order lines with product, category, seller and subtotal."""
    wh = _wh(spark, root, warehouse)
    return analytics.order_detail(wh.order_items, wh.products, wh.sellers, order_id)


@utc_job
def delivery_days_by_seller_state(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Mean purchase-to-delivery days per seller state, weighted by order line."""
    wh = _wh(spark, root, warehouse)
    return analytics.delivery_days_by_seller_state(wh.orders, wh.order_lines_unmatched, wh.sellers, wh.geolocations)


@utc_job
def customer_segments(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per customer: orders, last purchase, lifetime value and VIP/Recurrente/Nuevo segment."""
    wh = _wh(spark, root, warehouse)
    return analytics.customer_segments(wh.customers, wh.orders, wh.order_lines_unmatched)


@utc_job
def top_categories_recent(spark: SparkSession, root: str,
                          as_of="2018-10-17 00:00:00", k: int = 5, sales: str | None = None) -> DataFrame:
    """The categories with most revenue since the start of the previous quarter; ``sales`` is a published aggregate."""
    monthly = snapshots.read_published(spark, sales) if sales else sales_by_category_monthly(spark, root)
    return analytics.top_categories_recent(monthly, as_of, k)


@utc_job
def segment_distribution(spark: SparkSession, root: str, segments: str | None = None) -> DataFrame:
    """Customers, mean lifetime value and mean orders per segment; ``segments`` is a published aggregate."""
    rows = snapshots.read_published(spark, segments) if segments else customer_segments(spark, root)
    return analytics.segment_distribution(rows)


@utc_job
def review_score_by_category(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Mean review score and review count per category, at order-line grain."""
    wh = _wh(spark, root, warehouse)
    return analytics.review_score_by_category(wh.reviews, wh.order_lines_unmatched, wh.products)


@utc_job
def seller_customer_distance(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Great-circle kilometres from seller to customer for every order line."""
    wh = _wh(spark, root, warehouse)
    return analytics.seller_customer_distance(wh.order_lines_unmatched, wh.orders, wh.customers, wh.sellers, wh.geolocations)


@utc_job
def sales_by_product(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Units and revenue per product."""
    return analytics.sales_by_key(_wh(spark, root, warehouse).order_items, "product_id")


@utc_job
def sales_by_seller(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Units and revenue per seller."""
    return analytics.sales_by_key(_wh(spark, root, warehouse).order_items, "seller_id")


@utc_job
def load_rejects_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows the load dropped, per table and reason."""
    return load.load_rejects_report(RawTables(spark, root))


# ---------------------------------------------------------------- catalog documents


def _docs(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return catalog.one_per_id(read_raw(spark, root, "catalog_docs"), *cols)


def _raw_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "catalog_docs")


def _review_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "review_docs")


@utc_job
def catalog_find_sorted(spark: SparkSession, root: str, category: str = "house", ram_above: float = 8) -> DataFrame:
    """Products of one category with RAM above a bound, newest first."""
    return documents.catalog_find_sorted(read_raw(spark, root, "catalog_docs"), category, ram_above)


@utc_job
def catalog_find_equal(spark: SparkSession, root: str, category: str = "house", ram: float = 16) -> DataFrame:
    """Products of one category with exactly the given RAM."""
    return documents.catalog_find_equal(read_raw(spark, root, "catalog_docs"), category, ram)


@utc_job
def catalog_match(spark: SparkSession, root: str,
                  exclude: str = "cool_stuff", since=documents.DEFAULT_SINCE) -> DataFrame:
    """Catalog documents outside one category created since a date (NULL categories kept)."""
    return documents.catalog_match(read_raw(spark, root, "catalog_docs"), exclude, since)


@utc_job
def product_reviews_nested(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog document with the sorted list of its product's reviews."""
    return documents.product_reviews_nested(read_raw(spark, root, "catalog_docs"), _review_docs(spark, root))


@utc_job
def unwind_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per catalog document and review of its product."""
    return documents.unwind_reviews(read_raw(spark, root, "catalog_docs"), _review_docs(spark, root))


@utc_job
def product_review_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewed product: name, category, mean score and review count."""
    return documents.product_review_stats(read_raw(spark, root, "catalog_docs"), _review_docs(spark, root))


@utc_job
def recommendation_levels(spark: SparkSession, root: str) -> DataFrame:
    """Review statistics with a rounded score and a recommendation level."""
    return documents.recommendation_levels(product_review_stats(spark, root))


@utc_job
def product_ratings(spark: SparkSession, root: str,
                    exclude: str = "cool_stuff", since=documents.DEFAULT_SINCE, k: int | None = None) -> DataFrame:
    """Recent catalog products rated from their reviews, best first."""
    return documents.product_ratings(read_raw(spark, root, "catalog_docs"), _review_docs(spark, root), exclude, since, k)


@utc_job
def streaming_product_review_stats(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Review statistics kept current from a stream of review documents."""
    base = path or scratch_path(spark, "review_stats")  # a lasting path resumes where the last call stopped
    query = reviews_stream.streaming_product_review_stats(
        spark, f"{root.rstrip('/')}/review_docs.parquet", read_raw(spark, root, "catalog_docs"),
        f"{base}/table", f"{base}/checkpoint",
    )
    query.awaitTermination()
    return reviews_stream.read_stats_table(spark, f"{base}/table")


@utc_job
def catalog_collection_reload(spark: SparkSession, root: str, target: str | None = None,
                              force: bool = False) -> DataFrame:
    """Fill a catalog collection from the exports unless it already holds documents."""
    target = target or scratch_path(spark, "catalog_collection")
    current = snapshots.published_version(spark, target)
    stored = snapshots.read_published(spark, target) if current is not None else None
    rows, replace = documents.collection_reload(stored, read_raw(spark, root, "catalog_docs"), force)
    if replace:
        return snapshots.publish_table(spark, rows, target, ["_id"])
    return rows


@utc_job
def build_catalog_documents(spark: SparkSession, root: str, as_of=load.DEFAULT_AS_OF) -> DataFrame:
    """Publish one nested catalog document per loaded product."""
    wh = _wh(spark, root)
    docs = documents.build_catalog_documents(wh.products, wh.product_details, as_of)
    return snapshots.publish_table(spark, docs, scratch_path(spark, "catalog_documents"), ["product_id"])


@utc_job
def build_review_documents(spark: SparkSession, root: str, as_of=load.DEFAULT_AS_OF) -> DataFrame:
    """Publish one nested review document per review and distinct product of its order."""
    wh = _wh(spark, root)
    docs = documents.build_review_documents(wh.reviews, wh.order_items, as_of)
    return snapshots.publish_table(spark, docs, scratch_path(spark, "review_documents"), ["review_id", "product_id"])


@utc_job
def clustered_catalog_copy(spark: SparkSession, root: str, where: str | None = None) -> DataFrame:
    """Write the catalog grouped by category and sorted by RAM and creation time for data skipping."""
    docs = _docs(spark, root)
    if where:
        docs = docs.where(where)
    copy = catalog.ram_gb_integral(docs)
    path = scratch_path(spark, "catalog_clustered")
    layout.clustered_write(copy, path, "category", ["ram_gb", "created_at"], lookup=["_id", "product_id"])
    cols = list(copy.columns)
    return spark.read.parquet(path).select(*cols)


# ---------------------------------------------------------------- catalog arrays and attributes


@utc_job
def product_thumbnails(spark: SparkSession, root: str) -> DataFrame:
    """Products with an image list and their first image, by name."""
    return catalog.product_thumbnails(_docs(spark, root, "name", "images"))


@utc_job
def products_by_image_count(spark: SparkSession, root: str, more_than: int = 2) -> DataFrame:
    """Products with more than a number of images."""
    return catalog.products_by_image_count(_docs(spark, root, "name", "images"), more_than)


def _sample_image(docs: DataFrame) -> str | None:
    """The first image of the document with the least id among those that have one."""
    row = (
        docs.where(F.size("images") > 0)
        .agg(F.min_by(F.element_at("images", 1), "_id").alias("url"))
        .first()
    )
    return row["url"] if row else None


@utc_job
def products_with_image(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Products whose image list holds a given URL (by default the first image of the least id)."""
    docs = _docs(spark, root, "name", "images")
    return catalog.products_with_image(docs, url or _sample_image(docs))


@utc_job
def append_product_image(spark: SparkSession, root: str, doc_id: str | None = None,
                         url: str = "https://img.shop.invalid/p/added/1.jpg") -> DataFrame:
    """Append an image URL to one product's list and publish the updated collection."""
    docs = _docs(spark, root, "images")
    if doc_id is None:
        doc_id = docs.agg(F.min("_id").alias("m")).first()["m"]
    updated = catalog.append_product_image(docs, doc_id, url)
    return snapshots.publish_table(spark, updated, scratch_path(spark, "catalog_images"), ["_id"])


def _attributes(spark: SparkSession, root: str, stored: str | None) -> DataFrame:
    """The catalog's attributes: those parsed when they were published under ``stored``, else the export's text."""
    return snapshots.read_published(spark, stored, "documents") if stored else _docs(spark, root, "name", "attributes")


@utc_job
def catalog_attribute_values(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Parse the catalog's attributes once, and publish them whole and as typed values under ``path``.

    The attribute queries read the parsed attributes when they are given that path as ``stored``.
    """
    path = path or scratch_path(spark, "catalog_attributes")
    version = snapshots.next_version(spark, path)
    parsed = catalog.with_attributes(_docs(spark, root, "name", "attributes"))
    stored = spark.read.parquet(snapshots.write_version(parsed, path, version, "documents"))
    values = spark.read.parquet(snapshots.write_version(catalog.attribute_values(stored), path, version, "values"))
    snapshots.assert_unique(values, ["_id", "attribute_key"])
    snapshots.publish(spark, path, version)
    return values


@utc_job
def attributes_contain(spark: SparkSession, root: str, pattern: str = '{"5g": true}', stored: str | None = None) -> DataFrame:
    """Products whose attributes contain a flat JSON pattern, with color and storage."""
    return catalog.attributes_contain(_attributes(spark, root, stored), pattern)


@utc_job
def attributes_at_least(spark: SparkSession, root: str, key: str = "ram_gb", minimum: int = 8, stored: str | None = None) -> DataFrame:
    """Products whose integer attribute is at least a minimum, largest first."""
    return catalog.attributes_at_least(_attributes(spark, root, stored), key, minimum)


@utc_job
def attribute_keys(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """The distinct top-level keys used in attribute documents."""
    return catalog.attribute_keys(_attributes(spark, root, stored))


@utc_job
def attributes_with_key(spark: SparkSession, root: str, key: str = "sizes", stored: str | None = None) -> DataFrame:
    """Products whose attributes have a key, with its value as JSON."""
    return catalog.attributes_with_key(_attributes(spark, root, stored), key)


@utc_job
def attributes_contain_number(spark: SparkSession, root: str, key: str = "photos_qty", value: float = 4, stored: str | None = None) -> DataFrame:
    """Products whose attribute equals a number by value, with their weight."""
    return catalog.attributes_contain_number(_attributes(spark, root, stored), key, value)


@utc_job
def attributes_top_k(spark: SparkSession, root: str, key: str = "weight_g", above: float = 1000, k: int = 20, stored: str | None = None) -> DataFrame:
    """The products with the largest values of a numeric attribute (by default the 20 heaviest above 1000 g)."""
    return catalog.attributes_top_k(_attributes(spark, root, stored), key, above, k)


# ---------------------------------------------------------------- search


@utc_job
def fuzzy_name_search(spark: SparkSession, root: str,
                      term: str = "wireles gadgt", threshold: float = 0.3, k: int = 5) -> DataFrame:
    """The names most similar to a misspelled term by trigram similarity."""
    return search.fuzzy_search(_raw_docs(spark, root), term, threshold, k)


@utc_job
def fuzzy_search_threshold(spark: SparkSession, root: str,
                           term: str = "aurvik widgt lamp", threshold: float = 0.3, k: int = 10) -> DataFrame:
    """The names whose trigram similarity to a term reaches a threshold, best first."""
    return search.fuzzy_search(_raw_docs(spark, root), term, threshold, k)


@utc_job
def substring_search(spark: SparkSession, root: str, text: str = "gizmo") -> DataFrame:
    """Products whose name contains a text, ignoring case."""
    return search.substring_search(_docs(spark, root, "name"), "name", text)


@utc_job
def trigram_postings(spark: SparkSession, root: str) -> DataFrame:
    """Publish the trigram postings table of catalog names."""
    postings = search.trigram_postings(_raw_docs(spark, root))
    return snapshots.publish_table(spark, postings, scratch_path(spark, "trigram_postings"))


@utc_job
def text_search(spark: SparkSession, root: str, query: str = "diseño lamp") -> DataFrame:
    """Products whose name or description holds any token of a query."""
    return search.text_search(_raw_docs(spark, root), query)


@utc_job
def term_postings(spark: SparkSession, root: str) -> DataFrame:
    """Publish the term postings table of catalog names and descriptions."""
    postings = search.term_postings(_raw_docs(spark, root))
    return snapshots.publish_table(spark, postings, scratch_path(spark, "term_postings"))


@utc_job
def batch_fuzzy_search(spark: SparkSession, root: str) -> DataFrame:
    """Top five similar names for every misspelled term built from the catalog's own names."""
    docs = _raw_docs(spark, root)
    return search.batch_fuzzy_search(search.name_terms(docs), docs, 0.3, 5)


@utc_job
def review_message_search(spark: SparkSession, root: str, text: str = "atras") -> DataFrame:
    """Deduplicated reviews whose message contains a text, ignoring case."""
    reviews = load.first_rows(read_raw(spark, root, "order_reviews"), ["review_id"])
    return search.substring_search(reviews, "review_comment_message", text).select(
        "review_id", "order_id", "review_comment_message"
    )


# ---------------------------------------------------------------- profiling and integrity


def _exports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, root, name) for name in RELATIONAL_EXPORTS + COLLECTIONS}


@utc_job
def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of every export and collection."""
    return profile.table_row_counts(_exports(spark, root))


@utc_job
def column_info(spark: SparkSession, root: str) -> DataFrame:
    """Position, type and non-null count of every column."""
    return profile.column_info(_exports(spark, root))


@utc_job
def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL (or NaN) counts per column, listing only columns that have any."""
    return profile.null_counts(_exports(spark, root))


@utc_job
def numeric_summary(spark: SparkSession, root: str, table: str = "products") -> DataFrame:
    """Exact count, mean, deviation, extremes and quartiles of each numeric column (default: products)."""
    return profile.numeric_summary(read_raw(spark, root, table))


@utc_job
def approx_numeric_summary(spark: SparkSession, root: str, table: str = "order_items") -> DataFrame:
    """The numeric profile with sketch quartiles (default: order_items)."""
    return profile.approx_numeric_summary(read_raw(spark, root, table))


@utc_job
def orders_by_month_of_year(spark: SparkSession, root: str) -> DataFrame:
    """Orders per calendar month, all years pooled."""
    return profile.orders_by_month_of_year(read_raw(spark, root, "shop_orders"))


@utc_job
def orders_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Orders per purchase year."""
    return profile.orders_by_year(read_raw(spark, root, "shop_orders"))


@utc_job
def top_states(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent states among customers and among sellers."""
    return profile.top_states(read_raw(spark, root, "customers"), read_raw(spark, root, "sellers"), k)


@utc_job
def join_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of five left joins between exports."""
    raw = RawTables(spark, root)
    orders = raw["shop_orders"]
    return profile.join_cardinality(
        {
            "orders_customers": (orders, raw["customers"], "customer_id"),
            "orders_items": (orders, raw["order_items"], "order_id"),
            "orders_payments": (orders, raw["order_payments"], "order_id"),
            "orders_reviews": (orders, raw["order_reviews"], "order_id"),
            "items_products": (raw["order_items"], raw["products"], "product_id"),
        }
    )


@utc_job
def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row, for every declared key."""
    return integrity.check_unique_keys(_exports(spark, root))


@utc_job
def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (NULL, NaN, empty) in every required column."""
    return profile.missing_counts(_exports(spark, root), integrity.REQUIRED_COLUMNS)


@utc_job
def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking score range, timestamp form or length rules."""
    return integrity.check_domains(_exports(spark, root))


@utc_job
def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child key values with no parent, for every relation."""
    return integrity.check_foreign_keys(_exports(spark, root))


# ---------------------------------------------------------------- warehouse writes


def _counts(spark: SparkSession, tables: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(label), "row_count")
              for n, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@utc_job
def load_warehouse(spark: SparkSession, root: str, path: str | None = None, as_of=load.DEFAULT_AS_OF,
                   file_format: str = "parquet") -> DataFrame:
    """Load and publish all ten warehouse tables as one version; report their row counts.

    ``file_format`` is parquet or csv, the form of the exports.
    """
    written = write_warehouse(spark, RawTables(spark, root, file_format), path or scratch_path(spark, "warehouse"), as_of)
    return _counts(spark, {name: written[name] for name in TABLES})


@utc_job
def refresh_sales_by_category_monthly(spark: SparkSession, root: str, path: str | None = None,
                                      warehouse: str | None = None) -> DataFrame:
    """Publish a fresh snapshot of monthly sales by category."""
    return snapshots.publish_table(
        spark, sales_by_category_monthly(spark, root, warehouse), path or scratch_path(spark, "sales_by_category_monthly"),
        ["category_name", "month"],
    )


@utc_job
def refresh_customer_segments(spark: SparkSession, root: str, path: str | None = None,
                              warehouse: str | None = None) -> DataFrame:
    """Publish a fresh snapshot of customer segments."""
    return snapshots.publish_table(
        spark, customer_segments(spark, root, warehouse), path or scratch_path(spark, "customer_segments"), ["customer_id"]
    )


def _compact_table(spark: SparkSession, df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Write ``df`` as it lands from its plan, then publish a compacted, analyzed version of it."""
    source = snapshots.write_version(df, path, snapshots.next_version(spark, path))
    version = snapshots.next_version(spark, path)
    compacted = layout.compact_and_analyze(spark, source, snapshots.version_path(path, version), table_name=name)
    snapshots.publish(spark, path, version)
    return compacted


@utc_job
def compact_and_analyze(spark: SparkSession, root: str, table: str = "orders", path: str | None = None,
                        name: str | None = None) -> DataFrame:
    """Rewrite a loaded table into fewer files and record planner statistics.

    ``name`` is the catalog table that readers use; each run points it to the newest version.
    """
    return _compact_table(spark, _wh(spark, root)[table], path or scratch_path(spark, f"{table}_compacted"), name)


@utc_job
def nightly_maintenance(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Compact orders and lines, then refresh both aggregates; report each task's row count.

    ``path`` is where tables and aggregates are published for readers, run after run.

    The refreshes read the tables this run compacted; when a compaction fails they read
    freshly loaded tables instead. A failed task does not stop the others.
    """
    wh = _wh(spark, root)
    base = path or scratch_path(spark, "nightly")
    compacted: dict[str, DataFrame] = {}
    rows = []

    def run(name, task):
        try:
            rows.append((name, task().count()))
        except Exception:  # the task's previous version stays published
            logging.getLogger(__name__).exception("nightly task %s failed", name)
            rows.append((name, None))

    def compact(table: str):
        compacted[table] = _compact_table(spark, wh[table], f"{base}/{table}")
        return compacted[table]

    run("compact_orders", lambda: compact("orders"))
    run("compact_order_items", lambda: compact("order_items"))
    current = Warehouse(wh.raw, wh.as_of, compacted)
    run("refresh_sales_by_category_monthly", lambda: snapshots.publish_table(
        spark, analytics.sales_by_category_monthly(current.orders, current.order_lines_unmatched, current.products),
        f"{base}/sales_by_category_monthly", ["category_name", "month"]))
    run("refresh_customer_segments", lambda: snapshots.publish_table(
        spark, analytics.customer_segments(current.customers, current.orders, current.order_lines_unmatched),
        f"{base}/customer_segments", ["customer_id"]))
    return spark.createDataFrame(rows, "task string, row_count bigint")


@utc_job
def partition_orders_by_range(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write loaded orders into purchase-time range partitions and count each."""
    path = path or scratch_path(spark, "orders_by_range")
    written = layout.range_partition_write(_wh(spark, root).orders, "purchase_timestamp", path, lookup=["order_id", "customer_id"])
    snapshots.assert_unique(written, ["order_id"])
    return layout.partition_counts(spark, written)


UTC = dt.timezone.utc


@utc_job
def partition_pruned_year_count(spark: SparkSession, root: str,
                                lo: dt.datetime = dt.datetime(2017, 1, 1, tzinfo=UTC),
                                hi: dt.datetime = dt.datetime(2018, 1, 1, tzinfo=UTC),
                                path: str | None = None) -> DataFrame:
    """Orders per year in 2017, reading only the partitions that can hold them.

    ``path`` is a table that ``partition_orders_by_range`` wrote; without it one is written first.
    """
    if path is None:
        path = scratch_path(spark, "orders_by_range")
        layout.range_partition_write(_wh(spark, root).orders, "purchase_timestamp", path)
    table = spark.read.parquet(path)
    return (
        table.where(layout.window_filter("purchase_timestamp", lo, hi))
        .groupBy(F.year("purchase_timestamp").alias("year"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("year")
    )


# ---------------------------------------------------------------- changes


def _stored_orders(spark: SparkSession, path: str) -> DataFrame:
    return parts.read_parts(spark, path, mutations.ORDERS_SCHEMA)


def _change_orders(spark: SparkSession, path: str, changes: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change(stored, changes)`` to the buckets that hold a changed order, and return all orders."""
    changes = checkpointed(changes)
    buckets = parts.touched(changes, parts.bucket("order_id"))
    if buckets:
        stored = parts.read_parts(spark, path, mutations.ORDERS_SCHEMA, buckets)
        parts.publish_parts(change(stored, changes), path, parts.bucket("order_id"))
    return _stored_orders(spark, path)


@utc_job
def orders_insert_ignore(spark: SparkSession, root: str,
                         cut: dt.datetime = dt.datetime(2018, 1, 1, tzinfo=UTC), path: str | None = None) -> DataFrame:
    """Append the orders exported from ``cut`` on to those stored before, skipping stored ids.

    ``path`` is a lasting orders table in hash buckets, of which only those with new orders are
    written; an empty one is first filled with the orders exported before.
    """
    raw, path = RawTables(spark, root), path or scratch_path(spark, "orders_insert_ignore")
    shop = raw["shop_orders"]
    if snapshots.published_version(spark, path) is None:
        early = load.load_orders(shop.where(F.col("exported_at") < F.lit(cut)), raw["customers"]).select(*mutations.ORDER_COLUMNS)
        parts.publish_parts(early, path, parts.bucket("order_id"))
    batch = shop.where(F.col("exported_at") >= F.lit(cut))
    fresh = mutations.new_orders(_stored_orders(spark, path), batch, raw["customers"])
    return _change_orders(spark, path, fresh, DataFrame.unionByName)


@utc_job
def orders_status_upsert(spark: SparkSession, root: str, as_of=load.DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Apply re-exported order versions to the loaded orders and touch update_at.

    ``path`` is a lasting orders table in hash buckets, of which only those with changed orders
    are written; an empty one is first loaded.
    """
    raw, path = RawTables(spark, root), path or scratch_path(spark, "orders_upsert")
    if snapshots.published_version(spark, path) is None:
        parts.publish_parts(_wh(spark, root).orders.select(*mutations.ORDER_COLUMNS), path, parts.bucket("order_id"))
    latest = mutations.order_changes(raw["shop_orders"]).join(_stored_orders(spark, path), "order_id", "left_semi")
    return _change_orders(spark, path, latest, lambda stored, changes: mutations.apply_order_changes(stored, changes, as_of))


SALES_SCHEMA = "category_name string, month timestamp, total_orders bigint, total_revenue decimal(20,2), total_freight decimal(20,2)"


@utc_job
def refresh_changed_months(spark: SparkSession, root: str, cut: dt.datetime = dt.datetime(2018, 10, 1, tzinfo=UTC),
                           path: str | None = None) -> DataFrame:
    """Add the orders exported from ``cut`` on, and compute the monthly sales of their purchase months anew.

    ``path`` holds the orders and the sales by category, which are first built from the orders
    exported before. ``refreshed`` marks the months that were computed in this run; the files of
    all others are those stored before. The orders are published last, so that a run that was
    stopped finds the same months again.
    """
    raw, base = RawTables(spark, root), path or scratch_path(spark, "sales_by_month")
    orders_path, sales_path, wh = f"{base}/orders", f"{base}/sales", _wh(spark, root)
    shop, month = raw["shop_orders"], F.date_format("month", "yyyy-MM")

    def publish_sales(orders: DataFrame) -> None:
        parts.publish_parts(analytics.sales_by_category_monthly(orders, wh.order_lines_unmatched, wh.products), sales_path, month)

    if snapshots.published_version(spark, orders_path) is None:
        early = load.load_orders(shop.where(F.col("exported_at") < F.lit(cut)), raw["customers"]).select(*mutations.ORDER_COLUMNS)
        parts.publish_parts(early, orders_path, parts.bucket("order_id"))
    stored = _stored_orders(spark, orders_path)
    if snapshots.published_version(spark, sales_path) is None:
        publish_sales(stored)

    fresh = checkpointed(mutations.new_orders(stored, shop.where(F.col("exported_at") >= F.lit(cut)), raw["customers"]))
    purchased = F.date_trunc("month", "purchase_timestamp")
    changed = checkpointed(fresh.select(purchased.alias("month")).distinct())
    if not changed.isEmpty():
        publish_sales(stored.unionByName(fresh).join(changed, purchased == F.col("month"), "left_semi"))
        _change_orders(spark, orders_path, fresh, DataFrame.unionByName)
    flagged = parts.read_parts(spark, sales_path, SALES_SCHEMA).join(changed.withColumn("refreshed", F.lit(True)), "month", "left")
    return flagged.select("category_name", "month", "total_orders", "total_revenue", "total_freight", F.coalesce("refreshed", F.lit(False)).alias("refreshed"))


@utc_job
def delete_orders_cascade(spark: SparkSession, root: str,
                          before: dt.datetime = dt.datetime(2016, 1, 1, tzinfo=UTC),
                          from_on: dt.datetime = dt.datetime(2019, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Delete out-of-range orders with their lines and payments; clear their reviews' link."""
    wh, path = _wh(spark, root), scratch_path(spark, "orders_cascade")
    old = snapshots.publish_tables(spark, {name: wh[name] for name in ["orders", "order_items", "order_payments", "reviews"]}, path)
    ts = F.col("purchase_timestamp")
    doomed = old["orders"].where((ts < F.lit(before)) | (ts >= F.lit(from_on))).select("order_id")
    written = snapshots.publish_tables(spark, mutations.delete_orders_cascade(old, doomed), path)
    zero = F.lit(0).cast("bigint")

    def part(df: DataFrame, name: str, column: str) -> DataFrame:
        counts = {"rows_before": zero, "rows_after": zero, "rows_nulled": zero}
        counts[column] = F.count(F.lit(1))
        return df.agg(*[v.alias(k) for k, v in counts.items()]).select(F.lit(name).alias("table_name"), *counts)

    counts = [part(old["reviews"].join(doomed, "order_id", "left_semi"), "reviews", "rows_nulled")]
    for name in old:
        counts += [part(old[name], name, "rows_before"), part(written[name], name, "rows_after")]
    out = counts[0]
    for p in counts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["rows_before", "rows_after", "rows_nulled"]]
    )


@utc_job
def delete_categories_set_null(spark: SparkSession, root: str,
                               names: tuple[str, ...] = ("artigos_festa", "cadeiras_gamer")) -> DataFrame:
    """Delete two categories and clear the category of their products."""
    wh = _wh(spark, root)
    new = mutations.delete_categories_set_null(wh.categories, wh.products, list(names))
    written = snapshots.publish_tables(spark, new, scratch_path(spark, "categories_delete"))
    return written["products"].select("product_id", "category_name")


@utc_job
def delete_restrict_check(spark: SparkSession, root: str, entity: str = "seller", ids: DataFrame | None = None
                          ) -> DataFrame:
    """Referenced ids block the delete; with none referenced the parent is rewritten without them."""
    wh = _wh(spark, root)
    parent, ref, col = {
        "customer": (wh.customers, wh.orders, "customer_id"),
        "product": (wh.products, wh.order_items, "product_id"),
        "seller": (wh.sellers, wh.order_items, "seller_id"),
    }[entity]
    if ids is None:
        ids = parent.select(F.col(col).alias("id"))
    hits = mutations.restrict_references(ids, ref, col, entity)
    hits = snapshots.publish_table(spark, hits, scratch_path(spark, f"{entity}_delete_check"))
    if hits.isEmpty():
        remaining = parent.join(ids.select(F.col("id").alias(col)), col, "left_anti")
        snapshots.publish_table(spark, remaining, scratch_path(spark, f"{entity}s"))
    return hits


# ---------------------------------------------------------------- streams


@utc_job
def orders_stream_ingest(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Stream the order export into an orders table keyed by id, latest version winning."""
    base = path or scratch_path(spark, "orders_stream")  # a lasting path resumes where the last call stopped
    query = orders_stream.orders_stream_ingest(
        spark, f"{root.rstrip('/')}/shop_orders.parquet", read_raw(spark, root, "customers"),
        f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint",
    )
    query.awaitTermination()
    return orders_stream.read_orders_table(spark, f"{base}/table")


@utc_job
def streaming_sales_by_category_monthly(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Maintain monthly sales by category from streams of orders and lines."""
    base = path or scratch_path(spark, "sales_stream")  # a lasting path resumes where the last call stopped
    r = root.rstrip("/")
    query = sales_stream.streaming_sales_by_category_monthly(
        spark, f"{r}/shop_orders.parquet", f"{r}/order_items.parquet", read_raw(spark, root, "customers"),
        read_raw(spark, root, "products"), read_raw(spark, root, "sellers"), f"{base}/table", f"{base}/checkpoint",
    )
    query.awaitTermination()
    return sales_stream.read_sales_table(spark, f"{base}/table")


# ---------------------------------------------------------------- relational export

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


@utc_job
def export_to_relational_store(spark: SparkSession, root: str, url: str | None = None,
                               props: dict | None = None, batch_size: int = 1000) -> DataFrame:
    """Copy the loaded warehouse into a JDBC database, parents first, skipping stored keys.

    Without a URL the copy goes to an in-memory embedded Derby database private to
    this process (no server or port).
    """
    import uuid

    from tradewind.plans.warehouse import KEYS

    if url is None:
        url = f"jdbc:derby:memory:warehouse_{uuid.uuid4().hex[:8]};create=true"
        props = {"driver": DERBY_DRIVER}
    props = props or {}
    wh = _wh(spark, root)
    rows = []
    for name in TABLES:
        df = relational.jdbc_ready(wh[name])
        written = df.count()
        quoted = [f'"{k}"' for k in KEYS[name]]
        read_back = relational.insert_ignore(spark, df, url, name, KEYS[name], props, batch_size, quoted)
        rows.append((name, written, read_back))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read_back bigint")


# ---------------------------------------------------------------- further reports


@utc_job
def seller_delivery_performance(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Delivered lines, late lines and late share per seller state."""
    wh = _wh(spark, root, warehouse)
    return analytics.seller_delivery_performance(wh.orders, wh.order_lines_unmatched, wh.sellers, wh.geolocations)


@utc_job
def payment_mix_by_type(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Payments, value and mean installments per payment type."""
    return analytics.payment_mix_by_type(_wh(spark, root, warehouse).order_payments)


@utc_job
def orders_by_status_monthly(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Loaded orders per purchase month and normalized status."""
    return analytics.orders_by_status_monthly(_wh(spark, root, warehouse).orders)


@utc_job
def published_reports(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Four reports answered from what is published under ``path``, which is loaded first when it is empty."""
    base = path or scratch_path(spark, "published")
    warehouse, sales, segments = (f"{base}/{name}" for name in ("warehouse", "sales_by_category_monthly", "customer_segments"))
    if snapshots.published_version(spark, warehouse) is None:
        load_warehouse(spark, root, warehouse)
    if snapshots.published_version(spark, sales) is None:
        refresh_sales_by_category_monthly(spark, root, sales, warehouse)
    if snapshots.published_version(spark, segments) is None:
        refresh_customer_segments(spark, root, segments, warehouse)
    reports = {
        "top_categories_recent": (top_categories_recent(spark, root, sales=sales), "category_name", "revenue"),
        "segment_distribution": (segment_distribution(spark, root, segments), "segment", "avg_ltv"),
        "review_score_by_category": (review_score_by_category(spark, root, warehouse), "category", "avg_score"),
        "delivery_days_by_seller_state": (
            delivery_days_by_seller_state(spark, root, warehouse), "seller_state", "avg_delivery_days"),
    }
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("report"), F.col(item).alias("item"), F.col(value).cast("double").alias("value"))
        for name, (rows, item, value) in reports.items()])


@utc_job
def review_lag_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean days from delivery to review creation per score."""
    return analytics.review_lag_by_score(read_raw(spark, root, "order_reviews"), _wh(spark, root).orders)


@utc_job
def repeat_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of persons with two or more orders per customer state."""
    return analytics.repeat_customers_by_state(read_raw(spark, root, "customers"), _wh(spark, root).orders)


@utc_job
def reconcile_order_payments(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Orders whose payments do not add up to price and freight of their lines."""
    wh = _wh(spark, root, warehouse)
    return analytics.reconcile_order_payments(wh.orders, wh.order_lines_unmatched, wh.order_payments_unmatched)


@utc_job
def customer_rfm_scores(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Recency, frequency and monetary score of every customer, from 1 to 5."""
    return analytics.customer_rfm_scores(customer_segments(spark, root, warehouse))


@utc_job
def order_version_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish every exported state of each order with the period in which it was current."""
    history = insight.order_version_history(read_raw(spark, root, "shop_orders"), read_raw(spark, root, "customers"))
    return snapshots.publish_table(spark, history, path or scratch_path(spark, "order_history"), ["order_id", "version"])


@utc_job
def products_bought_together(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Pairs of products bought in the same order, with their lift."""
    return insight.products_bought_together(_wh(spark, root, warehouse).order_items)


@utc_job
def customer_cohort_retention(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Persons who buy again, per month of first purchase and months since."""
    return insight.customer_cohort_retention(read_raw(spark, root, "customers"), _wh(spark, root, warehouse).orders)


@utc_job
def sellers_near_customers(spark: SparkSession, root: str, radius_km: float = 100, warehouse: str | None = None) -> DataFrame:
    """Sellers within a distance of each zip code where customers live."""
    wh = _wh(spark, root, warehouse)
    return insight.sellers_near_customers(wh.customers, wh.sellers, wh.geolocations, radius_km)


# ---------------------------------------------------------------- keeping stored copies in step


@utc_job
def catalog_document_diff(spark: SparkSession, root: str) -> DataFrame:
    """Products that the next export adds, removes or changes."""
    return sync.catalog_document_diff(read_raw(spark, root, "products"), read_raw(spark, root, "products_next"))


@utc_job
def incremental_catalog_sync(spark: SparkSession, root: str, path: str | None = None,
                             as_of: dt.datetime = dt.datetime(2018, 12, 1, tzinfo=UTC)) -> DataFrame:
    """Bring the product documents under ``path`` up to date with the next export.

    An empty ``path`` is first filled from the current export. Readers see the previous
    collection until the new one is published.
    """
    path = path or scratch_path(spark, "catalog_documents")
    if snapshots.published_version(spark, path) is None:
        wh = _wh(spark, root)
        snapshots.publish_table(spark, documents.build_catalog_documents(wh.products, wh.product_details, wh.as_of), path)
    stored = snapshots.read_published(spark, path)
    synced = sync.sync_catalog_documents(stored, read_raw(spark, root, "products_next"), as_of)
    return snapshots.publish_table(spark, synced, path, ["product_id"])


@utc_job
def reconcile_review_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored review documents that are missing, unexpected, repeated or outdated."""
    wh = _wh(spark, root)
    expected = documents.build_review_documents(wh.reviews, wh.order_lines_unmatched, wh.as_of)
    return sync.reconcile_review_documents(expected, read_raw(spark, root, "synced_review_docs"))


@utc_job
def insert_with_defaults(spark: SparkSession, root: str, path: str | None = None,
                         as_of: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Add the document store's reviews to the reviews table and quarantine those rejected."""
    wh = _wh(spark, root)
    reviews, rejected = sync.insert_document_reviews(wh.reviews, wh.orders, _review_docs(spark, root), as_of)
    tables = {"reviews": reviews, "_quarantine": rejected}
    return snapshots.publish_tables(spark, tables, path or scratch_path(spark, "reviews"), {"reviews": [["review_id"]]})["reviews"]


@utc_job
def replay_quarantine(spark: SparkSession, root: str, cut: dt.datetime = dt.datetime(2018, 1, 1, tzinfo=UTC),
                      path: str | None = None) -> DataFrame:
    """Load lines, payments and reviews with the orders exported before ``cut``, then those that waited for later ones."""
    raw, base = RawTables(spark, root), path or scratch_path(spark, "replay")
    shop, exported = raw["shop_orders"], F.col("exported_at")
    early = snapshots.publish_table(
        spark, load.load_orders(shop.where(exported < F.lit(cut)), raw["customers"]), f"{base}/orders", ["order_id"])
    before = snapshots.publish_tables(spark, sync.load_waiting(raw, early), f"{base}/tables")
    late = mutations.orders_insert_ignore(early, shop.where(exported >= F.lit(cut)), raw["customers"])
    orders = snapshots.publish_table(spark, late, f"{base}/orders", ["order_id"])
    after = snapshots.publish_tables(spark, sync.replay_waiting(before, raw, orders), f"{base}/tables")
    rows = []
    for table in sync.WAITING:
        final = after[table].count()
        rows.append((table, before[f"{table}_quarantine"].count(), final - before[table].count(), final))
    return spark.createDataFrame(rows, "table_name string, quarantined_rows bigint, recovered_rows bigint, final_rows bigint")
