"""Range partitions, pruning, clustered copies, compaction and snapshot publishing."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tradewind.plans.warehouse import Warehouse
from tradewind.session import scratch_path
from tradewind.sources import layout, snapshots
from tradewind.sources.raw import read_raw
from tradewind.operators import catalog

UTC = dt.timezone.utc


def d(y, m=1, day=1):
    return dt.datetime(y, m, day, tzinfo=UTC)


def test_overlapping_partitions():
    assert layout.overlapping_partitions(d(2017), d(2018)) == ["orders_2016_2017"]
    assert layout.overlapping_partitions(d(2016), d(2019)) == ["orders_2016_2017", "orders_2018"]
    assert layout.overlapping_partitions(d(2015), d(2017)) == ["orders_2016_2017", "orders_default"]
    assert layout.overlapping_partitions(d(2018), d(2026, 6)) == ["orders_2018", "orders_2026", "orders_default"]
    assert layout.overlapping_partitions(d(2020), d(2021)) == ["orders_default"]


@pytest.fixture(scope="module")
def orders(spark, sf001):
    return Warehouse.from_raw(spark, sf001).orders


def test_partition_counts_sum_and_pruning(spark, orders):
    path = scratch_path(spark, "range-test")
    written = layout.range_partition_write(orders, "purchase_timestamp", path)
    counts = {r["partition_name"]: r["rows"] for r in layout.partition_counts(spark, written).collect()}
    assert set(counts) == {"orders_2016_2017", "orders_2018", "orders_2026", "orders_default"}
    assert counts["orders_2026"] == 0
    assert sum(counts.values()) == orders.count()
    assert written.select("order_id").distinct().count() == orders.count()
    lo, hi = d(2017), d(2018)
    pruned = written.where(layout.window_filter("purchase_timestamp", lo, hi))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "orders_2016_2017" in plan
    by_year = lambda df: sorted((r[0], r[1]) for r in df.groupBy(F.year("purchase_timestamp")).count().collect())
    plain = orders.where((F.col("purchase_timestamp") >= F.lit(lo)) & (F.col("purchase_timestamp") < F.lit(hi)))
    assert by_year(pruned) == by_year(plain)


def test_clustered_copy_round_trip(spark, sf001):
    docs = catalog.ram_gb_integral(catalog.one_per_id(read_raw(spark, sf001, "catalog_docs")))
    path = scratch_path(spark, "clustered-test")
    layout.clustered_write(docs, path, "category", ["ram_gb", "created_at"], partitions=4)
    back = spark.read.parquet(path).select(*docs.columns)
    assert back.exceptAll(docs).isEmpty() and docs.exceptAll(back).isEmpty()
    plan = spark.read.parquet(path).where(F.col("category_dir") == "house")._jdf.queryExecution().executedPlan()
    plan = plan.toString()
    assert "PartitionFilters" in plan


def test_compaction_keeps_rows_and_records_stats(spark, orders):
    src = scratch_path(spark, "compact-src")
    orders.repartition(6).write.parquet(src)
    before = layout.file_count(spark, src)
    target = scratch_path(spark, "compact-dst")
    table = layout.compact_and_analyze(spark, src, target, table_name="orders_compaction_test")
    assert layout.file_count(spark, target) < before
    assert table.exceptAll(orders).isEmpty() and orders.exceptAll(table).isEmpty()
    described = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED orders_compaction_test").collect()}
    assert f"{orders.count()} rows" in described["Statistics"]
    column = {r["info_name"]: r["info_value"] for r in spark.sql(
        "DESCRIBE TABLE EXTENDED orders_compaction_test order_id").collect()}
    assert column["distinct_count"] != "NULL"


def test_snapshot_publish_is_atomic_and_checks_keys(spark):
    path = scratch_path(spark, "snap-test")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    snapshots.publish_table(spark, good, path, ["k"])
    bad = spark.createDataFrame([(1, "a"), (1, "c")], "k int, v string")
    with pytest.raises(snapshots.KeyNotUniqueError):
        snapshots.publish_table(spark, bad, path, ["k"])
    current = snapshots.read_published(spark, path)
    assert sorted(tuple(r) for r in current.collect()) == [(1, "a"), (2, "b")]
    again = snapshots.publish_table(spark, good, path, ["k"])
    assert snapshots.published_version(spark, path) == 3
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "b")]


def test_collection_reload_respects_a_filled_target(spark, sf0001):
    from tradewind.plans import jobs

    target = scratch_path(spark, "reload-test")
    first = jobs.catalog_collection_reload(spark, sf0001, target)
    n = first.count()
    assert n == first.select("_id").distinct().count()
    version = snapshots.published_version(spark, target)
    again = jobs.catalog_collection_reload(spark, sf0001, target)
    assert snapshots.published_version(spark, target) == version and again.count() == n
    forced = jobs.catalog_collection_reload(spark, sf0001, target, force=True)
    assert snapshots.published_version(spark, target) == version + 1 and forced.count() == n


def test_nightly_tasks_fail_independently(spark, sf0001):
    import os
    import tempfile

    from tradewind.plans import jobs

    # An exports folder without order lines: the tasks that need them fail, the others run.
    partial = tempfile.mkdtemp(prefix="tw-partial-")
    for name in os.listdir(sf0001):
        if name != "order_items.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(partial, name))
    rows = {r["task"]: r["row_count"] for r in jobs.nightly_maintenance(spark, partial).collect()}
    assert list(rows) == ["compact_orders", "compact_order_items", "refresh_sales_by_category_monthly",
                          "refresh_customer_segments"]
    assert rows["compact_orders"] == jobs.load_orders(spark, sf0001).count()
    assert rows["compact_order_items"] is None and rows["refresh_customer_segments"] is None


def test_files_of_a_clustered_copy_are_sorted(spark, sf001):
    docs = catalog.ram_gb_integral(catalog.one_per_id(read_raw(spark, sf001, "catalog_docs")))
    path = scratch_path(spark, "clustered-order")
    layout.clustered_write(docs, path, "category", ["ram_gb", "created_at"], partitions=3)
    files = defaultdict(list)
    for r in spark.read.parquet(path).select(F.input_file_name().alias("file"), "_metadata.row_index", "ram_gb", "created_at").collect():
        files[r.file].append((r.row_index, (r.ram_gb is not None, r.ram_gb or 0, r.created_at)))
    assert any(len(rows) > 5 for rows in files.values())
    for rows in files.values():
        keys = [key for _, key in sorted(rows)]
        assert keys == sorted(keys)


def rows_read(df) -> int:
    """Rows that the scan of a query without a shuffle hands on."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_looking_up_an_id_skips_row_groups(spark, orders):
    ids = sorted(r.order_id for r in orders.select("order_id").collect())
    read = {}
    for name, options in (("with", layout.lookup_options(["order_id", "customer_id"])), ("without", {})):
        path = scratch_path(spark, f"lookup-{name}")
        # Small files have dictionaries of all their ids, which would tell as much as the filters.
        orders.repartition(8).write.option("parquet.enable.dictionary", "false").options(**options).parquet(path)
        found = spark.read.parquet(path).where(F.col("order_id") == ids[len(ids) // 2])
        assert found.count() == 1
        read[name] = rows_read(found)
    assert read["without"] == len(ids) and read["with"] <= read["without"] / 4


def test_readers_of_an_analyzed_table_see_its_row_count(spark, orders):
    for number in range(2):
        source = scratch_path(spark, "analyzed-src")
        orders.limit(100 + number).write.parquet(source)
        layout.compact_and_analyze(spark, source, scratch_path(spark, "analyzed"), table_name="orders_for_reports")
        spark.conf.set("spark.sql.cbo.enabled", "true")
        plan = spark.sql("EXPLAIN COST SELECT * FROM orders_for_reports").first()[0]
        spark.conf.unset("spark.sql.cbo.enabled")
        assert f"rowCount={100 + number}" in plan and spark.table("orders_for_reports").count() == 100 + number
