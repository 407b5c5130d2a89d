"""Streaming jobs end equal to their batch versions, whatever the batches, order or restarts."""

import os
import random
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tradewind.functions import parse_utc_timestamp
from tradewind.operators import analytics
from tradewind.plans import jobs
from tradewind.plans.warehouse import Warehouse
from tradewind.sources.raw import RAW_SCHEMAS, RawTables, read_raw
from tradewind.streaming import orders as orders_stream
from tradewind.streaming import reviews as reviews_stream
from tradewind.streaming import sales as sales_stream


def split_export(src: str, parts: int, seed: int) -> list[str]:
    """Cut one export into ``parts`` files of shuffled rows; returns the file paths (not yet visible)."""
    table = pq.read_table(src)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    stage = tempfile.mkdtemp(prefix="tw-stage-")
    paths = []
    for p in range(parts):
        chunk = table.take(idx[p::parts])
        path = os.path.join(stage, f"part-{p:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def reveal(paths, folder):
    for path in paths:
        os.rename(path, os.path.join(folder, os.path.basename(path)))


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def root(sf0001):
    return sf0001


def test_sales_stream_equals_batch_with_restart(spark, root):
    raw = RawTables(spark, root)
    orders_dir, items_dir = tempfile.mkdtemp(prefix="tw-o-"), tempfile.mkdtemp(prefix="tw-i-")
    o_parts = split_export(os.path.join(root, "shop_orders.parquet"), 4, 1)
    i_parts = split_export(os.path.join(root, "order_items.parquet"), 4, 2)
    work = tempfile.mkdtemp(prefix="tw-sales-")

    def run():
        q = sales_stream.streaming_sales_by_category_monthly(
            spark, orders_dir, items_dir, raw["customers"], raw["products"], raw["sellers"],
            f"{work}/table", f"{work}/checkpoint", max_files_per_trigger=1,
        )
        q.awaitTermination()

    # Lines arrive before their orders, then the rest after a restart.
    reveal(i_parts[:3], items_dir)
    reveal(o_parts[:1], orders_dir)
    run()
    reveal(o_parts[1:], orders_dir)
    reveal(i_parts[3:], items_dir)
    run()
    got = sales_stream.read_sales_table(spark, f"{work}/table")
    wh = Warehouse(raw)
    want = analytics.sales_by_category_monthly(wh.orders, wh.order_items, wh.products)
    assert same(got, want)


def test_sales_stream_replaces_rows_by_earlier_ones_with_built_in_state(spark):
    def folder(name, rows, at=None):
        at = at or tempfile.mkdtemp(prefix=f"tw-{name}-")
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS[name] if f.name in rows[0])
        spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema).write.mode("append").parquet(at)
        return at

    def order(line, month):
        return {"src_line": line, "order_id": "o1", "customer_id": "c1", "order_purchase_timestamp": f"2020-{month}-05 10:00:00"}

    def item(line, number, product, price):
        return {"src_line": line, "order_id": "o1", "order_item_id": number, "product_id": product, "seller_id": "s1",
                "price": Decimal(price), "freight_value": Decimal("1.50")}

    customers = spark.createDataFrame([("c1",)], "customer_id string")
    sellers = spark.createDataFrame([("s1",)], "seller_id string")
    products = spark.createDataFrame([(1, "p1", "toys"), (2, "p2", "art")], "src_line long, product_id string, product_category_name string")
    work = tempfile.mkdtemp(prefix="tw-sales-")

    def run():
        query = sales_stream.streaming_sales_by_category_monthly(
            spark, orders, items, customers, products, sellers, f"{work}/table", f"{work}/checkpoint")
        query.awaitTermination()
        rows = sales_stream.read_sales_table(spark, f"{work}/table").collect()
        return query, sorted((r[0], r[1].month, r[2], str(r[3]), str(r[4])) for r in rows)

    orders, items = folder("shop_orders", [order(5, "03")]), folder("order_items", [item(5, 1, "p1", "10.00"), item(6, 2, "p1", "7.00")])
    query, found = run()
    assert found == [("toys", 3, 1, "17.00", "3.00")]
    assert query.lastProgress["stateOperators"][0]["operatorName"] == "stateStoreSave"  # no Python call per order
    folder("order_items", [item(2, 1, "p2", "4.00"), item(9, 2, "p2", "99.00")], items)
    assert run()[1] == [("art", 3, 1, "4.00", "1.50"), ("toys", 3, 1, "7.00", "1.50")]
    folder("shop_orders", [order(1, "02")], orders)
    assert run()[1] == [("art", 2, 1, "4.00", "1.50"), ("toys", 2, 1, "7.00", "1.50")]


def test_orders_ingest_keeps_latest_valid_version(spark, root):
    raw = RawTables(spark, root)
    src = tempfile.mkdtemp(prefix="tw-so-")
    parts = split_export(os.path.join(root, "shop_orders.parquet"), 3, 3)
    work = tempfile.mkdtemp(prefix="tw-ingest-")

    def run():
        orders_stream.orders_stream_ingest(
            spark, src, raw["customers"], f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint", 1
        ).awaitTermination()

    reveal(parts[2:], src)
    run()
    reveal(parts[:2], src)
    run()
    got = orders_stream.read_orders_table(spark, f"{work}/table")
    rows = [r.asDict() for r in raw["shop_orders"].collect()]
    known = {r["customer_id"] for r in raw["customers"].collect()}
    import re
    from datetime import datetime

    def parse(s):
        if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
            return None
        try:
            return datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    best = {}
    for r in rows:
        if r["customer_id"] not in known or parse(r["order_purchase_timestamp"]) is None:
            continue
        k = (r["exported_at"], r["src_line"])
        if r["order_id"] not in best or k > best[r["order_id"]][0]:
            best[r["order_id"]] = (k, r)
    got_rows = {r["order_id"]: r for r in got.collect()}
    assert set(got_rows) == set(best)
    for oid, (_, r) in best.items():
        assert got_rows[oid]["order_status"] == r["order_status"][:30]
        assert got_rows[oid]["purchase_timestamp"] == parse(r["order_purchase_timestamp"])
    quarantined = spark.read.parquet(f"{work}/quarantine").count()
    assert quarantined + sum(1 for r in rows if r["customer_id"] in known and parse(r["order_purchase_timestamp"])) \
        == len(rows)


def test_a_new_checkpoint_adds_to_a_kept_orders_table(spark, root):
    src = tempfile.mkdtemp(prefix="tw-new-")
    parts = split_export(os.path.join(root, "shop_orders.parquet"), 2, 5)
    work = tempfile.mkdtemp(prefix="tw-kept-")
    customers = read_raw(spark, root, "customers")

    def run(folder, checkpoint):
        orders_stream.orders_stream_ingest(
            spark, folder, customers, f"{work}/table", f"{work}/quarantine", f"{work}/{checkpoint}").awaitTermination()
        return orders_stream.read_orders_table(spark, f"{work}/table")

    second = tempfile.mkdtemp(prefix="tw-new-")
    reveal(parts[:1], src)
    reveal(parts[1:], second)
    run(src, "first")
    got = run(second, "second")
    assert same(got, jobs.orders_stream_ingest(spark, root))


def test_streams_keep_each_others_quarantined_rows(spark, root):
    work = tempfile.mkdtemp(prefix="tw-rejects-")
    customers, orders = read_raw(spark, root, "customers").where("src_line % 2 = 0"), read_raw(spark, root, "shop_orders")
    for number, part in enumerate(split_export(os.path.join(root, "shop_orders.parquet"), 2, 6)):
        folder = tempfile.mkdtemp(prefix="tw-rejects-")
        reveal([part], folder)
        orders_stream.orders_stream_ingest(
            spark, folder, customers, f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint-{number}").awaitTermination()
    known = orders.join(customers, "customer_id", "left_semi").where(parse_utc_timestamp("order_purchase_timestamp").isNotNull())
    rejected = orders.join(known.select("src_line"), "src_line", "left_anti")
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert sorted(r[0] for r in quarantined.select("_src_line").collect()) == sorted(r[0] for r in rejected.select("src_line").collect()) != []


def test_state_of_another_stream_is_refused(spark, root):
    work = tempfile.mkdtemp(prefix="tw-state-")
    docs, source = read_raw(spark, root, "catalog_docs"), os.path.join(root, "review_docs.parquet")

    def run(checkpoint):
        reviews_stream.streaming_product_review_stats(spark, source, docs, f"{work}/table", f"{work}/{checkpoint}").awaitTermination()

    run("first")
    with pytest.raises(Exception, match="another stream"):
        run("second")


def test_jobs_with_a_path_resume(spark, root):
    for job in (jobs.orders_stream_ingest, jobs.streaming_product_review_stats, jobs.streaming_sales_by_category_monthly):
        path = tempfile.mkdtemp(prefix="tw-resume-")
        first = job(spark, root, path=path).collect()
        assert first and sorted(map(str, job(spark, root, path=path).collect())) == sorted(map(str, first))
