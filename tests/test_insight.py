"""Version history, baskets and places on made-up rows with odd cases."""

import datetime as dt
import math
import random

from tests.compare import assert_same
from tradewind.operators import insight
from tradewind.plans import jobs
from tradewind.session import scratch_path

UTC = dt.timezone.utc


def test_versions_have_no_gaps_and_skip_repeats(spark):
    def row(line, order, status, day, customer="c", bought="2018-01-01 00:00:00"):
        return line, order, customer, status, bought, None, None, None, None, dt.datetime(2018, 1, day, tzinfo=UTC)

    schema = ("src_line long, order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
              "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string, exported_at timestamp")
    shop = spark.createDataFrame([
        row(5, "o", "shipped", 3), row(1, "o", "created", 1), row(2, "o", "created", 2), row(6, "o", "created", 3),  # a state returns at one instant
        row(7, "o", "Created", 9), row(8, "o", "lost", 9, bought="soon"), row(9, "p", "created", 4, customer="unknown")], schema)
    customers = spark.createDataFrame([("c",), ("c",)], "customer_id string")
    got = [(r.version, r.order_status, r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in insight.order_version_history(shop, customers).orderBy("version").collect()]
    assert got == [(1, "created", 1, 3), (2, "shipped", 3, 3), (3, "created", 3, 9), (4, "Created", 9, None)]


def distance(a, b):
    (lat1, lng1), (lat2, lng2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1, math.sqrt(h)))


def test_places_in_reach_equal_comparing_all(spark):
    rng = random.Random(4)
    places = [(0.0, 179.9), (0.0, -179.9), (89.9, 10.0), (89.9, -170.0), (-90.0, 0.0), (0.0, 0.0)]
    places += [(round(rng.uniform(-60, 60), 4), round(rng.uniform(-180, 180), 4)) for _ in range(60)]
    places += [(round(rng.uniform(-24, -22), 4), round(rng.uniform(-47, -45), 4)) for _ in range(60)]
    geo = spark.createDataFrame([(str(i), *p) for i, p in enumerate(places)], "id string, lat double, lng double")
    customers = spark.createDataFrame([(str(i), f"z{i}") for i in range(len(places))] * 2 + [(None, None)], "geolocation_id string, zip_code_prefix string")
    sellers = spark.createDataFrame([(str(i), f"s{i}") for i in range(0, len(places), 2)] + [("1", "t"), (None, "u")], "geolocation_id string, seller_id string")
    shops = [(f"s{i}", places[i]) for i in range(0, len(places), 2)] + [("t", places[1])]
    for radius in (0, 30, 1000, 30_000):
        got = {(r.zip_code_prefix, r.seller_id): (r.customers, r.distance_km) for r in insight.sellers_near_customers(customers, sellers, geo, radius).collect()}
        want = {(f"z{i}", s): distance(p, q) for i, p in enumerate(places) for s, q in shops if distance(p, q) <= radius}
        assert set(got) == set(want)
        assert all(n == 2 and math.isclose(km, want[k], abs_tol=1e-6) for k, (n, km) in got.items())


def test_attribute_queries_read_stored_attributes(spark, sf001):
    path = scratch_path(spark, "attributes")
    values = jobs.catalog_attribute_values(spark, sf001, path)
    queries = (jobs.attributes_contain, jobs.attributes_at_least, jobs.attribute_keys, jobs.attributes_with_key, jobs.attributes_contain_number, jobs.attributes_top_k)
    for job in queries:
        stored = job(spark, sf001, stored=path)
        assert "parse_json" not in stored._jdf.queryExecution().optimizedPlan().toString()
        assert_same(stored, job(spark, sf001).collect())
    assert_same(values.select("attribute_key").distinct(), jobs.attribute_keys(spark, sf001).collect())
