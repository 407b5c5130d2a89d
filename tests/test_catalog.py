"""Image-list and JSON-attribute semantics on made-up documents with odd values."""

import json

import pytest

from tests.docs_rows import catalog
from tradewind.operators import catalog as cat


@pytest.fixture(scope="module")
def docs(spark):
    return cat.one_per_id(catalog(spark))


def ids(df):
    return sorted(r["_id"] for r in df.collect())


def test_one_row_per_id(docs):
    assert docs.count() == 7


def test_thumbnails_and_image_counts(docs):
    rows = {r["_id"]: r["thumbnail_url"] for r in cat.product_thumbnails(docs).collect()}
    assert rows == {"d1": "u1", "d2": None, "d4": "u9", "d5": "u1", "d7": "x"}
    names = [r["name"] for r in cat.product_thumbnails(docs).collect()]
    assert names == sorted(names)
    counts = {r["_id"]: r["total_images"] for r in cat.products_by_image_count(docs, 1).collect()}
    assert counts == {"d1": 3, "d4": 2}
    assert ids(cat.products_with_image(docs, "u1")) == ["d1", "d5"]
    assert ids(cat.products_with_image(docs, None)) == []


def test_append_image(docs):
    out = {r["_id"]: r["images"] for r in cat.append_product_image(docs, "d3", "new").collect()}
    assert out["d3"] == ["new"]
    out = {r["_id"]: r["images"] for r in cat.append_product_image(docs, "d1", "u1").collect()}
    assert out["d1"] == ["u1", "u2", "u3", "u1"] and out["d2"] == [] and out["d6"] is None
    unchanged = {r["_id"]: r["images"] for r in cat.append_product_image(docs, "nope", "x").collect()}
    assert unchanged == {r["_id"]: r["images"] for r in docs.collect()}


def test_contains_is_type_strict(docs):
    assert ids(cat.attributes_contain(docs, {"5g": True})) == ["d1"]
    assert ids(cat.attributes_contain(docs, {"5g": "true"})) == ["d2"]
    assert ids(cat.attributes_contain(docs, {"5g": None})) == ["d3"]
    assert ids(cat.attributes_contain(docs, {"ram_gb": 16})) == ["d1", "d2"]
    row = cat.attributes_contain(docs, '{"5g": true}').collect()[0]
    assert (row["color"], row["storage"]) == ("preto", "128")


def test_at_least_takes_integer_numerals(docs):
    rows = [(r["_id"], r["ram_gb"]) for r in cat.attributes_at_least(docs, "ram_gb", 8).collect()]
    assert rows == [("d1", 16), ("d3", 8)]


def test_keys_and_key_presence(docs):
    keys = [r["attribute_key"] for r in cat.attribute_keys(docs).collect()]
    assert keys == sorted(["ram_gb", "5g", "color", "storage_gb", "weight_g", "photos_qty", "sizes"])
    sizes = {r["_id"]: r["available_sizes"] for r in cat.attributes_with_key(docs, "sizes").collect()}
    assert json.loads(sizes["d2"]) == ["S", "M"] and sizes["d3"] == "null"
    assert set(sizes) == {"d2", "d3"}


def test_number_equality_and_top_k(docs):
    hits = {r["_id"]: r["weight_g"] for r in cat.attributes_contain_number(docs, "photos_qty", 4).collect()}
    assert set(hits) == {"d1", "d2"}
    assert float(hits["d1"]) == 1500.5 and float(hits["d2"]) == 2000.0
    top = [(r["_id"], r["weight_g"]) for r in cat.attributes_top_k(docs, "weight_g", 1000, 20).collect()]
    assert top == [("d2", 2000.0), ("d1", 1500.5)]
    assert [r["_id"] for r in cat.attributes_top_k(docs, "weight_g", 0, 1).collect()] == ["d2"]


def test_ram_helpers(docs):
    num = {r["_id"]: r["ram_gb"] for r in cat.ram_gb_number(docs).collect()}
    assert num["d1"] == 16.0 and num["d2"] == 16.0 and num["d3"] is None and num["d4"] is None
    integral = {r["_id"]: r["ram_gb"] for r in cat.ram_gb_integral(docs).collect()}
    assert integral["d2"] == 16 and integral["d7"] is None
