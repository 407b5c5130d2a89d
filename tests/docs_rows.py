"""Small catalog and review collections built in tests; every value is made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tradewind.sources.raw import RAW_SCHEMAS

UTC = dt.timezone.utc


def ts(y, m, d):
    return dt.datetime(y, m, d, tzinfo=UTC)


def catalog(spark: SparkSession):
    rows = [
        ("d1", "p1", "Alpha gizmo stand 1", "house", ["u1", "u2", "u3"],
         '{"ram_gb": 16, "5g": true, "color": "preto", "storage_gb": 128, "weight_g": 1500.5, "photos_qty": 4}',
         "Diseño compact lamp", ts(2025, 1, 1), ts(2025, 2, 1)),
        ("d1", "p1", "Alpha gizmo stand 1", "house", ["u1", "u2", "u3"],
         '{"ram_gb": 16, "5g": true, "color": "preto", "storage_gb": 128, "weight_g": 1500.5, "photos_qty": 4}',
         "Diseño compact lamp", ts(2025, 1, 1), ts(2025, 2, 1)),  # exported twice
        ("d2", "p2", "Beta widget lamp 2", "house", [],
         '{"ram_gb": 16.0, "5g": "true", "photos_qty": 4.0, "weight_g": "2000", "sizes": ["S", "M"]}',
         "the and of", ts(2024, 12, 31), ts(2025, 1, 5)),
        ("d3", "p3", "Gamma GIZMO 3", None, None, '{"ram_gb": "8", "5g": null, "sizes": null, "weight_g": 900}',
         None, ts(2025, 6, 1), ts(2025, 6, 2)),
        ("d4", "p4", "Delta gadget", "cool_stuff", ["u9", "u9"], '{"ram_gb": 32, "5g": false', "lamp", ts(2025, 3, 1),
         ts(2025, 3, 2)),  # truncated JSON
        ("d5", None, "Epsilon 100% gizmo_x", "house", ["u1"], None, "", ts(2025, 4, 1), ts(2025, 4, 2)),
        ("d6", "p1", "Alpha gizmo stand 1b", "house", None, "{}", "DISEÑO", ts(2025, 5, 1), ts(2025, 5, 2)),
        ("d7", "p7", "!!!", "audio", ["x"], "[1, 2]", "résumé", ts(2025, 7, 1), ts(2025, 7, 2)),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["catalog_docs"])


def reviews(spark: SparkSession):
    def r(i, product, score):
        return (f"rv{i}", f"r{i}", f"o{i}", product, score, ("title", None), (ts(2025, 1, 1), None))

    rows = [
        r(1, "p1", 5), r(2, "p1", 4), r(3, "p1", None), r(4, "p2", 3), r(5, "p2", 4),
        r(6, "p3", None), r(7, None, 5), r(8, "p9", 1), r(9, "p4", 5), r(10, "p4", 4),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["review_docs"])
