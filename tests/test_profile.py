"""Profiles against pandas and against exact ranks."""

import math

import numpy as np
import pandas as pd
import pytest


def test_join_cardinality_matches_pandas(spark, sf001):
    from tradewind.plans import jobs

    got = {r["join_name"]: (r["left_rows"], r["result_rows"]) for r in jobs.join_cardinality(spark, sf001).collect()}
    o = pd.read_parquet(f"{sf001}/shop_orders.parquet")
    i = pd.read_parquet(f"{sf001}/order_items.parquet")
    assert got["orders_items"] == (len(o), len(o.merge(i[["order_id"]], on="order_id", how="left")))
    assert not math.isnan(got["orders_items"][1])
