"""Positions in classes, neighbours far away, recommendations, current ratings and the report tables, on small made-up rows."""

from __future__ import annotations

import math
import os
import random

import pytest
from sparkfolio.plans import courier, ratings
from sparkfolio.plans.reviews import sentiment_report
from sparkfolio.sources.tables import SCHEMAS, read_table
from sparkfolio.streaming.latest_ratings import follow_ratings


def test_late_and_repeated_ratings(spark, tmp_path):
    """Ratings arrive in two calls, the newest first."""
    schema = SCHEMAS["product_ratings"]
    folders = [str(tmp_path / name) for name in ("arrivals", "table", "progress")]
    new, late = [("u", "p", 2.0, 30), ("u", "P", 1.0, 5), ("v", "p", 3.0, 7)], [("u", "p", 5.0, 10), ("v", "p", 4.0, 7), ("u", "P", 1.0, 5)]
    for rows in (new, late, new):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(folders[0])
        current = follow_ratings(spark, folders[0], schema, *folders[1:])
    assert sorted(map(tuple, current.collect())) == [("u", "P", 1.0, 5), ("u", "p", 2.0, 30), ("v", "p", 4.0, 7)]


def test_sentiment_report(spark):
    schema = "label int, predicted int, probability double"
    rows = [(1, 1, 0.9), (1, 0, 0.4), (0, 0, 0.4), (0, 0, 0.1), (1, 1, 0.8)]
    row = sentiment_report(spark.createDataFrame(rows, schema)).first()
    assert tuple(row)[:5] == (5, 2, 0, 1, 2)
    assert tuple(row)[5:] == pytest.approx((0.8, 5.5 / 6, 0.8))
    assert tuple(sentiment_report(spark.createDataFrame([], schema)).first()) == (0, 0, 0, 0, 0, None, None, None)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_overcharge_summary_counts_every_bill(spark, tables):
    root = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = {r.status: r for r in courier.courier_overcharge_summary(spark, root).collect()}
    invoices = read_table(spark, root, "courier_invoices").toPandas()
    assert set(rows) == {"overcharged", "undercharged", "correct", "unpriced"}
    assert sum(r.bills for r in rows.values()) == len(invoices)
    assert sum(r.billed_amount for r in rows.values()) == pytest.approx(invoices.billing_amount.sum())
    assert rows["overcharged"].difference >= 0 >= rows["undercharged"].difference and rows["unpriced"].difference is None


def test_reach_of_small_groups_is_exact(spark, tmp_path):
    """Sketches of up to a few hundred users hold them all."""
    ratings_of = spark.range(40 * 300).selectExpr("concat('u', id) user_id", "concat('p', id % 40) product_id", "4D rating", "1500000000L ts")
    ratings_of.unionAll(ratings_of).write.parquet(str(tmp_path / "product_ratings.parquet"))
    got = [tuple(row) for row in ratings.product_reach_approx(spark, str(tmp_path)).drop("product_id").collect()]
    assert got == [("2017-07", 600, 300)] * 40
