"""Null weights in the courier audit, areas under curves with many scores, and noun lemmas."""

from __future__ import annotations

import numpy as np
import pytest

from sparkfolio.functions.scalar import ceil_to_slab
from sparkfolio.plans import courier


def test_null_weight_has_no_slab(spark):
    rows = spark.createDataFrame([(None, 500), (0, 500), (1200, 500)], "w long, s long")
    assert [r[0] for r in rows.select(ceil_to_slab("w", "s")).collect()] == [None, 500, 1500]


def test_null_weight_reaches_every_courier_job(spark, tmp_path):
    """One order of two made-up lines; the second item's weight is unknown."""
    tables = {
        "order_lines": ([("1", "a", 2, "COD", 10.0), ("1", "b", 1, "COD", 5.0)], "extern_order_no string, sku string, order_qty int, payment_mode string, item_price_per_qty double"),
        "sku_weights": ([("a", 300), ("b", None)], "sku string, weight_g int"),
        "courier_invoices": ([("w", "1", 0.7, "1", "2", "a", "Forward charges", 30.0)], "awb_code string, order_id string, charged_weight double, warehouse_pincode string, customer_pincode string, zone string, type_of_shipment string, billing_amount double"),
        "pincode_zones": ([("1", "2", "a")], "warehouse_pincode string, customer_pincode string, zone string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    slabs = {r.sku: r.seller_slab_g for r in courier.courier_slab_weights(spark, str(tmp_path)).collect()}
    assert slabs["b"] is None and slabs["a"] > 0
    charges = {r.sku: (r.slabs, r.expected_charge) for r in courier.courier_expected_charges(spark, str(tmp_path)).collect()}
    assert charges["b"] == (None, None) and charges["a"][1] > 0
    audit = courier.courier_charge_audit(spark, str(tmp_path)).collect()
    assert [(r.expected_charge, r.difference, r.order_amount) for r in audit] == [(None, None, 25.0)]
    order = courier.courier_order_slabs(spark, str(tmp_path)).collect()
    assert [(r.seller_weight_g, r.seller_slab_g, r.slabs, r.expected_charge) for r in order] == [(None, None, None, None)]
