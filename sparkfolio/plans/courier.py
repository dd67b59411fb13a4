"""Courier billing audit: does the courier bill what the seller's own weights and zones imply?

Inputs are the seller's order lines, its SKU master and pincode-to-zone map, and the courier's
invoices. The seller side is deduplicated first (repeated export rows, repeated map rows), so no
join fans out. The rate card is five rows and is applied as a literal map, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions.scalar import ceil_to_slab
from sparkfolio.operators.profile import duplicate_rows
from sparkfolio.session import new_output_dir
from sparkfolio.sources.tables import read_table

# Courier rate card: zone -> (slab in grams, forward fixed charge, forward charge per extra slab,
# return-to-origin fixed charge, return-to-origin charge per extra slab).
RATE_CARD = {
    "a": (250, 31, 24, 15, 24),
    "b": (500, 36, 29, 21, 29),
    "c": (750, 42, 37, 30, 37),
    "d": (1000, 48, 44, 38, 44),
    "e": (1500, 57, 52, 47, 52),
}
# Shipments whose type contains this text are billed forward only; the rest also pay the return leg.
FORWARD_ONLY = "Forward charges"

LINE_KEY = ["extern_order_no", "sku", "order_qty", "payment_mode", "item_price_per_qty"]


def _rate(zone, field: str, card: dict | None = None):
    fields = ["slab", "fwd_fixed", "fwd_extra", "rto_fixed", "rto_extra"]
    lookup = F.create_map(
        *[
            x
            for z, vals in (card or RATE_CARD).items()
            for x in (F.lit(z), F.struct(*[F.lit(v).alias(n) for v, n in zip(vals, fields)]))
        ]
    )
    return F.try_element_at(lookup, zone).getField(field)


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with the SKU trimmed; exact repeats count once."""
    return order_lines.withColumn("sku", F.trim("sku")).dropDuplicates(LINE_KEY)


def seller_zones(invoices: DataFrame, zones: DataFrame, keep_unmapped: bool = True) -> DataFrame:
    """Invoices with the seller's zone for their pincode pair and the courier's zone normalised."""
    zone_map = zones.dropDuplicates(["warehouse_pincode", "customer_pincode"]).withColumnRenamed("zone", "zone_seller")
    how = "left" if keep_unmapped else "inner"
    return invoices.join(zone_map, ["warehouse_pincode", "customer_pincode"], how).withColumn(
        "zone_courier", F.lower(F.trim("zone"))
    )


def slab_lines(lines: DataFrame, skus: DataFrame, billed: DataFrame) -> DataFrame:
    """One row per distinct line and airway bill of its order, with both rounded weights."""
    weights = skus.dropDuplicates(["sku"])
    per_line = lines.join(weights, "sku", "inner")
    joined = per_line.join(billed, per_line["extern_order_no"] == billed["order_id"], "inner")
    seller_w = (F.col("weight_g").cast("bigint") * F.col("order_qty").cast("bigint"))
    courier_w = F.round(F.col("charged_weight") * 1000).cast("bigint")
    return joined.select(
        "awb_code", "order_id", *LINE_KEY, "type_of_shipment", "billing_amount", "zone_seller", "zone_courier",
        "weight_g",
        seller_w.alias("seller_weight_g"),
        ceil_to_slab(seller_w, _rate(F.col("zone_seller"), "slab")).alias("seller_slab_g"),
        courier_w.alias("courier_weight_g"),
        ceil_to_slab(courier_w, _rate(F.col("zone_courier"), "slab")).alias("courier_slab_g"),
    )


def charge_for(slabs, zone, shipment_type, card: dict | None = None) -> F.Column:
    """Forward fixed plus extra slabs; the return leg too unless the shipment is forward only."""
    extra = slabs - 1
    forward = _rate(zone, "fwd_fixed", card) + extra * _rate(zone, "fwd_extra", card)
    back = _rate(zone, "rto_fixed", card) + extra * _rate(zone, "rto_extra", card)
    return (forward + F.when(shipment_type.contains(FORWARD_ONLY), F.lit(0)).otherwise(back)).cast("double")


def _inputs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "order_lines"),
        read_table(spark, root, "sku_weights"),
        read_table(spark, root, "courier_invoices"),
        read_table(spark, root, "pincode_zones"),
    )


def _slab_frame(spark: SparkSession, root: str) -> DataFrame:
    lines, skus, invoices, zones = _inputs(spark, root)
    return slab_lines(distinct_lines(lines), skus, seller_zones(invoices, zones))


def _with_charges(slabbed: DataFrame) -> DataFrame:
    slabs = (F.col("seller_slab_g") / _rate(F.col("zone_seller"), "slab")).cast("bigint")
    return slabbed.withColumn("slabs", slabs).withColumn(
        "expected_charge", charge_for(F.col("slabs"), F.col("zone_seller"), F.col("type_of_shipment"))
    )


# --------------------------------------------------------------------------- jobs


def courier_zone_audit(spark: SparkSession, root: str) -> DataFrame:
    """Airway bills whose courier zone (case and spaces ignored) differs from the seller's zone."""
    _, _, invoices, zones = _inputs(spark, root)
    billed = seller_zones(invoices, zones, keep_unmapped=False)
    return billed.where(F.col("zone_courier") != F.col("zone_seller")).select(
        "awb_code", "order_id", "warehouse_pincode", "customer_pincode", "zone_courier", "zone_seller"
    )


def courier_slab_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per line and airway bill: seller and courier weights, each rounded up to its zone's slab."""
    return _slab_frame(spark, root).select(
        "awb_code", *LINE_KEY, "zone_seller", "zone_courier",
        "seller_weight_g", "seller_slab_g", "courier_weight_g", "courier_slab_g",
    )


def courier_expected_charges(spark: SparkSession, root: str) -> DataFrame:
    """Per line and airway bill: the charge the rate card gives for the seller's slabs."""
    return _with_charges(_slab_frame(spark, root)).select(
        "awb_code", "extern_order_no", "sku", "order_qty", "item_price_per_qty", "payment_mode",
        "type_of_shipment", "zone_seller", "slabs", "expected_charge",
    )


def courier_charge_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per airway bill: billed amount against the expected charge, with zones, slabs and amounts.

    Writes the audit table to the shared output folder and returns it.
    """
    charged = _with_charges(_slab_frame(spark, root))
    all_present = F.count(F.lit(1)) == F.count("expected_charge")
    audit = charged.groupBy(
        "awb_code", "order_id", "zone_seller", "zone_courier", "courier_slab_g", "billing_amount"
    ).agg(
        F.min("payment_mode").alias("payment_mode"),
        F.sum("seller_slab_g").cast("bigint").alias("seller_slab_g"),
        F.sum(F.col("order_qty") * F.col("item_price_per_qty")).alias("order_amount"),
        F.when(all_present, F.sum("expected_charge")).alias("expected_charge"),
    )
    audit = audit.select(
        "awb_code", "order_id", "payment_mode", "zone_seller", "zone_courier",
        F.coalesce(F.col("zone_courier") != F.col("zone_seller"), F.lit(False)).alias("zone_mismatch"),
        "seller_slab_g", F.col("courier_slab_g").cast("bigint").alias("courier_slab_g"), "order_amount",
        "expected_charge", F.col("billing_amount").alias("billed_amount"),
        (F.col("billing_amount") - F.col("expected_charge")).alias("difference"),
    )
    out = new_output_dir(spark, "courier_charge_audit")
    audit.write.parquet(out)
    return spark.read.schema(audit.schema).parquet(out)


def courier_order_slabs(spark: SparkSession, root: str) -> DataFrame:
    """Order grain: the order's line weights summed per airway bill, rounded up once, then priced."""
    slabbed = _slab_frame(spark, root)
    all_present = F.count(F.lit(1)) == F.count("seller_weight_g")
    per_bill = slabbed.groupBy(
        "awb_code", "order_id", "zone_seller", "courier_slab_g", "type_of_shipment"
    ).agg(F.when(all_present, F.sum("seller_weight_g")).cast("bigint").alias("seller_weight_g"))
    slab = _rate(F.col("zone_seller"), "slab")
    per_bill = per_bill.withColumn("seller_slab_g", ceil_to_slab(F.col("seller_weight_g"), slab))
    per_bill = per_bill.withColumn("slabs", (F.col("seller_slab_g") / slab).cast("bigint"))
    return per_bill.select(
        "awb_code", "order_id", "zone_seller", "seller_weight_g", "seller_slab_g", "slabs",
        charge_for(F.col("slabs"), F.col("zone_seller"), F.col("type_of_shipment")).alias("expected_charge"),
        F.col("courier_slab_g").cast("bigint").alias("courier_slab_g"),
    )


def courier_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each order line exported more than once, with its occurrences and surplus rows."""
    lines = read_table(spark, root, "order_lines")
    rep = duplicate_rows(lines, LINE_KEY)
    return rep.select(*LINE_KEY, F.col("occurrences").cast("bigint"), F.col("surplus").cast("bigint"))


# --------------------------------------------------------------------------- reference SQL

def courier_billing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every order of the seller or the courier, with its lines and bills: never billed, billed again, or unknown."""
    lines, _, invoices, _ = _inputs(spark, root)
    ours = distinct_lines(lines).select(F.col("extern_order_no").alias("order_id"), F.lit(1).alias("line"), F.lit(0).alias("bill"), F.lit(0.0).alias("amount"))
    theirs = invoices.select("order_id", F.lit(0).alias("line"), F.lit(1).alias("bill"), F.coalesce("billing_amount", F.lit(0.0)).alias("amount"))
    orders = ours.union(theirs).groupBy("order_id").agg(F.sum("line").alias("lines"), F.sum("bill").alias("bills"), F.sum("amount").alias("billed_amount"))
    status = F.when(F.col("lines") == 0, "unknown order").when(F.col("bills") == 0, "unbilled").when(F.col("bills") == 1, "billed once")
    return orders.withColumn("status", status.otherwise("billed repeatedly"))


def courier_overcharge_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many airway bills were charged correctly, too much or too little, or could not be priced, and the amounts."""
    _, _, invoices, zones = _inputs(spark, root)
    courier_w = F.round(F.col("charged_weight") * 1000).cast("bigint")
    bills = seller_zones(invoices, zones).withColumn("courier_slab_g", ceil_to_slab(courier_w, _rate(F.col("zone_courier"), "slab")))
    grain = ["awb_code", "order_id", "zone_seller", "zone_courier", "courier_slab_g", "billing_amount"]
    audit = courier_charge_audit(spark, root).withColumnRenamed("billed_amount", "billing_amount")
    audit = audit.select(*[F.col(c).alias(f"__{c}") for c in grain], "expected_charge", F.round("difference", 2).alias("__off"))
    same = F.lit(True)
    for c in grain:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    status = F.when(F.col("__off") > 0, "overcharged").when(F.col("__off") < 0, "undercharged").when(F.col("__off") == 0, "correct").otherwise("unpriced")
    found = bills.join(audit, same, "left").groupBy(status.alias("status")).agg(
        F.count("*").alias("bills"), F.sum("billing_amount").alias("billed_amount"), F.sum("expected_charge").alias("expected_charge")
    )
    every = spark.createDataFrame([(s,) for s in ("overcharged", "undercharged", "correct", "unpriced")], "status string")
    amounts = every.join(found, "status", "left").fillna(0, ["bills", "billed_amount", "expected_charge"])
    expected = F.when(F.col("status") != "unpriced", F.col("expected_charge"))
    return amounts.select("status", "bills", "billed_amount", expected.alias("expected_charge"), (F.col("billed_amount") - expected).alias("difference"))


_RATES_SQL = """
WITH rates(zone, slab, fwd_fixed, fwd_extra, rto_fixed, rto_extra) AS (
  VALUES ('a', 250, 31, 24, 15, 24), ('b', 500, 36, 29, 21, 29), ('c', 750, 42, 37, 30, 37),
         ('d', 1000, 48, 44, 38, 44), ('e', 1500, 57, 52, 47, 52)
), zmap AS (SELECT DISTINCT warehouse_pincode, customer_pincode, zone AS zone_seller FROM pincode_zones),
lines AS (SELECT DISTINCT extern_order_no, trim(sku) AS sku, order_qty, payment_mode, item_price_per_qty FROM order_lines),
skus AS (SELECT DISTINCT sku, weight_g FROM sku_weights),
billed AS (
  SELECT i.*, z.zone_seller, lower(trim(i.zone)) AS zone_courier FROM courier_invoices i
  LEFT JOIN zmap z USING (warehouse_pincode, customer_pincode)
), slabbed AS (
  SELECT b.awb_code, b.order_id, l.extern_order_no, l.sku, l.order_qty, l.payment_mode, l.item_price_per_qty,
         b.type_of_shipment, b.billing_amount, b.zone_seller, b.zone_courier,
         (s.weight_g::BIGINT * l.order_qty) AS seller_weight_g,
         CASE WHEN s.weight_g * l.order_qty IS NOT NULL
              THEN (greatest(ceil((s.weight_g::BIGINT * l.order_qty) / rs.slab), 1) * rs.slab)::BIGINT END AS seller_slab_g,
         round(b.charged_weight * 1000)::BIGINT AS courier_weight_g,
         CASE WHEN b.charged_weight IS NOT NULL
              THEN (greatest(ceil(round(b.charged_weight * 1000) / rc.slab), 1) * rc.slab)::BIGINT END AS courier_slab_g,
         rs.slab AS s_slab, rs.fwd_fixed, rs.fwd_extra, rs.rto_fixed, rs.rto_extra
  FROM lines l JOIN skus s USING (sku) JOIN billed b ON b.order_id = l.extern_order_no
  LEFT JOIN rates rs ON rs.zone = b.zone_seller LEFT JOIN rates rc ON rc.zone = b.zone_courier
), charged AS (
  SELECT *, (seller_slab_g // s_slab)::BIGINT AS slabs,
         (fwd_fixed + (seller_slab_g // s_slab - 1) * fwd_extra
          + CASE WHEN contains(type_of_shipment, 'Forward charges') THEN 0
                 ELSE rto_fixed + (seller_slab_g // s_slab - 1) * rto_extra END)::DOUBLE AS expected_charge
  FROM slabbed
)
"""

COURIER_ZONE_AUDIT_SQL = """
WITH zmap AS (SELECT DISTINCT warehouse_pincode, customer_pincode, zone AS zone_seller FROM pincode_zones)
SELECT i.awb_code, i.order_id, i.warehouse_pincode, i.customer_pincode, lower(trim(i.zone)) AS zone_courier, z.zone_seller
FROM courier_invoices i JOIN zmap z USING (warehouse_pincode, customer_pincode)
WHERE lower(trim(i.zone)) <> z.zone_seller
"""

COURIER_SLAB_WEIGHTS_SQL = _RATES_SQL + """
SELECT awb_code, extern_order_no, sku, order_qty, item_price_per_qty, payment_mode, zone_seller, zone_courier,
       seller_weight_g, seller_slab_g, courier_weight_g, courier_slab_g FROM slabbed
"""

COURIER_EXPECTED_CHARGES_SQL = _RATES_SQL + """
SELECT awb_code, extern_order_no, sku, order_qty, item_price_per_qty, payment_mode, type_of_shipment, zone_seller,
       slabs, expected_charge FROM charged
"""

COURIER_CHARGE_AUDIT_SQL = _RATES_SQL + """
SELECT awb_code, order_id, min(payment_mode) AS payment_mode, zone_seller, zone_courier,
       coalesce(zone_courier <> zone_seller, false) AS zone_mismatch, sum(seller_slab_g)::BIGINT AS seller_slab_g,
       courier_slab_g, sum(order_qty * item_price_per_qty) AS order_amount,
       CASE WHEN count(*) = count(expected_charge) THEN sum(expected_charge) END AS expected_charge,
       billing_amount AS billed_amount,
       billing_amount - CASE WHEN count(*) = count(expected_charge) THEN sum(expected_charge) END AS difference
FROM charged GROUP BY awb_code, order_id, zone_seller, zone_courier, courier_slab_g, billing_amount
"""

COURIER_ORDER_SLABS_SQL = _RATES_SQL + """
, per_bill AS (
  SELECT awb_code, order_id, zone_seller, courier_slab_g, type_of_shipment, any_value(s_slab) AS s_slab,
         any_value(fwd_fixed) f1, any_value(fwd_extra) f2, any_value(rto_fixed) r1, any_value(rto_extra) r2,
         CASE WHEN count(*) = count(seller_weight_g) THEN sum(seller_weight_g) END::BIGINT AS seller_weight_g
  FROM slabbed GROUP BY ALL
), slabs AS (
  SELECT *, CASE WHEN seller_weight_g IS NOT NULL THEN (greatest(ceil(seller_weight_g / s_slab), 1) * s_slab)::BIGINT END
            AS seller_slab_g FROM per_bill
)
SELECT awb_code, order_id, zone_seller, seller_weight_g, seller_slab_g, (seller_slab_g // s_slab)::BIGINT AS slabs,
       (f1 + (seller_slab_g // s_slab - 1) * f2
        + CASE WHEN contains(type_of_shipment, 'Forward charges') THEN 0 ELSE r1 + (seller_slab_g // s_slab - 1) * r2 END)::DOUBLE
         AS expected_charge, courier_slab_g
FROM slabs
"""

COURIER_DUPLICATE_LINES_SQL = """
SELECT extern_order_no, sku, order_qty, payment_mode, item_price_per_qty, count(*)::BIGINT AS occurrences,
       (count(*) - 1)::BIGINT AS surplus
FROM order_lines GROUP BY ALL HAVING count(*) > 1
"""


# --------------------------------------------------------------------------- workbook ingest

# Display headers whose snake-case form is not the column name.
WORKBOOK_HEADERS = {"ExternOrderNo": "extern_order_no", "Billing Amount (Rs.)": "billing_amount"}
INPUT_TABLES = ["order_lines", "sku_weights", "pincode_zones", "courier_invoices"]


def ingest_workbooks(spark: SparkSession, workbook_root: str) -> dict[str, str]:
    """Read every workbook of each input (``workbook_root/<table>/*.xlsx``, first sheet) into a
    typed table with snake-case names, and write one Parquet table per input. Returns the paths."""
    from sparkfolio.sources.tables import SCHEMAS
    from sparkfolio.sources.workbooks import read_workbooks

    out = new_output_dir(spark, "courier_workbook_ingest")
    written = {}
    for table in INPUT_TABLES:
        df = read_workbooks(spark, f"{workbook_root.rstrip('/')}/{table}/*.xlsx", SCHEMAS[table], WORKBOOK_HEADERS)
        df.write.parquet(f"{out}/{table}")
        written[table] = f"{out}/{table}"
    return written

COURIER_BILLING_RECONCILIATION_SQL = """
WITH ours AS (
    SELECT extern_order_no AS order_id, count(*) AS lines
    FROM (SELECT DISTINCT extern_order_no, trim(sku), order_qty, payment_mode, item_price_per_qty FROM order_lines) GROUP BY 1
), theirs AS (SELECT order_id, count(*) AS bills, sum(billing_amount) AS billed_amount FROM courier_invoices GROUP BY 1)
SELECT coalesce(o.order_id, t.order_id) AS order_id, coalesce(lines, 0) AS lines, coalesce(bills, 0) AS bills, coalesce(billed_amount, 0) AS billed_amount,
    CASE WHEN lines IS NULL THEN 'unknown order' WHEN bills IS NULL THEN 'unbilled' WHEN bills = 1 THEN 'billed once' ELSE 'billed repeatedly' END AS status
FROM ours o FULL JOIN theirs t ON o.order_id IS NOT DISTINCT FROM t.order_id
"""
