"""Declared schemas of the raw input tables and a typed Parquet reader.

Every job reads its inputs through :func:`read_table`, so the scan carries an explicit schema
(no inference) and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # courier billing
    "order_lines": "extern_order_no string, sku string, order_qty int, payment_mode string, "
    "item_price_per_qty double",
    "sku_weights": "sku string, weight_g int",
    "pincode_zones": "warehouse_pincode string, customer_pincode string, zone string",
    "courier_invoices": "awb_code string, order_id string, charged_weight double, warehouse_pincode string, "
    "customer_pincode string, zone string, type_of_shipment string, billing_amount double",
    # retail sales
    "daily_sales": "date string, date_block_num int, shop_id int, item_id bigint, item_price double, "
    "item_cnt_day double",
    "product_catalog": "item_name string, item_id bigint, item_category_id int",
    "sales_targets": "id bigint, shop_id int, item_id bigint",
    # lending and banking
    "loan_applications": "loan_id string, gender string, married string, dependents string, education string, "
    "self_employed string, applicant_income double, coapplicant_income double, loan_amount double, "
    "loan_amount_term double, credit_history double, property_area string, loan_status string",
    "credit_customers": "customer_id bigint, checking_status string, duration bigint, credit_history string, "
    "purpose string, credit_amount double, savings_status string, employment string, "
    "installment_commitment bigint, personal_status string, other_parties string, residence_since bigint, "
    "property_magnitude string, age bigint, other_payment_plans string, housing string, job string, "
    "num_dependents bigint, own_telephone string, foreign_worker string, spend_debit_card bigint, "
    "bureau_score bigint, class string",
    "campaign_customers": "customer_number bigint, sno bigint, age string, annual_income string, balance string, "
    "duration string, campaign string, last_contact_day string, previous string, count_txn string, "
    "job string, marital string, education string, contact string, gender string, poutcome string, "
    "insurance string, housing string, loan string, term_deposit string",
    # ratings and reviews
    "product_ratings": "user_id string, product_id string, rating double, ts bigint",
    "movie_reviews": "review_id bigint, ratings int, reviews string, movies string, submitted_at timestamp_ntz",
    # feature vectors standing in for decoded images
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

RAW_TABLES = [
    "order_lines",
    "sku_weights",
    "pincode_zones",
    "courier_invoices",
    "daily_sales",
    "product_catalog",
    "sales_targets",
    "loan_applications",
    "credit_customers",
    "campaign_customers",
    "product_ratings",
    "movie_reviews",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
