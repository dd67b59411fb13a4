"""Credit classification: clean, code, select features by chi-square, fit two classifiers.

Cleaning drops rows missing key fields, imputes two fields, nulls duration outliers, then trims
seven columns one after another with fences recomputed on the rows left each time. Each fence
is one aggregate over a checkpointed base, folded into the next filter as two literals.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from sparkfolio.operators.clean import columns_of_type, iqr_fences, iqr_nullify, mode_values, within
from sparkfolio.operators.features import chi2_select, map_encode
from sparkfolio.operators.profile import corr_pairs, long_values
from sparkfolio.operators.models import assemble, logistic, random_forest
from sparkfolio.session import new_output_dir, reliable_checkpoint
from sparkfolio.sources.tables import read_table, table_path

REQUIRED = ["duration", "credit_amount", "savings_status", "employment", "property_magnitude"]
SEQUENTIAL_TRIM = ["credit_amount", "installment_commitment", "residence_since", "age", "num_dependents",
                   "spend_debit_card", "bureau_score"]
NUMERIC_COLUMNS = ["duration", "credit_amount", "installment_commitment", "residence_since", "age", "num_dependents",
                   "spend_debit_card", "bureau_score"]
BOX_COLUMNS = ["duration", "credit_amount", "age", "spend_debit_card", "bureau_score"]
COLUMNS = [
    "customer_id", "checking_status", "duration", "credit_history", "purpose", "credit_amount", "savings_status",
    "employment", "installment_commitment", "personal_status", "other_parties", "residence_since",
    "property_magnitude", "age", "other_payment_plans", "housing", "job", "num_dependents", "own_telephone",
    "foreign_worker", "spend_debit_card", "bureau_score", "class",
]
# Fixed numeric codes of every credit category (two pairs of purposes share a code).
CREDIT_CODES = {
    "checking_status": {"<0": 0, "0<=X<200": 1, "no checking": 2, ">=200": 3},
    "credit_history": {"critical/other existing credit": 0, "existing paid": 1, "delayed previously": 2,
                       "no credits/all paid": 3, "all paid": 4},
    "purpose": {"radio/tv": 0, "education": 1, "furniture/equipment": 2, "new car": 3, "used car": 4,
                "business": 3, "domestic appliance": 4, "repairs": 5, "other": 6, "retraining": 7},
    "savings_status": {"no known savings": 0, "<100": 1, "500<=X<1000": 2, ">=1000": 3, "100<=X<500": 4},
    "employment": {"unemployed": 0, ">=7": 1, "1<=X<4": 2, "4<=X<7": 3, "<1": 4},
    "own_telephone": {"none": 0, "yes": 1},
    "foreign_worker": {"no": 0, "yes": 1},
    "other_payment_plans": {"none": 0, "bank": 1, "stores": 2},
    "housing": {"for free": 0, "own": 1, "rent": 2},
    "job": {"unskilled resident": 0, "skilled": 1, "high qualif/self emp/mgmt": 2, "unemp/unskilled non res": 3},
    "property_magnitude": {"no known property": 0, "real estate": 1, "life insurance": 2, "car": 3},
    "other_parties": {"none": 0, "guarantor": 1, "co applicant": 2},
    "personal_status": {"male single": 0, "female div/dep/mar": 1, "male div/sep": 2, "male mar/wid": 3},
    "class": {"bad": 0, "good": 1},
}
FEATURES = [c for c in COLUMNS if c not in ("customer_id", "class")]
HOLDOUT_MODULUS = 5


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "credit_customers")


def clean_customers(raw: DataFrame) -> DataFrame:
    kept = raw.dropna(subset=REQUIRED)
    mean_dep = kept.agg(F.avg("num_dependents")).first()[0]
    housing_mode = mode_values(kept, ["housing"])["housing"]
    kept = kept.withColumn("num_dependents", F.coalesce(F.col("num_dependents").cast("double"), F.lit(mean_dep)))
    if housing_mode is not None:
        kept = kept.fillna({"housing": housing_mode})
    kept = iqr_nullify(kept, "duration")
    kept = reliable_checkpoint(kept)
    for c in SEQUENTIAL_TRIM:
        fences = iqr_fences(kept, [c])
        if c in fences:
            kept = kept.where(within(c, fences[c]))
    return kept.dropna(how="any").where(F.col("spend_debit_card") >= 0).select(*COLUMNS)


def code_customers(cleaned: DataFrame) -> DataFrame:
    return map_encode(cleaned, CREDIT_CODES, strict=True).select(*COLUMNS)


def is_holdout(c="customer_id") -> F.Column:
    return F.pmod(F.col(c), F.lit(HOLDOUT_MODULUS)) == 0


# --------------------------------------------------------------------------- jobs


def credit_split_by_type(spark: SparkSession, root: str) -> DataFrame:
    """The numeric columns of the credit table; its text columns are written, with the customer id, as a second table.

    Columns go by the types in the file, so a new one needs no change here.
    """
    raw = spark.read.parquet(table_path(root, "credit_customers"))
    raw.select("customer_id", *columns_of_type(raw, StringType)).write.parquet(new_output_dir(spark, "credit_text_columns"))
    return raw.select(columns_of_type(raw, NumericType))


def credit_clean_features(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned credit customers, category texts unchanged."""
    return clean_customers(_customers(spark, root))


def credit_category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers with every category replaced by its fixed code; unmapped values fail."""
    return code_customers(clean_customers(_customers(spark, root)))


def credit_chi2_select(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square score of each coded feature's class-wise sums; keeps rounded p below 0.05."""
    coded = code_customers(clean_customers(_customers(spark, root)))
    return chi2_select(coded, FEATURES, "class")


def credit_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, diagonal included."""
    pairs = corr_pairs(_customers(spark, root), NUMERIC_COLUMNS, ordered=True, diagonal=True)
    return pairs.select(F.col("var1").alias("col1"), F.col("var2").alias("col2"), "n", "corr")


def credit_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per numeric column and class."""
    df = _customers(spark, root)
    long = long_values(df, BOX_COLUMNS, ids=["class"]).where(F.col("value").isNotNull())
    counted = long.groupBy("class", "column", "value").agg(F.count(F.lit(1)).alias("w"))
    quart = counted.groupBy("class", "column").agg(
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("w")).alias("q"),
        F.sum("w").alias("n"),
    ).select("class", "column", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    joined = counted.join(quart, ["class", "column"])
    return joined.groupBy("column", "class", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("whisker_high"),
        F.sum(F.when((F.col("value") < lo) | (F.col("value") > hi), F.col("w")).otherwise(0)).cast("bigint").alias("outliers"),
    ).select("column", "class", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


# --------------------------------------------------------------------------- reference SQL


def _fence_step(prev: str, col: str, name: str) -> str:
    return f"""{name} AS (
  SELECT p.* FROM {prev} p, (SELECT quantile_cont({col}, 0.25) q1, quantile_cont({col}, 0.75) q3 FROM {prev}) f
  WHERE p.{col} IS NULL OR p.{col} BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1)
)"""


_steps = []
_prev = "s0"
for _i, _c in enumerate(SEQUENTIAL_TRIM, start=1):
    _steps.append(_fence_step(_prev, _c, f"s{_i}"))
    _prev = f"s{_i}"

_CLEAN_SQL = f"""
WITH kept AS (
  SELECT * FROM credit_customers WHERE duration IS NOT NULL AND credit_amount IS NOT NULL AND savings_status IS NOT NULL
    AND employment IS NOT NULL AND property_magnitude IS NOT NULL
), filled AS (
  SELECT * REPLACE (coalesce(num_dependents::DOUBLE, (SELECT avg(num_dependents) FROM kept)) AS num_dependents,
                    coalesce(housing, (SELECT housing FROM kept WHERE housing IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS housing)
  FROM kept
), s0 AS (
  SELECT p.* REPLACE (CASE WHEN p.duration BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1) THEN p.duration END AS duration)
  FROM filled p, (SELECT quantile_cont(duration, 0.25) q1, quantile_cont(duration, 0.75) q3 FROM filled) f
), {", ".join(_steps)},
cleaned AS (SELECT * FROM {_prev} WHERE COLUMNS(*) IS NOT NULL AND spend_debit_card >= 0)
"""

CREDIT_CLEAN_FEATURES_SQL = _CLEAN_SQL + f"SELECT {', '.join(COLUMNS)} FROM cleaned"


def _case(col: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in CREDIT_CODES[col].items())
    return f"(CASE {col} {whens} END)::INT AS {col}"


CREDIT_CATEGORY_CODES_SQL = _CLEAN_SQL + "SELECT " + ", ".join(
    _case(c) if c in CREDIT_CODES else c for c in COLUMNS
) + " FROM cleaned"

CREDIT_CORR_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col1, '{b}' AS col2, regr_count({b}, {a})::BIGINT AS n,
       CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0
            THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS corr FROM credit_customers"""
    for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS
)

CREDIT_BOX_STATS_SQL = """
WITH long AS (
  UNPIVOT (SELECT class, duration::DOUBLE AS duration, credit_amount, age::DOUBLE AS age,
                  spend_debit_card::DOUBLE AS spend_debit_card, bureau_score::DOUBLE AS bureau_score FROM credit_customers)
  ON duration, credit_amount, age, spend_debit_card, bureau_score INTO NAME "column" VALUE value
), q AS (
  SELECT "column", class, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM long GROUP BY ALL
)
SELECT q."column", q.class, q.n::BIGINT AS n, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM long JOIN q USING ("column", class) GROUP BY ALL
"""


# --------------------------------------------------------------------------- classification


def credit_classification(spark: SparkSession, root: str) -> DataFrame:
    """Fit L2 logistic regression (C = 1) and a depth-5 forest on chi-square-selected codes.

    Train and holdout accuracy of each model (its own) are written beside the predictions.
    """
    coded = reliable_checkpoint(code_customers(clean_customers(_customers(spark, root))))
    selected = [r["feature"] for r in chi2_select(coded, FEATURES, "class").where("selected").orderBy("feature").collect()]
    if not selected:
        selected = list(FEATURES)
    data = assemble(coded, selected).withColumn("label", F.col("class").cast("double"))
    train, hold = data.where(~is_holdout()), data.where(is_holdout())
    n_train = train.count()
    models = {
        "logistic_regression": logistic(n_train).setFeaturesCol("features").setLabelCol("label"),
        "random_forest": random_forest(100, 5).setFeaturesCol("features").setLabelCol("label"),
    }
    outputs, report = [], []
    for name, est in models.items():
        model = est.fit(train)
        for subset, rows in (("train", train), ("holdout", hold)):
            scored = model.transform(rows).withColumn("probability_good", vector_to_array("probability")[1])
            scored = scored.withColumn("predicted", (F.col("probability_good") >= 0.5).cast("int"))
            acc = scored.agg(F.avg((F.col("predicted") == F.col("class")).cast("double"))).first()[0]
            report.append((name, subset, float(acc or 0.0)))
            if subset == "holdout":
                outputs.append(scored.select("customer_id", F.lit(name).alias("model"), F.col("class").alias("actual"),
                                             "predicted", "probability_good"))
    out = new_output_dir(spark, "credit_classification")
    spark.createDataFrame(report, "model string, subset string, accuracy double").write.parquet(f"{out}/accuracy")
    result = outputs[0].unionByName(outputs[1])
    result.write.parquet(f"{out}/predictions")
    return spark.read.schema(result.schema).parquet(f"{out}/predictions")

CREDIT_SPLIT_BY_TYPE_SQL = """
SELECT customer_id, duration, credit_amount, installment_commitment, residence_since, age, num_dependents, spend_debit_card, bureau_score
FROM credit_customers
"""
