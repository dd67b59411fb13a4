"""Loan approval: profiling, cleaning and encoding, a rule baseline, and the classifier jobs.

Cleaning keeps the published order of steps: repeats removed, rows missing key fields dropped,
two fields filled with their mode, outliers trimmed with fences taken from the deduplicated input
before any cleaning, and '3+' dependents read as 4. Fitted state (fences, modes, levels, scaling
constants) is a handful of numbers folded into the plan as literals.
"""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions.scalar import digits_as_number
from sparkfolio.operators.clean import iqr_fences, mode_values
from sparkfolio.operators.features import (
    bin_by_edges,
    equal_width_edges,
    label_encode,
    one_hot_levels,
    standard_scale,
    standard_scale_fit,
)
from sparkfolio.operators.forest_search import read_forest, setting_accuracies
from sparkfolio.operators.kernel_svm import search_support_vectors
from sparkfolio.operators.metrics import classification_report, confusion_matrix
from sparkfolio.operators.models import (
    KnnSpec,
    assemble,
    cv_accuracy,
    decision_tree,
    gradient_boosting,
    knn_predict,
    linear_svc,
    logistic,
    random_forest,
    samme_stumps,
    stratified_folds,
)
from sparkfolio.operators.profile import describe_categorical, describe_numeric, long_values, shape_stats
from sparkfolio.operators.ranking import with_positions
from sparkfolio.session import new_output_dir, reliable_checkpoint, shared_dir
from sparkfolio.sources.store import save_model
from sparkfolio.sources.tables import read_table

NUMERIC_COLUMNS = ["applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term", "credit_history"]
TEXT_COLUMNS = ["loan_id", "gender", "married", "dependents", "education", "self_employed", "property_area", "loan_status"]
REQUIRED = ["gender", "married", "dependents", "loan_amount", "loan_amount_term"]
MODE_FILLED = ["self_employed", "credit_history"]
TRIMMED = ["applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term"]
ENCODED = ["gender", "married", "education", "self_employed", "property_area", "loan_status"]
# Dependents are written '0', '1', '2' or '3+'; '3+' is read as 4.
DEPENDENTS_FIX = {"3+": "4"}
CLEAN_COLUMNS = [
    "loan_id", "gender", "married", "dependents", "education", "self_employed", "applicant_income",
    "coapplicant_income", "loan_amount", "loan_amount_term", "credit_history", "property_area", "loan_status",
]
FEATURES = [c for c in CLEAN_COLUMNS if c not in ("loan_id", "loan_status")]
SCALED = ["applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term"]
HOLDOUT_MODULUS = 5


def _loans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loan_applications")


def clean_applications(raw: DataFrame) -> DataFrame:
    """Cleaned rows with text categories still as text (see the module docstring for the steps)."""
    dedup = raw.distinct()
    fences = iqr_fences(dedup, TRIMMED)
    kept = dedup.dropna(subset=REQUIRED)
    modes = mode_values(kept, MODE_FILLED)
    kept = kept.fillna({c: v for c, v in modes.items() if v is not None})
    for c, (lo, hi) in fences.items():
        kept = kept.where(F.col(c).isNull() | F.col(c).between(lo, hi))
    return kept.replace(DEPENDENTS_FIX, subset=["dependents"])


def encode_applications(cleaned: DataFrame) -> DataFrame:
    """Categories as codes 0..k-1 in text order of the cleaned values; dependents as an integer."""
    coded = label_encode(cleaned, ENCODED).withColumn("dependents", F.col("dependents").cast("int"))
    return coded.select(*CLEAN_COLUMNS)


def is_holdout(loan_id="loan_id") -> F.Column:
    return F.pmod(digits_as_number(loan_id), F.lit(HOLDOUT_MODULUS)) == 0


def credit_rule(df: DataFrame) -> DataFrame:
    """Deduplicated applications with the rule prediction: 'Y' when credit history is 1."""
    return df.distinct().select(
        F.col("loan_status").alias("actual"),
        F.when(F.col("credit_history") == 1, F.lit("Y")).otherwise(F.lit("N")).alias("predicted"),
    )


# --------------------------------------------------------------------------- jobs


def loan_clean_features(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, encoded applications written as delimited text with a header, read back."""
    coded = encode_applications(clean_applications(_loans(spark, root)))
    out = new_output_dir(spark, "loan_clean_features")
    coded.write.option("header", True).csv(out)
    return spark.read.option("header", True).schema(coded.schema).csv(out)


def loan_describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column."""
    return describe_numeric(_loans(spark, root), NUMERIC_COLUMNS)


def loan_describe_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Non-null count, distinct values, top value and its frequency of each text column."""
    return describe_categorical(_loans(spark, root), TEXT_COLUMNS)


def loan_shape_stats(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of each numeric column."""
    return shape_stats(_loans(spark, root), NUMERIC_COLUMNS)


def loan_zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Values three or more population standard deviations from their column mean."""
    df = _loans(spark, root)
    cols = TRIMMED
    row = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    long = long_values(df, cols, ids=["loan_id"]).where(F.col("value").isNotNull())
    mean = F.element_at(F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(row[f"m_{c}"]))]), F.col("column"))
    std = F.element_at(F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(row[f"s_{c}"]))]), F.col("column"))
    z = F.try_divide(F.col("value") - mean, F.when(std > 0, std))
    return long.select("loan_id", "column", "value", z.alias("z")).where(F.abs(F.col("z")) >= 3)


def loan_income_bins(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned applicant income in one of five equal-width, right-closed bins."""
    cleaned = clean_applications(_loans(spark, root))
    lo, hi = cleaned.agg(F.min("applicant_income"), F.max("applicant_income")).first()
    edges = equal_width_edges(lo, hi, 5)
    b = bin_by_edges(F.col("applicant_income"), edges)
    low = F.element_at(F.array(*[F.lit(e) for e in edges[:-1]]), b + 1)
    high = F.element_at(F.array(*[F.lit(e) for e in edges[1:]]), b + 1)
    return cleaned.select("loan_id", "applicant_income", b.cast("int").alias("bin"), low.alias("bin_low"), high.alias("bin_high"))


def loan_income_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of applicant income on a grid, per loan status (Scott's bandwidth).

    Values are counted per (status, value) first; each distinct value then contributes to every
    grid point through a generator feeding a partial aggregate, so no pair table is materialised.
    """
    df = _loans(spark, root).where(F.col("loan_status").isin("Y", "N"))
    params = df.groupBy("loan_status").agg(
        F.count("applicant_income").alias("n"), F.stddev_samp("applicant_income").alias("sd"),
        F.min("applicant_income").alias("lo"), F.max("applicant_income").alias("hi"),
    ).collect()
    spec = {}
    for r in params:
        if not r["n"] or not r["sd"]:
            continue
        h = r["sd"] * r["n"] ** (-0.2)
        spec[r["loan_status"]] = (r["n"], h, r["lo"] - 3 * h, r["hi"] + 3 * h)

    def lit_map(i):
        return F.create_map(*[x for s, v in spec.items() for x in (F.lit(s), F.lit(float(v[i])))])

    n, h, start, stop = (F.element_at(lit_map(i), F.col("loan_status")) for i in range(4))
    counted = df.where(F.col("loan_status").isin(list(spec))).groupBy("loan_status", "applicant_income").agg(
        F.count(F.lit(1)).alias("w")
    )
    x = start + F.col("point") * (stop - start) / F.lit(float(points - 1))
    kernel = F.col("w") * F.exp(-((x - F.col("applicant_income")) ** 2) / (2 * h * h))
    spread = counted.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    dens = spread.groupBy("loan_status", "point").agg(F.sum(kernel).alias("__k"))
    return dens.select(
        "loan_status", F.col("point").cast("int").alias("point"), x.alias("x"),
        (F.col("__k") / (n * h * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def loan_rule_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix of the credit-history rule, all four cells."""
    return confusion_matrix(credit_rule(_loans(spark, root)), "actual", "predicted", ["N", "Y"])


def loan_rule_baseline_report(spark: SparkSession, root: str) -> DataFrame:
    """Classification report of the credit-history rule."""
    return classification_report(credit_rule(_loans(spark, root)), "actual", "predicted", ["N", "Y"])


# --------------------------------------------------------------------------- reference SQL

_CLEAN_SQL = """
WITH dedup AS (SELECT DISTINCT * FROM loan_applications),
fences AS (
  SELECT quantile_cont(applicant_income, 0.25) a1, quantile_cont(applicant_income, 0.75) a3,
         quantile_cont(coapplicant_income, 0.25) c1, quantile_cont(coapplicant_income, 0.75) c3,
         quantile_cont(loan_amount, 0.25) l1, quantile_cont(loan_amount, 0.75) l3,
         quantile_cont(loan_amount_term, 0.25) t1, quantile_cont(loan_amount_term, 0.75) t3
  FROM dedup
), kept AS (
  SELECT * FROM dedup WHERE gender IS NOT NULL AND married IS NOT NULL AND dependents IS NOT NULL
    AND loan_amount IS NOT NULL AND loan_amount_term IS NOT NULL
), modes AS (
  SELECT (SELECT self_employed FROM kept WHERE self_employed IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS se,
         (SELECT credit_history FROM kept WHERE credit_history IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS ch
), cleaned AS (
  SELECT k.* REPLACE (coalesce(k.self_employed, m.se) AS self_employed, coalesce(k.credit_history, m.ch) AS credit_history,
                      CASE WHEN k.dependents = '3+' THEN '4' ELSE k.dependents END AS dependents)
  FROM kept k, modes m, fences f
  WHERE k.applicant_income BETWEEN f.a1 - 1.5 * (f.a3 - f.a1) AND f.a3 + 1.5 * (f.a3 - f.a1)
    AND k.coapplicant_income BETWEEN f.c1 - 1.5 * (f.c3 - f.c1) AND f.c3 + 1.5 * (f.c3 - f.c1)
    AND k.loan_amount BETWEEN f.l1 - 1.5 * (f.l3 - f.l1) AND f.l3 + 1.5 * (f.l3 - f.l1)
    AND k.loan_amount_term BETWEEN f.t1 - 1.5 * (f.t3 - f.t1) AND f.t3 + 1.5 * (f.t3 - f.t1)
)
"""

LOAN_CLEAN_FEATURES_SQL = _CLEAN_SQL + """
SELECT loan_id, (dense_rank() OVER (ORDER BY gender) - 1)::INT AS gender, (dense_rank() OVER (ORDER BY married) - 1)::INT AS married,
       dependents::INT AS dependents, (dense_rank() OVER (ORDER BY education) - 1)::INT AS education,
       (dense_rank() OVER (ORDER BY self_employed) - 1)::INT AS self_employed, applicant_income, coapplicant_income,
       loan_amount, loan_amount_term, credit_history, (dense_rank() OVER (ORDER BY property_area) - 1)::INT AS property_area,
       (dense_rank() OVER (ORDER BY loan_status) - 1)::INT AS loan_status
FROM cleaned
"""

LOAN_INCOME_BINS_SQL = _CLEAN_SQL + """
, b AS (SELECT min(applicant_income) lo, max(applicant_income) hi FROM cleaned),
e AS (SELECT i, CASE WHEN i = 0 THEN lo - 0.001 * (hi - lo) ELSE lo + i * (hi - lo) / 5 END AS edge FROM b, range(0, 6) t(i))
SELECT c.loan_id, c.applicant_income, lo.i::INT AS bin, lo.edge AS bin_low, up.edge AS bin_high
FROM cleaned c JOIN e lo ON c.applicant_income > lo.edge JOIN e up ON up.i = lo.i + 1 AND c.applicant_income <= up.edge
"""

LOAN_DESCRIBE_NUMERIC_SQL = "\nUNION ALL".join(
    f"""
SELECT '{c}' AS "column", count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c}) AS max
FROM loan_applications"""
    for c in NUMERIC_COLUMNS
)

LOAN_DESCRIBE_CATEGORICAL_SQL = "\nUNION ALL".join(
    f"""
SELECT '{c}' AS "column", count({c})::BIGINT AS count, count(DISTINCT {c})::BIGINT AS distinct,
       (SELECT {c} FROM loan_applications WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top,
       (SELECT count(*) FROM loan_applications WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1)::BIGINT AS freq
FROM loan_applications"""
    for c in TEXT_COLUMNS
)

LOAN_SHAPE_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c})::BIGINT AS n, skewness({c}) AS skewness, kurtosis({c}) AS kurtosis FROM loan_applications"""
    for c in NUMERIC_COLUMNS
)

LOAN_ZSCORE_OUTLIERS_SQL = """
WITH long AS (
  UNPIVOT (SELECT loan_id, applicant_income, coapplicant_income, loan_amount, loan_amount_term FROM loan_applications)
  ON applicant_income, coapplicant_income, loan_amount, loan_amount_term INTO NAME "column" VALUE value
), z AS (
  SELECT loan_id, "column", value,
         (value - avg(value) OVER (PARTITION BY "column")) / nullif(stddev_pop(value) OVER (PARTITION BY "column"), 0) AS z
  FROM long
)
SELECT * FROM z WHERE abs(z) >= 3
"""

_RULE_SQL = """
WITH r AS (SELECT loan_status AS actual, CASE WHEN credit_history = 1 THEN 'Y' ELSE 'N' END AS predicted
           FROM (SELECT DISTINCT * FROM loan_applications)),
grid AS (SELECT a.v AS actual, p.v AS predicted FROM (VALUES ('N'), ('Y')) a(v), (VALUES ('N'), ('Y')) p(v)),
cm AS (SELECT g.actual, g.predicted, count(r.actual)::BIGINT AS count FROM grid g LEFT JOIN r USING (actual, predicted) GROUP BY ALL)
"""

LOAN_RULE_CONFUSION_SQL = _RULE_SQL + "SELECT * FROM cm"

LOAN_RULE_BASELINE_REPORT_SQL = _RULE_SQL + """
, pc AS (
  SELECT a.actual AS label, sum(count) FILTER (WHERE actual = predicted) AS tp, sum(count) AS support,
         (SELECT sum(count) FROM cm c2 WHERE c2.predicted = a.actual) AS pn
  FROM cm a GROUP BY a.actual
), m AS (
  SELECT label, CASE WHEN pn > 0 THEN tp / pn ELSE 0 END AS precision, CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall,
         support, tp FROM pc
), f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m)
SELECT label, precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT 'micro avg', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support), sum(support)::BIGINT FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM f
"""


# --------------------------------------------------------------------------- model jobs

LABEL = "loan_status"
GRID = ("applicant_income", "loan_amount")
FOREST = {"trees": 270, "max_depth": 5, "min_leaf": 5}
# Random-search space for the forest (square-root feature sampling throughout).
SEARCH_SPACE = {
    "trees": list(range(10, 1000, 10)),
    "max_depth": [None, 3, 5, 10, 20, 30],
    "min_split": [2, 5, 20, 50, 100],
    "min_leaf": [1, 2, 5, 10],
}
SEARCH_DRAWS = 20
SEARCH_SEED = 42
MODEL_ROOT = "models/loan_approval"


def model_frame(spark: SparkSession, root: str):
    """(encoded rows with ``holdout`` flag and standardised amounts, scaling constants)."""
    coded = encode_applications(clean_applications(_loans(spark, root))).withColumn("holdout", is_holdout())
    params = standard_scale_fit(coded.where(~F.col("holdout")), SCALED)
    return standard_scale(coded, params), params


def _status(code) -> F.Column:
    return F.when(code == 1, F.lit("Y")).when(code == 0, F.lit("N"))


def _knn_spec() -> KnnSpec:
    return KnnSpec(features=FEATURES, grid=GRID, key="loan_id", label=LABEL, k=3, codes=[c for c in FEATURES if c not in SCALED])


def _knn_job(spark: SparkSession, root: str, exact: bool) -> DataFrame:
    scaled, _ = model_frame(spark, root)
    train, hold = scaled.where(~F.col("holdout")), scaled.where(F.col("holdout"))
    pred = knn_predict(train, hold, _knn_spec(), exact=exact)
    return hold.join(pred, "loan_id", "left").select(
        "loan_id", _status(F.col(LABEL)).alias("actual"), _status(F.col("predicted")).alias("predicted")
    )


def loan_knn_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Exact three-nearest-neighbour vote for each holdout application."""
    return _knn_job(spark, root, exact=True)


def loan_knn_approx(spark: SparkSession, root: str) -> DataFrame:
    """Three-nearest-neighbour vote over the candidates of one grid ring (widened only when short)."""
    return _knn_job(spark, root, exact=False)


def loan_boosted_stumps(spark: SparkSession, root: str) -> DataFrame:
    """Per boosting round: the stump's weighted error and the ensemble's holdout accuracy."""
    scaled, _ = model_frame(spark, root)
    data = assemble(scaled, FEATURES).withColumn(LABEL, F.col(LABEL).cast("double"))
    history = samme_stumps(data.where(~F.col("holdout")), data.where(F.col("holdout")), LABEL, rounds=40)
    return spark.createDataFrame(
        [(h["round"], h["stump_error"], h["holdout_accuracy"]) for h in history],
        "round int, stump_error double, holdout_accuracy double",
    )


def _family_fitters(n_train: int) -> dict:
    """family -> fit_predict(train, test) giving ``predicted`` as a label code."""

    def mllib(est):
        def run(tr, te):
            model = est.setLabelCol(LABEL).setFeaturesCol("features").fit(tr)
            return model.transform(te).withColumn("predicted", F.col("prediction"))
        return run

    def knn(tr, te):
        pred = knn_predict(tr, te, _knn_spec(), exact=True)
        return te.join(pred, "loan_id").withColumn("predicted", F.col("predicted").cast("double"))

    def stumps(tr, te):
        hist = samme_stumps(tr, te, LABEL, rounds=40, track_rounds=False)
        return hist[-1]["predictions"] if hist else te.withColumn("predicted", F.lit(0.0))

    return {
        "logistic_regression": mllib(logistic(n_train)),
        "linear_svc": mllib(linear_svc(n_train)),
        "decision_tree": mllib(decision_tree()),
        "random_forest": mllib(random_forest(100)),
        "gradient_boosting": mllib(gradient_boosting()),
        "knn_3": knn,
        "boosted_stumps": stumps,
    }


def _prepared(spark: SparkSession, root: str):
    scaled, params = model_frame(spark, root)
    data = assemble(scaled, FEATURES).withColumn(LABEL, F.col(LABEL).cast("double"))
    train = reliable_checkpoint(stratified_folds(data.where(~F.col("holdout")), LABEL, "loan_id"))
    hold = reliable_checkpoint(data.where(F.col("holdout")))
    return train, hold, params


def _accuracy(pred: DataFrame) -> float:
    return pred.agg(F.avg((F.col("predicted") == F.col(LABEL)).cast("double"))).first()[0] or 0.0


def loan_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold accuracy (mean and deviation), train and holdout accuracy of seven families."""
    train, hold, _ = _prepared(spark, root)
    n_train = train.count()
    def evaluate(item):
        family, run = item
        folds = cv_accuracy(run, train, LABEL, 5)
        mean = sum(folds) / len(folds)
        sd = math.sqrt(sum((a - mean) ** 2 for a in folds) / (len(folds) - 1))
        return (family, mean, sd, _accuracy(run(train, train)), _accuracy(run(train, hold)))

    with ThreadPoolExecutor(max_workers=2) as pool:
        rows = list(pool.map(evaluate, _family_fitters(n_train).items()))
    return spark.createDataFrame(rows, "family string, cv_accuracy double, cv_std double, train_accuracy double, holdout_accuracy double")


def loan_cv_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five folds of the training applications: consecutive fifths of each loan status by loan id."""
    train = encode_applications(clean_applications(_loans(spark, root))).where(~is_holdout()).select("loan_id", LABEL)
    placed = with_positions(train, LABEL, ["loan_id"])
    return placed.select("loan_id", LABEL, F.floor(F.col("position") * 5 / F.col("group_size")).cast("int").alias("fold"))


LOAN_CV_FOLDS_SQL = f"""
WITH clean AS ({LOAN_CLEAN_FEATURES_SQL}), train AS (
    SELECT loan_id, loan_status FROM clean WHERE CAST(regexp_replace(loan_id, '[^0-9]', '', 'g') AS BIGINT) % 5 <> 0
)
SELECT loan_id, loan_status,
    CAST(floor(5 * (row_number() OVER (PARTITION BY loan_status ORDER BY loan_id) - 1) / count(*) OVER (PARTITION BY loan_status)) AS INT) AS fold
FROM train
"""


SVM_COSTS = [0.25, 0.5, 0.75, 1.0]


def loan_svm_search(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold accuracy of linear and radial support-vector classifiers at four costs; the best (ties: linear, smaller cost) is flagged."""
    scaled, _ = model_frame(spark, root)
    train = scaled.where(~F.col("holdout")).withColumn(LABEL, F.col(LABEL).cast("double"))
    folds = loan_cv_folds(spark, root).select("loan_id", "fold").distinct()
    found = search_support_vectors(train.join(folds, "loan_id"), FEATURES, LABEL, SVM_COSTS)
    best = max(found, key=lambda row: row[2])  # the first of equals
    return spark.createDataFrame([(*row, row is best) for row in found], "kernel string, c double, cv_accuracy double, best boolean")


def search_draws(n: int = SEARCH_DRAWS, seed: int = SEARCH_SEED) -> list[dict]:
    """``n`` distinct seeded draws from the forest search space."""
    rng = random.Random(seed)
    seen, draws = set(), []
    while len(draws) < n:
        d = {k: rng.choice(v) for k, v in SEARCH_SPACE.items()}
        key = tuple(d.values())
        if key not in seen:
            seen.add(key)
            draws.append(d)
    return draws


def random_search(train: DataFrame, draws: list[dict]) -> list[tuple]:
    """Five-fold accuracy of each forest setting; one forest for each fold and leaf minimum answers all draws with it."""
    spark = train.sparkSession
    out = new_output_dir(spark, "forest_search")
    jobs = [(leaf, fold) for leaf in sorted({d["min_leaf"] for d in draws}) for fold in range(5)]

    def score(job):
        leaf, fold = job
        own = [(i, (d["trees"], d["max_depth"], d["min_split"])) for i, d in enumerate(draws) if d["min_leaf"] == leaf]
        depths = [s[1] for _, s in own]
        rf = random_forest(max(s[0] for _, s in own), None if None in depths else max(depths), leaf).setLabelCol(LABEL).setFeaturesCol("features")
        forest = read_forest(spark, rf.fit(train.where(F.col("fold") != fold)), f"{out}/leaf-{leaf}-fold-{fold}")
        accuracies = setting_accuracies(forest, train.where(F.col("fold") == fold), LABEL, [s for _, s in own])
        return {i: a for (i, _), a in zip(own, accuracies)}

    with ThreadPoolExecutor(max_workers=4) as pool:
        scored = list(pool.map(score, jobs))
    mean = lambda i: float(sum(found[i] for found in scored if i in found) / 5)
    return [(i + 1, d["trees"], -1 if d["max_depth"] is None else d["max_depth"], d["min_split"], d["min_leaf"], mean(i)) for i, d in enumerate(draws)]


def loan_random_search(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold accuracy of 20 seeded forest settings; the best (ties: first draw) is flagged.

    ``max_depth`` -1 stands for unlimited depth (MLlib's deepest tree, 30 levels).
    """
    train, _, _ = _prepared(spark, root)
    rows = random_search(train, search_draws())
    best = max(rows, key=lambda r: (r[5], -r[0]))[0]
    return spark.createDataFrame(
        [r + (r[0] == best,) for r in rows],
        "draw int, trees int, max_depth int, min_split int, min_leaf int, cv_accuracy double, is_best boolean",
    )


def approval_pipeline(train_raw: DataFrame, levels: dict, params: dict, modes: dict) -> Pipeline:
    """Raw application -> mode fill, '3+' fix, category codes, standardised amounts -> forest."""
    def code(c, fill=None):
        src = f"coalesce({c}, '{fill}')" if fill is not None else c
        return "CASE " + " ".join(f"WHEN {src} = '{v}' THEN {i}" for i, v in enumerate(levels[c])) + " END"

    exprs = [f"{code(c)} AS {c}_c" for c in ["gender", "married", "education", "property_area"]]
    exprs.append(f"{code('self_employed', modes.get('self_employed'))} AS self_employed_c")
    exprs.append("CAST(CASE WHEN dependents = '3+' THEN '4' ELSE dependents END AS INT) AS dependents_c")
    exprs.append(f"coalesce(credit_history, {float(modes.get('credit_history') or 0.0)}) AS credit_history_c")
    for c in SCALED:
        m, s = params[c]
        exprs.append(f"(({c} - {m!r}) / {s!r}) AS {c}_z" if s else f"0.0 AS {c}_z")
    prep = SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")
    cols = ["gender_c", "married_c", "dependents_c", "education_c", "self_employed_c", "applicant_income_z",
            "coapplicant_income_z", "loan_amount_z", "loan_amount_term_z", "credit_history_c", "property_area_c"]
    vec = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    rf = random_forest(FOREST["trees"], FOREST["max_depth"], FOREST["min_leaf"]).setLabelCol("label").setFeaturesCol("features")
    return Pipeline(stages=[prep, vec, rf])


def fit_approval_model(spark: SparkSession, root: str):
    """Fit the final forest pipeline on cleaned training rows; returns (model, saved path, cleaned rows)."""
    raw = _loans(spark, root)
    cleaned = clean_applications(raw).withColumn("holdout", is_holdout())
    kept = raw.distinct().dropna(subset=REQUIRED)
    modes = mode_values(kept, MODE_FILLED)
    train = cleaned.where(~F.col("holdout"))
    levels = one_hot_levels(cleaned, ENCODED)
    params = standard_scale_fit(train, SCALED)
    pipe = approval_pipeline(train, levels, params, modes)
    y_levels = levels["loan_status"]
    model = pipe.fit(train.withColumn("label", F.array_position(F.array(*[F.lit(v) for v in y_levels]), F.col("loan_status")).cast("double") - 1))
    path = save_model(spark, model, f"{shared_dir(spark)}/{MODEL_ROOT}")
    return model, path, cleaned


def score_applications(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    p = vector_to_array("probability")[1]
    return scored.withColumn("probability_y", p).withColumn(
        "predicted", F.when(F.col("probability_y") >= 0.5, F.lit("Y")).otherwise(F.lit("N"))
    )


def loan_approval(spark: SparkSession, root: str, with_reports: bool = True) -> DataFrame:
    """Whole loan job: family comparison and forest search reports, then the final forest fitted,
    saved in a numbered version folder, and holdout rows scored by the reloaded model."""
    if with_reports:
        out = new_output_dir(spark, "loan_approval")
        reports = {"model_comparison": loan_model_comparison, "random_search": loan_random_search}
        with ThreadPoolExecutor(max_workers=2) as pool:
            list(pool.map(lambda name: reports[name](spark, root).write.parquet(f"{out}/{name}"), reports))
    _, path, cleaned = fit_approval_model(spark, root)
    reloaded = PipelineModel.load(path)
    hold = cleaned.where(F.col("holdout")).drop("holdout")
    return score_applications(reloaded, hold).select(
        "loan_id", F.col("loan_status").alias("actual"), "predicted", "probability_y"
    )


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score raw requests; one with a missing required field is rejected without a prediction."""
    ok = F.lit(True)
    for c in REQUIRED + ["education", "property_area", "applicant_income", "coapplicant_income"]:
        ok = ok & F.col(c).isNotNull()
    flagged = requests.withColumn("__ok", ok)
    scored = score_applications(model, flagged.where("__ok")).select(
        "loan_id", F.lit("ok").alias("status"), "predicted", "probability_y"
    )
    rejected = flagged.where(~F.col("__ok")).select(
        "loan_id", F.lit("rejected input").alias("status"), F.lit(None).cast("string").alias("predicted"),
        F.lit(None).cast("double").alias("probability_y"),
    )
    return scored.unionByName(rejected)
