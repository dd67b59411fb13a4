"""Term-deposit campaign: data-quality quarantine, segment reports and the propensity model.

Numeric fields arrive as text with stray symbols, so every numeric test is a regular-expression
check followed by a cast. Reports are small aggregates over one scan of the customer table.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.scalar import as_number, format_fixed, format_percent, is_letters, is_number
from sparkfolio.functions.stats import chi2_pvalue
from sparkfolio.operators.features import binary_flag, indicator_names, one_hot, one_hot_levels
from sparkfolio.operators.metrics import pr_curve, roc_auc, roc_curve
from sparkfolio.operators.models import assemble, cv_accuracy, gradient_boosting, logistic, random_forest, stratified_folds
from sparkfolio.operators.profile import corr_pairs, distinct_values, value_counts
from sparkfolio.session import new_output_dir, reliable_checkpoint
from sparkfolio.sources.tables import read_table

NUMERIC_COLUMNS = ["age", "annual_income", "balance", "duration", "campaign", "last_contact_day", "previous", "count_txn"]
TEXT_COLUMNS = ["job", "marital", "education", "contact", "gender", "poutcome", "insurance", "housing", "loan", "term_deposit"]
CATEGORY_COLUMNS = ["job", "marital", "education", "contact", "gender", "poutcome"]
YES_NO_COLUMNS = ["insurance", "housing", "loan", "term_deposit"]
SYMBOL_CHECKED = ["contact", "poutcome"]
# Spelling fixes applied before modelling: column -> {wrong: right}.
SPELLING_FIXES = {"job": {"blue collar": "blue-collar"}, "education": {"ter tiary": "tertiary"}}
# Range rules for model rows: income below 8,000,000, at most 30 campaign
# contacts, last contact within 1..400 days, at most 30 previous contacts, positive transaction
# counts and call durations.
INCOME_LIMIT = 8_000_000.0
# Age groups: right-closed decades (10, 20], ..., (90, 100] labelled '10-19' ... '90-99', then '100+'.
AGE_GROUP_WIDTH = 10


def base_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column."""
    return df.dropna(how="any")


def numeric_ok(df: DataFrame) -> F.Column:
    cond = F.lit(True)
    for c in NUMERIC_COLUMNS:
        cond = cond & is_number(c)
    return cond


def symbols_ok(df: DataFrame) -> F.Column:
    cond = F.lit(True)
    for c in SYMBOL_CHECKED:
        cond = cond & is_letters(c)
    return cond


def split_quality(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(base rows, clean rows, quarantined rows with a reason)."""
    base = base_rows(df)
    flagged = base.withColumn(
        "reason", F.when(~numeric_ok(base), F.lit("numeric")).when(~symbols_ok(base), F.lit("symbol"))
    )
    clean = flagged.where(F.col("reason").isNull()).drop("reason")
    bad = flagged.where(F.col("reason").isNotNull())
    return base, clean, bad


def numeric_rows(df: DataFrame) -> DataFrame:
    return base_rows(df).where(numeric_ok(df))


def age_group(age) -> F.Column:
    """'10-19' for ages in (10, 20], ..., '90-99' for (90, 100], '100+' above; NULL at or below 10."""
    lower = (F.ceil(age / AGE_GROUP_WIDTH) - 1) * AGE_GROUP_WIDTH
    label = F.concat(lower.cast("bigint").cast("string"), F.lit("-"), (lower + AGE_GROUP_WIDTH - 1).cast("bigint").cast("string"))
    return F.when(age > 100, F.lit("100+")).when(age > 10, label)


def with_numbers(df: DataFrame) -> DataFrame:
    return df.withColumns({c: as_number(c) for c in NUMERIC_COLUMNS})


def fix_spellings(df: DataFrame) -> DataFrame:
    return df.replace(SPELLING_FIXES["job"], subset=["job"]).replace(SPELLING_FIXES["education"], subset=["education"])


def model_rows(campaign: DataFrame) -> DataFrame:
    """Clean rows within the range rules, spellings fixed, numeric columns as doubles."""
    _, clean, _ = split_quality(campaign)
    rows = with_numbers(clean).where(
        (F.col("annual_income") < INCOME_LIMIT)
        & (F.col("campaign") <= 30)
        & (F.col("last_contact_day") > 0)
        & (F.col("last_contact_day") <= 400)
        & (F.col("previous") <= 30)
        & (F.col("count_txn") > 0)
        & (F.col("duration") > 0)
    )
    return fix_spellings(rows)


def encode_model_rows(rows: DataFrame, levels: dict | None = None) -> tuple[DataFrame, list[str], dict]:
    """Indicators (first sorted level dropped) and 0/1 flags; returns (frame, feature names, levels)."""
    levels = levels or one_hot_levels(rows, CATEGORY_COLUMNS)
    encoded = one_hot(rows, levels, drop_first=True)
    encoded = binary_flag(encoded, YES_NO_COLUMNS, "yes")
    indicator_cols = list(indicator_names(levels))
    features = NUMERIC_COLUMNS + indicator_cols + ["insurance", "housing", "loan"]
    return encoded, features, levels


def chi2_independence(df: DataFrame, cols: list[str], alpha: float = 0.05, correction: bool = True) -> DataFrame:
    """Chi-square test of independence for every pair of categorical columns.

    Cell counts come from one generator-and-aggregate pass. Empty cells are not materialised:
    their contribution is the sum over all cells of the empty-cell term, from the two margins,
    minus the same term over the observed cells.
    """
    cols = sorted(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    structs = F.array(*[
        F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"), F.col(a).cast("string").alias("v1"), F.col(b).cast("string").alias("v2"))
        for a, b in pairs
    ])
    cells = (
        df.select(F.explode(structs).alias("s")).select("s.*")
        .groupBy("var1", "var2", "v1", "v2").agg(F.count(F.lit(1)).cast("double").alias("O"))
    )
    rows_m = cells.groupBy("var1", "var2", "v1").agg(F.sum("O").alias("R"))
    cols_m = cells.groupBy("var1", "var2", "v2").agg(F.sum("O").alias("C"))
    margins = (
        rows_m.groupBy("var1", "var2").agg(F.collect_list("R").alias("rs"), F.sum("R").alias("n"))
        .join(cols_m.groupBy("var1", "var2").agg(F.collect_list("C").alias("cs")), ["var1", "var2"])
        .withColumn("dof", ((F.size("rs") - 1) * (F.size("cs") - 1)).cast("bigint"))
    )
    yates = F.col("dof") == 1 if correction else F.lit(False)

    def term(o, e):
        diff = F.abs(o - e)
        adj = F.when(yates, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
        return adj * adj / e

    empty_all = F.aggregate(
        "rs", F.lit(0.0),
        lambda acc, r: acc + F.aggregate("cs", F.lit(0.0), lambda a2, c: a2 + term(F.lit(0.0), r * c / F.col("n"))),
    )
    observed = (
        cells.join(rows_m, ["var1", "var2", "v1"]).join(cols_m, ["var1", "var2", "v2"])
        .join(margins.select("var1", "var2", "n", "dof"), ["var1", "var2"])
        .withColumn("E", F.col("R") * F.col("C") / F.col("n"))
        .groupBy("var1", "var2").agg(
            F.sum(term(F.col("O"), F.col("E"))).alias("obs_terms"),
            F.sum(term(F.lit(0.0), F.col("E"))).alias("obs_empty_terms"),
        )
    )
    stats = margins.join(observed, ["var1", "var2"]).select(
        "var1", "var2", (F.col("obs_terms") + empty_all - F.col("obs_empty_terms")).alias("statistic"), "dof"
    )
    return stats.withColumn("p_value", chi2_pvalue(F.col("statistic"), F.col("dof").cast("double"))).withColumn(
        "dependent", F.col("p_value") <= alpha
    )


def _campaign(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaign_customers")


# --------------------------------------------------------------------------- jobs


def campaign_symbol_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows with non-numeric text in numeric fields or symbols in contact or poutcome.

    Clean and quarantined rows are written to the shared folder; the quarantine is returned.
    """
    _, clean, bad = split_quality(_campaign(spark, root))
    out = new_output_dir(spark, "campaign_quality")
    clean.write.parquet(f"{out}/clean")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("customer_number", "reason")


def campaign_no_income(spark: SparkSession, root: str) -> DataFrame:
    """Customers with no income (null, zero or text) split by deposit outcome."""
    df = _campaign(spark, root)
    income = as_number("annual_income")
    none = df.where(F.col("annual_income").isNull() | income.isNull() | (income == 0))
    counts = none.groupBy("term_deposit").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    total = F.sum("customers").over(Window.partitionBy(F.lit(1)))
    return counts.select("term_deposit", "customers", (100.0 * F.col("customers") / total).alias("share"))


def campaign_loan_segments(spark: SparkSession, root: str) -> DataFrame:
    """Deposit split for customers without loans, with loans, and insured borrowers."""
    df = _campaign(spark, root)
    base = base_rows(df)
    no_loans = (F.col("housing") == "no") & (F.col("loan") == "no") & is_number("balance")
    numeric = numeric_ok(base)
    tagged = base.select(
        "term_deposit",
        no_loans.alias("no_loans"),
        numeric.alias("numeric"),
        (numeric & ~no_loans).alias("with_loans"),
        (numeric & ~no_loans & (F.col("insurance") == "yes")).alias("insured"),
    )
    seg = F.explode(F.array(
        F.when(F.col("no_loans"), F.lit("no_loans")),
        F.when(F.col("with_loans"), F.lit("with_loans")),
        F.when(F.col("insured"), F.lit("insured_borrowers")),
    ))
    n_numeric = tagged.agg(F.count_if("numeric")).first()[0]
    counts = tagged.select(seg.alias("segment"), "term_deposit").where(F.col("segment").isNotNull()).groupBy(
        "segment", "term_deposit"
    ).agg(F.count(F.lit(1)).alias("customers"))
    size = F.sum("customers").over(Window.partitionBy("segment"))
    return counts.select(
        "segment", "term_deposit", F.col("customers").cast("bigint"),
        F.round(100.0 * F.col("customers") / size, 2).alias("share_of_segment"),
        F.round(F.try_divide(100.0 * size, F.lit(float(n_numeric))), 2).alias("share_of_numeric"),
    )


def campaign_contact_success(spark: SparkSession, root: str) -> DataFrame:
    """Deposit outcome by contact channel: counts, share of each outcome, and conversion rate."""
    rows = numeric_rows(_campaign(spark, root))
    counts = rows.groupBy("contact", "term_deposit").agg(F.count(F.lit(1)).alias("customers"))
    share = F.round(100.0 * F.col("customers") / F.sum("customers").over(Window.partitionBy("term_deposit")), 2)
    conv = F.round(100.0 * F.col("customers") / F.sum("customers").over(Window.partitionBy("contact")), 2)
    return counts.select(
        "contact", "term_deposit", F.col("customers").cast("bigint"), share.alias("column_share"), conv.alias("conversion")
    ).withColumn("column_share_text", format_percent("column_share"))


def _clean_with_age_group(spark: SparkSession, root: str) -> DataFrame:
    _, clean, _ = split_quality(_campaign(spark, root))
    return with_numbers(clean).withColumn("age_group", age_group(F.col("age"))).where(F.col("age_group").isNotNull())


def campaign_age_housing(spark: SparkSession, root: str) -> DataFrame:
    """Home loans by age group: counts and percent within each housing value."""
    rows = _clean_with_age_group(spark, root)
    counts = rows.groupBy("age_group", "housing").agg(F.count(F.lit(1)).alias("customers"))
    pct = F.round(100.0 * F.col("customers") / F.sum("customers").over(Window.partitionBy("housing")), 2)
    return counts.select("age_group", "housing", F.col("customers").cast("bigint"), pct.alias("percent"))


def campaign_income_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean annual income per age group, as a number and as two-decimal text."""
    rows = _clean_with_age_group(spark, root)
    return rows.groupBy("age_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), F.avg("annual_income").alias("mean_income")
    ).withColumn("mean_income_text", format_fixed("mean_income", 2))


def campaign_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Each text column's values (NULL included) with counts, before any cleaning."""
    return distinct_values(_campaign(spark, root), TEXT_COLUMNS)


def campaign_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each job among customers with a job."""
    return value_counts(_campaign(spark, root), "job")


def campaign_outcome_by_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Customers by deposit outcome and number of contacts, below the income limit."""
    _, clean, _ = split_quality(_campaign(spark, root))
    rows = with_numbers(clean).where(F.col("annual_income") < INCOME_LIMIT)
    keyed = rows.select("term_deposit", F.col("campaign").cast("bigint").alias("campaign")).dropna()
    return keyed.groupBy("term_deposit", "campaign").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def campaign_model_features(spark: SparkSession, root: str) -> DataFrame:
    """Model table: clean rows in range, spellings fixed, indicators and 0/1 flags."""
    encoded, features, _ = encode_model_rows(model_rows(_campaign(spark, root)))
    return encoded.select("customer_number", *features, "term_deposit")


def campaign_chi2_tests(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square independence test for every pair of categorical model columns."""
    rows = model_rows(_campaign(spark, root))
    return chi2_independence(rows, CATEGORY_COLUMNS + YES_NO_COLUMNS)


def campaign_numeric_corr(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each pair of numeric model columns and the 0/1 deposit label."""
    rows = binary_flag(model_rows(_campaign(spark, root)), ["term_deposit"], "yes")
    cols = sorted(NUMERIC_COLUMNS + ["term_deposit"])
    return corr_pairs(rows, cols).select("var1", "var2", F.col("corr").alias("coeff"))


def _duration_scores(spark: SparkSession, root: str) -> DataFrame:
    df = _campaign(spark, root)
    return df.where(is_number("duration") & F.col("term_deposit").isin("yes", "no")).select(
        as_number("duration").alias("score"), (F.col("term_deposit") == "yes").cast("int").alias("label")
    )


def deposit_duration_roc(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve of call duration as a deposit score."""
    return roc_curve(_duration_scores(spark, root), "label", "score")


def deposit_duration_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of call duration, ties counting half."""
    return roc_auc(_duration_scores(spark, root), "label", "score")


def deposit_duration_pr(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of call duration at each threshold."""
    return pr_curve(_duration_scores(spark, root), "label", "score")


# --------------------------------------------------------------------------- reference SQL

_NUM_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_BASE_SQL = f"""
WITH base AS (SELECT * FROM campaign_customers WHERE COLUMNS(*) IS NOT NULL),
flag AS (
  SELECT *, (regexp_matches(age, '{_NUM_RE}') AND regexp_matches(annual_income, '{_NUM_RE}')
         AND regexp_matches(balance, '{_NUM_RE}') AND regexp_matches(duration, '{_NUM_RE}')
         AND regexp_matches(campaign, '{_NUM_RE}') AND regexp_matches(last_contact_day, '{_NUM_RE}')
         AND regexp_matches(previous, '{_NUM_RE}') AND regexp_matches(count_txn, '{_NUM_RE}')) AS num_ok,
         (regexp_matches(contact, '^\\p{{L}}+$') AND regexp_matches(poutcome, '^\\p{{L}}+$')) AS sym_ok
  FROM base
), numeric AS (SELECT * FROM flag WHERE num_ok),
clean AS (
  SELECT * REPLACE (trim(age)::DOUBLE AS age, trim(annual_income)::DOUBLE AS annual_income,
                    trim(campaign)::DOUBLE AS campaign),
         CASE WHEN trim(age)::DOUBLE > 100 THEN '100+'
              WHEN trim(age)::DOUBLE > 10 THEN ((ceil(trim(age)::DOUBLE / 10) - 1) * 10)::BIGINT || '-' || ((ceil(trim(age)::DOUBLE / 10) - 1) * 10 + 9)::BIGINT END AS age_group
  FROM flag WHERE num_ok AND sym_ok
)
"""

CAMPAIGN_SYMBOL_QUARANTINE_SQL = _BASE_SQL + """
SELECT customer_number, CASE WHEN NOT num_ok THEN 'numeric' ELSE 'symbol' END AS reason FROM flag WHERE NOT (num_ok AND sym_ok)
"""

CAMPAIGN_NO_INCOME_SQL = f"""
WITH n AS (SELECT term_deposit FROM campaign_customers
           WHERE annual_income IS NULL OR NOT regexp_matches(annual_income, '{_NUM_RE}') OR trim(annual_income)::DOUBLE = 0)
SELECT term_deposit, count(*)::BIGINT AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS share FROM n GROUP BY ALL
"""

CAMPAIGN_LOAN_SEGMENTS_SQL = _BASE_SQL + f"""
, tagged AS (
  SELECT term_deposit, insurance, num_ok,
         housing = 'no' AND loan = 'no' AND regexp_matches(balance, '{_NUM_RE}') AS no_loans FROM flag
), segs AS (
  SELECT 'no_loans' AS segment, term_deposit FROM tagged WHERE no_loans
  UNION ALL SELECT 'with_loans', term_deposit FROM tagged WHERE num_ok AND NOT no_loans
  UNION ALL SELECT 'insured_borrowers', term_deposit FROM tagged WHERE num_ok AND NOT no_loans AND insurance = 'yes'
)
, c AS (SELECT segment, term_deposit, count(*) AS customers FROM segs GROUP BY ALL),
nn AS (SELECT count(*) AS n FROM numeric)
SELECT segment, term_deposit, customers::BIGINT AS customers,
       round(100.0 * customers / sum(customers) OVER (PARTITION BY segment), 2) AS share_of_segment,
       round(100.0 * sum(customers) OVER (PARTITION BY segment) / nn.n, 2) AS share_of_numeric
FROM c, nn
"""

CAMPAIGN_CONTACT_SUCCESS_SQL = _BASE_SQL + """
, c AS (SELECT contact, term_deposit, count(*) AS customers FROM numeric GROUP BY ALL)
SELECT contact, term_deposit, customers::BIGINT AS customers,
       round(100.0 * customers / sum(customers) OVER (PARTITION BY term_deposit), 2) AS column_share,
       round(100.0 * customers / sum(customers) OVER (PARTITION BY contact), 2) AS conversion,
       printf('%.2f', round(100.0 * customers / sum(customers) OVER (PARTITION BY term_deposit), 2)) || '%' AS column_share_text
FROM c
"""

CAMPAIGN_AGE_HOUSING_SQL = _BASE_SQL + """
, c AS (SELECT age_group, housing, count(*) AS customers FROM clean WHERE age_group IS NOT NULL GROUP BY ALL)
SELECT age_group, housing, customers::BIGINT AS customers,
       round(100.0 * customers / sum(customers) OVER (PARTITION BY housing), 2) AS percent FROM c
"""

CAMPAIGN_INCOME_BY_AGE_SQL = _BASE_SQL + """
SELECT age_group, count(*)::BIGINT AS customers, avg(annual_income) AS mean_income,
       printf('%.2f', avg(annual_income)) AS mean_income_text
FROM clean WHERE age_group IS NOT NULL GROUP BY ALL
"""

CAMPAIGN_DISTINCT_VALUES_SQL = """
SELECT 'job' AS "column", job AS value, count(*)::BIGINT AS count FROM campaign_customers GROUP BY job
UNION ALL SELECT 'marital' AS "column", marital AS value, count(*)::BIGINT AS count FROM campaign_customers GROUP BY marital
UNION ALL SELECT 'education' AS "column", education AS value, count(*)::BIGINT AS count FROM campaign_customers GROUP BY education
UNION ALL SELECT 'contact' AS "column", contact AS value, count(*)::BIGINT AS count FROM campaign_customers GROUP BY contact
UNION ALL SELECT 'gender' AS "column", gender AS value, count(*)::BIGINT AS count FROM campaign_customers GROUP BY gender
UNION ALL SELECT 'poutcome' AS "column", poutcome AS value, count(*)::BIGINT AS count FROM campaign_customers GROUP BY poutcome
UNION ALL SELECT 'insurance' AS "column", insurance AS value, count(*)::BIGINT AS count FROM campaign_customers GROUP BY insurance
UNION ALL SELECT 'housing' AS "column", housing AS value, count(*)::BIGINT AS count FROM campaign_customers GROUP BY housing
UNION ALL SELECT 'loan' AS "column", loan AS value, count(*)::BIGINT AS count FROM campaign_customers GROUP BY loan
UNION ALL SELECT 'term_deposit' AS "column", term_deposit AS value, count(*)::BIGINT AS count FROM campaign_customers GROUP BY term_deposit
"""

CAMPAIGN_VALUE_COUNTS_SQL = """
SELECT job, count(*)::BIGINT AS count, count(*) / sum(count(*)) OVER () AS share
FROM campaign_customers WHERE job IS NOT NULL GROUP BY ALL
"""

CAMPAIGN_OUTCOME_BY_CONTACTS_SQL = _BASE_SQL + """
SELECT term_deposit, trunc(campaign)::BIGINT AS campaign, count(*)::BIGINT AS count
FROM clean WHERE annual_income < 8000000 AND term_deposit IS NOT NULL GROUP BY ALL
"""

_DURATION_SQL = f"""
WITH s AS (
  SELECT trim(duration)::DOUBLE AS score, (term_deposit = 'yes')::INT AS label FROM campaign_customers
  WHERE regexp_matches(duration, '{_NUM_RE}') AND term_deposit IN ('yes', 'no')
), per AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM s GROUP BY score),
cum AS (
  SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM per
)
"""

DEPOSIT_DURATION_ROC_SQL = _DURATION_SQL + """
SELECT score AS threshold, fp / nullif(N, 0) AS fpr, tp / nullif(P, 0) AS tpr FROM cum
UNION ALL SELECT 'inf'::DOUBLE, CASE WHEN (SELECT sum(neg) FROM per) > 0 THEN 0.0 END,
                 CASE WHEN (SELECT sum(pos) FROM per) > 0 THEN 0.0 END
"""

DEPOSIT_DURATION_PR_SQL = _DURATION_SQL + """
SELECT score AS threshold, tp / (tp + fp) AS precision, tp / nullif(P, 0) AS recall FROM cum
"""

DEPOSIT_DURATION_AUC_SQL = _DURATION_SQL + """
SELECT sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos + 0.5 * pos)) / (sum(pos) * sum(neg)) END AS auc
FROM cum
"""


# --------------------------------------------------------------------------- propensity model

HOLDOUT_MODULUS = 5


def deposit_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Whole deposit job: quality split, range rules and spelling fixes, association reports,
    five-fold comparison of three classifiers, and holdout scores from the best one.

    The quarantine, chi-square tests, correlations and cross-validation scores are written to
    the shared output folder.
    """
    raw = _campaign(spark, root)
    out = new_output_dir(spark, "deposit_propensity")
    _, clean, bad = split_quality(raw)
    bad.write.parquet(f"{out}/quarantine")
    rows = model_rows(raw)
    chi2_independence(rows, CATEGORY_COLUMNS + YES_NO_COLUMNS).write.parquet(f"{out}/chi2_tests")
    flags = binary_flag(rows, ["term_deposit"], "yes")
    corr_pairs(flags, sorted(NUMERIC_COLUMNS + ["term_deposit"])).write.parquet(f"{out}/correlations")
    encoded, features, _ = encode_model_rows(rows)
    data = assemble(encoded, features).withColumn("label", F.col("term_deposit").cast("double"))
    data = data.withColumn("holdout", F.pmod(F.col("customer_number"), F.lit(HOLDOUT_MODULUS)) == 0)
    train = reliable_checkpoint(stratified_folds(data.where(~F.col("holdout")), "label", "customer_number"))
    hold = data.where(F.col("holdout"))
    n_train = train.count()
    families = {
        "logistic_regression": lambda: logistic(n_train),
        "random_forest": lambda: random_forest(100),
        "gradient_boosting": gradient_boosting,
    }

    def runner(make):
        def run(tr, te):
            model = make().setLabelCol("label").setFeaturesCol("features").fit(tr)
            return model.transform(te).withColumn("predicted", F.col("prediction"))
        return run

    scores = []
    for name, make in families.items():
        folds = cv_accuracy(runner(make), train, "label", 5)
        scores.append((name, sum(folds) / len(folds)))
    spark.createDataFrame(scores, "model string, cv_accuracy double").write.parquet(f"{out}/cv_scores")
    best = max(scores, key=lambda s: s[1])[0]
    model = families[best]().setLabelCol("label").setFeaturesCol("features").fit(train)
    scored = model.transform(hold).withColumn("probability", vector_to_array("probability")[1])
    result = scored.select(
        "customer_number", F.lit(best).alias("model"), F.col("term_deposit").cast("int").alias("actual"),
        (F.col("probability") >= 0.5).cast("int").alias("predicted"), "probability",
    )
    result.write.parquet(f"{out}/predictions")
    return spark.read.schema(result.schema).parquet(f"{out}/predictions")
