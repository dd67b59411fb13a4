"""Product ratings: summaries, popularity, sampling, baselines, item-KNN recommendation, SVD factors.

The rating set collapses exact repeats and re-ratings to one row per (user, product). Active
products (at least 50 pairs) feed the recommender; pairs whose latest timestamp ends in 0, 1 or 2
are held out for testing, so the split is repeatable and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.operators.profile import equal_width_histogram
from sparkfolio.operators.sampling import sample_rows
from sparkfolio.operators.recommend import (
    active_items,
    fit_baselines,
    item_knn_predict,
    item_similarity as similarity_of,
    rating_set,
    recommend_items,
    residuals,
    svd_item_factors,
)
from sparkfolio.session import new_output_dir
from sparkfolio.sources.tables import SCHEMAS, read_table, table_path
from sparkfolio.streaming.latest_ratings import follow_ratings

MIN_RATINGS = 50
TEST_TS_DIGITS = (0, 1, 2)
SAMPLE_SIZE = 10_000
SAMPLE_SEED = 42
SIM_SHRINKAGE = 100.0
NEIGHBOURS = 5
FACTOR_RANK = 10
SEED_PRODUCTS = 5
MIN_CORR = 0.75
SIMILAR_K = 20
RECOMMENDED = 20


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_ratings")


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return rating_set(_ratings(spark, root))


def product_summary(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.countDistinct("user_id").cast("bigint").alias("users"),
    )


def split_pairs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) pairs of active products; test when ts mod 10 is 0, 1 or 2."""
    active = active_items(_pairs(spark, root), MIN_RATINGS)
    is_test = F.pmod(F.col("ts"), F.lit(10)).isin(*TEST_TS_DIGITS)
    return active.where(~is_test), active.where(is_test)


def _fitted(spark: SparkSession, root: str):
    train, test = split_pairs(spark, root)
    mu, b_u, b_i = fit_baselines(train)
    sims = similarity_of(residuals(train, mu, b_u, b_i), SIM_SHRINKAGE)
    return train, test, mu, b_u, b_i, sims


def _predictions(spark: SparkSession, root: str):
    train, test, mu, _, _, sims = _fitted(spark, root)
    return train, test, sims, item_knn_predict(test, train, sims, mu, NEIGHBOURS)


# --------------------------------------------------------------------------- jobs


def popular_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 products with the most rated pairs (ties: product id)."""
    counts = _pairs(spark, root).groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("ratings"))
    top = counts.orderBy(F.col("ratings").desc(), F.col("product_id")).limit(20)
    w = Window.orderBy(F.col("ratings").desc(), F.col("product_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "ratings")


def product_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rated pairs, mean rating and distinct users per product."""
    return product_summary(_pairs(spark, root))


def rating_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Products tied at the highest and lowest mean rating and at the highest rating count."""
    summary = product_summary(_pairs(spark, root)).select("product_id", "ratings", "mean_rating")
    top = summary.agg(F.max("mean_rating").alias("hi"), F.min("mean_rating").alias("lo"), F.max("ratings").alias("most")).first()
    which = F.explode(F.array(
        F.when(F.col("mean_rating") == F.lit(top["hi"]), F.lit("max_mean")),
        F.when(F.col("mean_rating") == F.lit(top["lo"]), F.lit("min_mean")),
        F.when(F.col("ratings") == F.lit(top["most"]), F.lit("max_count")),
    ))
    return summary.select(which.alias("which"), "product_id", "ratings", "mean_rating").where(F.col("which").isNotNull())


def active_product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating-set pairs of products with at least 50 pairs."""
    return active_items(_pairs(spark, root), MIN_RATINGS).select("user_id", "product_id", "rating", "ts")


def product_mean_histogram(spark: SparkSession, root: str) -> DataFrame:
    """50 equal-width bins of per-product mean ratings, empty bins included."""
    means = product_summary(_pairs(spark, root)).select("mean_rating")
    hist = equal_width_histogram(means, "mean_rating", 50)
    constant = means.agg((F.min("mean_rating") == F.max("mean_rating")).alias("c")).first()["c"]
    return hist.where(F.col("bin") == 0) if constant else hist


def rating_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, users, products and rated pairs of the raw ratings."""
    df = _ratings(spark, root)
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    pairs = df.select("user_id", "product_id").distinct().agg(F.count(F.lit(1)).alias("pairs"))
    basic = df.agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("users"), F.countDistinct("product_id").alias("products")
    )
    row = basic.first().asDict() | distinct_rows.first().asDict() | pairs.first().asDict()
    return df.sparkSession.createDataFrame(
        [(row["rows"], row["distinct_rows"], row["users"], row["products"], row["pairs"])],
        "rows bigint, distinct_rows bigint, users bigint, products bigint, pairs bigint",
    )


def ratings_sample(spark: SparkSession, root: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, repeatable for a seed."""
    return sample_rows(_ratings(spark, root), n, seed)


def product_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per product and calendar month (HyperLogLog, ~1% error).

    A group's sketch grows with its users, so the many small groups of a large log take little memory.
    """
    df = _ratings(spark, root)
    month = F.date_format(F.date_add(F.to_date(F.lit("1970-01-01")), F.floor(F.col("ts") / 86400).cast("int")), "yyyy-MM")
    agg = df.groupBy("product_id", month.alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("ratings"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).alias("__u")
    )
    return agg.select("product_id", "month", "ratings", F.least(F.greatest(F.col("__u"), F.lit(1)), F.col("ratings")).cast("bigint").alias("users_approx"))


def interaction_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Sparse product x user matrix: one cell per rated pair holding its mean rating."""
    return _pairs(spark, root).select("product_id", "user_id", "rating")


def rating_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Global mean plus user and item biases after ten alternating regularised epochs."""
    train, _ = split_pairs(spark, root)
    mu, b_u, b_i = fit_baselines(train)
    glob = spark.createDataFrame([("global", "", float(mu))], "kind string, id string, bias double")
    return (
        b_u.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("b_u").alias("bias"))
        .unionByName(b_i.select(F.lit("item").alias("kind"), F.col("product_id").alias("id"), F.col("b_i").alias("bias")))
        .unionByName(glob)
    )


def item_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Shrunk residual cosine similarity of every pair of active products sharing a training user."""
    return _fitted(spark, root)[-1]


def item_knn_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Item-KNN estimate of every test pair, clipped to 1..5."""
    return _predictions(spark, root)[-1]


def item_knn_recommender(spark: SparkSession, root: str) -> DataFrame:
    """Whole recommender: writes the similarity table and test predictions, reports RMSE and MAE."""
    train, test, sims, preds = _predictions(spark, root)
    out = new_output_dir(spark, "item_knn_recommender")
    sims.write.parquet(f"{out}/similarity")
    preds.write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    err = F.col("estimate") - F.col("actual")
    n_train = train.count()
    return written.agg(
        F.count(F.lit(1)).cast("bigint").alias("test_pairs"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    ).select("test_pairs", F.lit(n_train).cast("bigint").alias("train_pairs"), "rmse", "mae")


def current_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest rating of each product, taken in as a stream of files."""
    out = new_output_dir(spark, "current_ratings")
    arrivals = table_path(root, "{product_ratings}")  # a pattern, as a stream cannot read the path of a single file
    return follow_ratings(spark, arrivals, SCHEMAS["product_ratings"], f"{out}/table", f"{out}/progress")


CURRENT_RATINGS_SQL = """
SELECT user_id, product_id, rating, ts FROM product_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) = 1
"""


def user_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For every user the 20 unrated products that similar rated ones speak for most, written as a table."""
    rated = active_items(_pairs(spark, root), MIN_RATINGS)
    mu, b_u, b_i = fit_baselines(rated)
    sims = similarity_of(residuals(rated, mu, b_u, b_i), SIM_SHRINKAGE)
    out = new_output_dir(spark, "user_recommendations")
    best = recommend_items(rated, sims, NEIGHBOURS, RECOMMENDED)
    best.write.parquet(out)
    return spark.read.schema(best.schema).parquet(out)


def item_factors(spark: SparkSession, root: str) -> DataFrame:
    """Ten SVD factor values per product of the product x user rating matrix."""
    return svd_item_factors(_pairs(spark, root), FACTOR_RANK)


def similar_products(spark: SparkSession, root: str) -> DataFrame:
    """For the five most rated products, up to 20 others whose factors correlate above 0.75."""
    factors = item_factors(spark, root)
    seeds = [r["product_id"] for r in popular_products(spark, root).where(F.col("rank") <= SEED_PRODUCTS).collect()]
    seed_vecs = {r["product_id"]: r["factors"] for r in factors.where(F.col("product_id").isin(seeds)).collect()}

    def centred_unit(arr):
        mean = F.aggregate(arr, F.lit(0.0), lambda a, x: a + x) / F.size(arr)
        centred = F.transform(arr, lambda x: x - mean)
        norm = F.sqrt(F.aggregate(centred, F.lit(0.0), lambda a, x: a + x * x))
        return F.transform(centred, lambda x: x / norm)

    unit = factors.select("product_id", centred_unit(F.col("factors")).alias("u"))
    per_seed = F.array(*[
        F.struct(F.lit(s).alias("seed"), F.array(*[F.lit(float(x)) for x in seed_vecs[s]]).alias("sv"))
        for s in seeds if s in seed_vecs
    ])
    crossed = unit.withColumn("s", F.explode(per_seed)).where(F.col("product_id") != F.col("s.seed"))
    corr = F.aggregate(F.zip_with("u", centred_unit(F.col("s.sv")), lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    scored = crossed.select(F.col("s.seed").alias("seed"), "product_id", corr.alias("corr")).where(F.col("corr") > MIN_CORR)
    w = Window.partitionBy("seed").orderBy(F.col("corr").desc(), F.col("product_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= SIMILAR_K)
    return ranked.select("seed", "rank", "product_id", "corr")


# --------------------------------------------------------------------------- reference SQL

_SET_SQL = """
WITH rs AS (
  SELECT user_id, product_id, avg(rating) AS rating, max(ts) AS ts FROM (SELECT DISTINCT * FROM product_ratings) GROUP BY ALL
), summary AS (
  SELECT product_id, count(*)::BIGINT AS ratings, avg(rating) AS mean_rating, count(DISTINCT user_id)::BIGINT AS users
  FROM rs GROUP BY ALL
)
"""

POPULAR_PRODUCTS_SQL = _SET_SQL + """
SELECT row_number() OVER (ORDER BY ratings DESC, product_id)::INT AS rank, product_id, ratings
FROM summary ORDER BY ratings DESC, product_id LIMIT 20
"""

PRODUCT_RATING_SUMMARY_SQL = _SET_SQL + "SELECT * FROM summary"

RATING_EXTREMES_SQL = _SET_SQL + """
SELECT 'max_mean' AS which, product_id, ratings, mean_rating FROM summary WHERE mean_rating = (SELECT max(mean_rating) FROM summary)
UNION ALL SELECT 'min_mean', product_id, ratings, mean_rating FROM summary WHERE mean_rating = (SELECT min(mean_rating) FROM summary)
UNION ALL SELECT 'max_count', product_id, ratings, mean_rating FROM summary WHERE ratings = (SELECT max(ratings) FROM summary)
"""

ACTIVE_PRODUCT_RATINGS_SQL = _SET_SQL + """
SELECT user_id, product_id, rating, ts FROM rs WHERE product_id IN (SELECT product_id FROM summary WHERE ratings >= 50)
"""

INTERACTION_MATRIX_SQL = _SET_SQL + "SELECT product_id, user_id, rating FROM rs"

PRODUCT_MEAN_HISTOGRAM_SQL = _SET_SQL + """
, b AS (SELECT min(mean_rating) lo, max(mean_rating) hi FROM summary),
bins AS (SELECT i AS bin, lo + i * (hi - lo) / 50 AS low, CASE WHEN i = 49 THEN hi ELSE lo + (i + 1) * (hi - lo) / 50 END AS high FROM b, range(0, 50) t(i)),
c AS (SELECT least(floor((mean_rating - lo) * 50 / (hi - lo)), 49)::INT AS bin, count(*) AS n FROM summary, b GROUP BY 1)
SELECT bins.bin::INT AS bin, low, high, coalesce(c.n, 0)::BIGINT AS count FROM bins LEFT JOIN c USING (bin)
"""

RATING_DISTINCT_COUNTS_SQL = """
SELECT count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_ratings))::BIGINT AS distinct_rows,
       count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT product_id)::BIGINT AS products,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, product_id FROM product_ratings))::BIGINT AS pairs
FROM product_ratings
"""

_SPLIT_SQL = _SET_SQL + """
, active AS (SELECT * FROM rs WHERE product_id IN (SELECT product_id FROM summary WHERE ratings >= 50)),
train AS (SELECT * FROM active WHERE ts % 10 NOT IN (0, 1, 2)),
test AS (SELECT * FROM active WHERE ts % 10 IN (0, 1, 2))
"""


def _baseline_sql(epochs: int = 10) -> str:
    parts = [_SPLIT_SQL, ", mu AS (SELECT avg(rating) AS mu FROM train)",
             ", bu0 AS (SELECT DISTINCT user_id, 0.0::DOUBLE AS b_u FROM train)"]
    for e in range(1, epochs + 1):
        parts.append(f"""
, bi{e} AS (SELECT t.product_id, sum(t.rating - mu.mu - u.b_u) / (10 + count(*)) AS b_i
           FROM train t JOIN bu{e - 1} u USING (user_id), mu GROUP BY t.product_id)
, bu{e} AS (SELECT t.user_id, sum(t.rating - mu.mu - i.b_i) / (15 + count(*)) AS b_u
           FROM train t JOIN bi{e} i USING (product_id), mu GROUP BY t.user_id)""")
    return "".join(parts)


RATING_BASELINES_SQL = _baseline_sql() + """
SELECT 'user' AS kind, user_id AS id, b_u AS bias FROM bu10
UNION ALL SELECT 'item', product_id, b_i FROM bi10
UNION ALL SELECT 'global', '', mu FROM mu
"""

_SIM_SQL = _baseline_sql() + """
, resid AS (SELECT t.user_id, t.product_id, t.rating, t.rating - mu.mu - u.b_u - i.b_i AS d
            FROM train t JOIN bu10 u USING (user_id) JOIN bi10 i USING (product_id), mu),
half AS (
  SELECT a.product_id AS item_i, b.product_id AS item_j, count(*) AS n, sum(a.d * b.d) sxy, sum(a.d * a.d) sxx, sum(b.d * b.d) syy
  FROM resid a JOIN resid b ON a.user_id = b.user_id AND a.product_id < b.product_id GROUP BY ALL
), sim AS (
  SELECT item_i, item_j, n::BIGINT AS common_users,
         CASE WHEN sqrt(sxx * syy) > 0 THEN sxy / sqrt(sxx * syy) * (n - 1) / (n - 1 + 100) ELSE 0 END AS sim FROM half
  UNION ALL
  SELECT item_j, item_i, n::BIGINT, CASE WHEN sqrt(sxx * syy) > 0 THEN sxy / sqrt(sxx * syy) * (n - 1) / (n - 1 + 100) ELSE 0 END FROM half
)
"""

ITEM_SIMILARITY_SQL = _SIM_SQL + "SELECT * FROM sim"

_PRED_SQL = _SIM_SQL + """
, means AS (SELECT product_id, avg(rating) AS mean_i FROM train GROUP BY ALL),
cand AS (
  SELECT q.user_id, q.product_id AS item_i, h.product_id AS item_j, h.rating AS r_uj, m.mean_i AS mean_j, coalesce(s.sim, 0) AS sim,
         row_number() OVER (PARTITION BY q.user_id, q.product_id ORDER BY coalesce(s.sim, 0) DESC, h.product_id) AS rk
  FROM test q JOIN train h USING (user_id) JOIN means m ON m.product_id = h.product_id
  LEFT JOIN sim s ON s.item_i = q.product_id AND s.item_j = h.product_id
), agg AS (
  SELECT user_id, item_i AS product_id, sum(sim * (r_uj - mean_j)) AS num, sum(sim) AS den
  FROM cand WHERE rk <= 5 AND sim > 0 GROUP BY ALL
), preds AS (
  SELECT q.user_id, q.product_id, q.rating AS actual,
         least(greatest(CASE WHEN q.user_id NOT IN (SELECT user_id FROM train) OR m.mean_i IS NULL THEN (SELECT mu FROM mu)
                             ELSE m.mean_i + coalesce(a.num / a.den, 0) END, 1), 5) AS estimate
  FROM test q LEFT JOIN means m USING (product_id) LEFT JOIN agg a USING (user_id, product_id)
)
"""

ITEM_KNN_PREDICTIONS_SQL = _PRED_SQL + "SELECT * FROM preds"

ITEM_KNN_RECOMMENDER_SQL = _PRED_SQL + """
SELECT count(*)::BIGINT AS test_pairs, (SELECT count(*) FROM train)::BIGINT AS train_pairs,
       sqrt(avg((estimate - actual) ^ 2)) AS rmse, avg(abs(estimate - actual)) AS mae FROM preds
"""
