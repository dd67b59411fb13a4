"""Film-review sentiment: labels, cleaning, text statistics, vectors, the classifier and its explanations.

Ratings of 7 or more are positive, 4 or less negative; 5 and 6 are dropped. Reviews whose id is
divisible by 100 are the test set. The saved model is a Spark ML pipeline whose first stages clean
and tokenise raw text in SQL, so batch and stream scoring take raw reviews.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.text import clean_text, clean_text_sql, ngrams_sql, tokens_sql
from sparkfolio.operators.metrics import classification_report, confusion_matrix, roc_auc
from sparkfolio.operators.profile import equal_width_histogram
from sparkfolio.operators.text import counts_long, fit_vocabulary, noun_lemma_table, tfidf_long, tfidf_stages, top_ngrams
from sparkfolio.session import new_output_dir, shared_dir
from sparkfolio.sources.csv import read_headed_csv
from sparkfolio.sources.store import load_model, save_model
from sparkfolio.sources.tables import SCHEMAS, read_table

POSITIVE_MIN = 7
NEGATIVE_MAX = 4
TEST_MODULUS = 100
MIN_DF = 10
COUNT_VOCAB = 500
TFIDF_VOCAB = 10_000
NGRAM_MAX = 3
C = 1.0
#: Reviews that a task counts and vectorises at a time, about; a task's memory doesn't grow with the table.
ROWS_PER_TASK = 20_000
MODEL_ROOT = "models/review_sentiment"


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_reviews")


def labelled(reviews: DataFrame) -> DataFrame:
    """Reviews with text and a clear rating, labelled 1 (7 or more) or 0 (4 or less)."""
    return reviews.where(F.col("reviews").isNotNull()).withColumn(
        "label", F.when(F.col("ratings") >= POSITIVE_MIN, 1).when(F.col("ratings") <= NEGATIVE_MAX, 0)
    ).where(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("int"))


def is_test() -> F.Column:
    return F.pmod(F.col("review_id"), F.lit(TEST_MODULUS)) == 0


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return labelled(_reviews(spark, root)).withColumn("clean", clean_text("reviews"))


def dealt(reviews: DataFrame) -> DataFrame:
    """The same reviews in even parts of about ``ROWS_PER_TASK``, however few files they come from."""
    parts = reviews.count() // ROWS_PER_TASK + 1
    return reviews.repartition(max(parts, reviews.sparkSession.sparkContext.defaultParallelism), "review_id")


def _with_terms(df: DataFrame, min_length: int = 1, n_max: int = 1) -> DataFrame:
    tokens = df.withColumn("tokens", F.expr(tokens_sql("clean", min_length)))  # split once, then used for every n
    return tokens.withColumn("terms", F.expr(ngrams_sql("tokens", n_max))).drop("tokens")


@dataclass
class SentimentFit:
    model: PipelineModel
    vocab: list
    n_train: int
    features: DataFrame
    test: DataFrame
    path: str


def text_stages(vocab: list, n_train: int) -> list:
    """Raw text -> cleaned text -> 1..3-gram terms -> counts -> tf-idf -> unit-length features."""
    return [
        SQLTransformer(statement=f"SELECT *, {clean_text_sql('reviews')} AS clean FROM __THIS__"),
        SQLTransformer(statement=f"SELECT *, {ngrams_sql('tokens', NGRAM_MAX)} AS terms FROM (SELECT *, {tokens_sql('clean')} AS tokens FROM __THIS__)"),
        *tfidf_stages(vocab, n_train),
    ]


def fit_sentiment(spark: SparkSession, root: str) -> SentimentFit:
    """Fit the vocabulary and the L2 logistic model on training reviews and save the pipeline."""
    rows = labelled(_reviews(spark, root))
    train, test = rows.where(~is_test()), rows.where(is_test())
    train = dealt(train.select("review_id", F.col("label").cast("double").alias("label"), "reviews"))
    cleaned = train.select("label", clean_text("reviews").alias("clean")).persist()
    n_train = cleaned.count()
    vocab = fit_vocabulary(_with_terms(cleaned, 1, NGRAM_MAX), "terms", MIN_DF, TFIDF_VOCAB)
    stages = text_stages(vocab, n_train)
    features = PipelineModel(stages[1:]).transform(cleaned).select("features", "label").persist()
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=1.0 / (C * n_train), elasticNetParam=0.0,
        standardization=False, maxIter=100, tol=1e-6,
    )
    model = PipelineModel(stages + [lr.fit(features)])
    cleaned.unpersist()
    path = save_model(spark, model, f"{shared_dir(spark)}/{MODEL_ROOT}")
    return SentimentFit(model, vocab, n_train, features, test, path)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Positive-class probability and 0/1 prediction (1 exactly when probability >= 0.5)."""
    scored = model.transform(df)
    p = vector_to_array("probability")[1]
    return scored.withColumn("probability", p).withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))


def _term_table(fit: SentimentFit) -> DataFrame:
    """(term, w, m): learned weight, and mean tf-idf weight over the training reviews, of each vocabulary term."""
    spark = fit.test.sparkSession
    coef = fit.model.stages[-1].coefficients.toArray()
    means = fit.features.agg(Summarizer.mean(F.col("features"))).first()[0].toArray()
    rows = [(t, float(w), float(m)) for (t, _, _), w, m in zip(fit.vocab, coef, means)]
    return spark.createDataFrame(rows, "term string, w double, m double")


def _explanations(fit: SentimentFit) -> DataFrame:
    """Per test review and present term: w (x - m); term '' carries the absent terms' sum."""
    spark = fit.test.sparkSession
    intercept = float(fit.model.stages[-1].intercept)
    terms = F.broadcast(_term_table(fit).withColumn("wm", F.col("w") * F.col("m")))
    s_all = terms.agg(F.sum("wm")).first()[0] or 0.0
    base = intercept + s_all
    docs = _with_terms(fit.test.withColumn("clean", clean_text("reviews")), 1, NGRAM_MAX)
    x = tfidf_long(docs, "review_id", fit.vocab, fit.n_train)
    present = x.join(terms, "term").select(
        "review_id", "term", (F.col("w") * (F.col("weight") - F.col("m"))).alias("contribution"), "wm"
    )
    absent = present.groupBy("review_id").agg((F.lit(s_all) - F.sum("wm")).alias("__rest")).select(
        "review_id", F.lit("").alias("term"), (-F.col("__rest")).alias("contribution")
    )
    all_test = fit.test.select("review_id").join(absent, "review_id", "left").select(
        "review_id", F.lit("").alias("term"), F.coalesce("contribution", F.lit(-s_all)).alias("contribution")
    )
    out = present.select("review_id", "term", "contribution").unionByName(all_test)
    return out.withColumn("base", F.lit(base))


# --------------------------------------------------------------------------- jobs


def review_labels(spark: SparkSession, root: str) -> DataFrame:
    """Binary sentiment labels from film ratings, neutral reviews dropped."""
    return labelled(_reviews(spark, root)).select("review_id", "ratings", "label")


def review_clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of every review with text."""
    df = _reviews(spark, root).where(F.col("reviews").isNotNull())
    return df.select("review_id", clean_text("reviews").alias("clean"))


def review_text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Characters, words and mean word length of each labelled review's cleaned text."""
    df = _with_terms(_cleaned(spark, root))
    n_chars = F.char_length("clean")
    n_words = F.size("terms")
    return df.select(
        "review_id", "label", n_chars.cast("int").alias("n_chars"), n_words.cast("int").alias("n_words"),
        F.when(n_words > 0, (n_chars - (n_words - 1)) / n_words).alias("mean_word_length"),
    )


def review_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """30 equal-width bins of cleaned word counts per label, empty bins included."""
    stats = review_text_stats(spark, root).select("label", F.col("n_words").cast("double").alias("n_words"))
    return equal_width_histogram(stats, "n_words", 30, ["label"])


def review_top_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent uni-, bi- and trigrams per label (tokens of two or more letters)."""
    docs = _cleaned(spark, root).withColumn("tokens", F.expr(tokens_sql("clean", 2)))
    return top_ngrams(docs, "tokens", "label", (1, 2, 3), 20).select("label", "n", "rank", "ngram", "count")


def review_word_weights(spark: SparkSession, root: str) -> DataFrame:
    """The 200 most frequent words per label, weighted relative to the label's top word."""
    docs = _cleaned(spark, root).withColumn("tokens", F.expr(tokens_sql("clean", 2)))
    top = top_ngrams(docs, "tokens", "label", (1,), 200)
    top_count = F.max("count").over(Window.partitionBy("label"))
    return top.select("label", F.col("ngram").alias("word"), "count", (F.col("count") / top_count).alias("weight"))


def review_count_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled review, counts of the 500-term vocabulary fitted on training reviews."""
    cleaned = dealt(labelled(_reviews(spark, root)).select("review_id", "reviews")).select("review_id", clean_text("reviews").alias("clean"))
    docs = _with_terms(cleaned, 2, 1).select("review_id", "terms").persist()
    vocab = fit_vocabulary(docs.where(~is_test()), "terms", MIN_DF, COUNT_VOCAB)
    return counts_long(docs, "review_id", vocab)


def review_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length TF-IDF weights over 1..3-grams, vocabulary fitted on training reviews."""
    rows = dealt(labelled(_reviews(spark, root)).select("review_id", "reviews"))
    cleaned = rows.select("review_id", clean_text("reviews").alias("clean")).persist()
    docs = _with_terms(cleaned, 1, NGRAM_MAX)
    n_train = cleaned.where(~is_test()).count()
    vocab = fit_vocabulary(docs.where(~is_test()), "terms", MIN_DF, TFIDF_VOCAB)
    return tfidf_long(docs, "review_id", vocab, n_train)


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Train, evaluate and save the sentiment model; score test reviews with the reloaded model.

    Writes the evaluation (micro precision, ROC AUC, weighted F1, confusion matrix) beside the
    predictions in the shared output folder.
    """
    fit = fit_sentiment(spark, root)
    reloaded = PipelineModel.load(fit.path)
    scored = score(reloaded, fit.test).select("review_id", "label", "predicted", "probability")
    out = new_output_dir(spark, "review_sentiment")
    scored.write.parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    report = classification_report(preds, "label", "predicted", ["0", "1"])
    report.write.parquet(f"{out}/report")
    confusion_matrix(preds, "label", "predicted", ["0", "1"]).write.parquet(f"{out}/confusion")
    roc_auc(preds, "label", "probability").write.parquet(f"{out}/auc")
    return preds


def sentiment_report(scored: DataFrame) -> DataFrame:
    """One row of counts and metrics for ``scored(label, predicted, probability)``; null metrics where they are undefined."""
    cell = lambda label, predicted: F.count_if((F.col("label") == label) & (F.col("predicted") == predicted))
    cells = scored.agg(
        F.count("*").alias("test_reviews"), cell(0, 0).alias("true_negative"), cell(0, 1).alias("false_positive"),
        cell(1, 0).alias("false_negative"), cell(1, 1).alias("true_positive"),
    )
    wrong = F.col("false_positive") + F.col("false_negative")

    def weighted(hits: str, missed: str) -> F.Column:
        f1 = F.coalesce(F.try_divide(2.0 * F.col(hits), 2.0 * F.col(hits) + wrong), F.lit(0.0))
        return f1 * (F.col(hits) + F.col(missed))

    f1 = F.try_divide(weighted("true_negative", "false_positive") + weighted("true_positive", "false_negative"), F.col("test_reviews"))
    precision = F.try_divide((F.col("true_negative") + F.col("true_positive")).cast("double"), F.col("test_reviews"))
    auc = roc_auc(scored, "label", "probability").select(F.col("auc").alias("roc_auc"))
    return cells.withColumns({"precision_micro": precision, "f1_weighted": f1}).join(auc, how="cross").select(  # one row each
        *cells.columns, "precision_micro", "roc_auc", "f1_weighted"
    )


def review_sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix, micro precision, ROC AUC and weighted F1 of the sentiment model on test reviews."""
    return sentiment_report(review_sentiment(spark, root))


def review_term_weights(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary terms ranked by the magnitude of their learned weight."""
    fit = fit_sentiment(spark, root)
    coef = fit.model.stages[-1].coefficients.toArray()
    terms = spark.createDataFrame([(t, float(w)) for (t, _, _), w in zip(fit.vocab, coef)], "term string, w double")
    w = Window.orderBy(F.abs("w").desc(), F.col("term"))
    return terms.select(
        "term", F.col("w").alias("weight"), F.row_number().over(w).cast("int").alias("rank"),
        F.when(F.col("w") > 0, "positive").when(F.col("w") < 0, "negative").otherwise("none").alias("direction"),
    )


def review_linear_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Per test review and term, its contribution to the log-odds relative to the mean review."""
    return _explanations(fit_sentiment(spark, root))


def review_error_explanations(spark: SparkSession, root: str) -> DataFrame:
    """For misclassified test reviews, the ten present terms pushing hardest toward the wrong class."""
    fit = fit_sentiment(spark, root)
    scored = score(fit.model, fit.test).select("review_id", "label", "predicted")
    wrong = scored.where(F.col("label") != F.col("predicted")).select(
        "review_id", F.when(F.col("predicted") == 1, "false_positive").otherwise("false_negative").alias("error")
    )
    contrib = _explanations(fit).where(F.col("term") != "").join(wrong, "review_id")
    toward = F.when(F.col("error") == "false_positive", F.col("contribution")).otherwise(-F.col("contribution"))
    contrib = contrib.withColumn("__toward", toward).where(F.col("__toward") > 0)
    w = Window.partitionBy("review_id").orderBy(F.col("__toward").desc(), F.col("term"))
    ranked = contrib.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 10)
    return ranked.select("review_id", "error", "rank", "term", "contribution")


def review_lemmatize(spark: SparkSession, root: str, lexicon: DataFrame | None = None) -> DataFrame:
    """Each cleaned review with its tokens replaced by noun base forms found in a lexicon.

    The lexicon is a table of known words (column ``word``); by default the corpus's own words,
    so 'movies' becomes 'movie' when 'movie' occurs somewhere in the reviews.
    """
    docs = _reviews(spark, root).where(F.col("reviews").isNotNull()).select("review_id", clean_text("reviews").alias("clean"))
    toks = docs.select("review_id", F.posexplode_outer(F.expr(tokens_sql("clean"))).alias("pos", "word")).where(
        F.col("word").isNotNull()
    )
    words = toks.select("word").distinct()
    table = noun_lemma_table(words, lexicon if lexicon is not None else words)
    mapped = toks.join(table, "word", "left")
    regrouped = mapped.groupBy("review_id").agg(F.array_sort(F.collect_list(F.struct("pos", "lemma"))).alias("__t"))
    lemmas = regrouped.select("review_id", F.array_join(F.transform("__t", lambda s: s["lemma"]), " ").alias("lemmas"))
    return docs.join(lemmas, "review_id", "left").select("review_id", "clean", F.coalesce("lemmas", F.lit("")).alias("lemmas"))


def latest_sentiment_model(spark: SparkSession) -> PipelineModel:
    return load_model(spark, f"{shared_dir(spark)}/{MODEL_ROOT}")


# --------------------------------------------------------------------------- reference SQL

REVIEW_LABELS_SQL = """
SELECT review_id, ratings, CASE WHEN ratings >= 7 THEN 1 ELSE 0 END::INT AS label
FROM movie_reviews WHERE reviews IS NOT NULL AND (ratings >= 7 OR ratings <= 4)
"""


def load_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Reviews from Latin-1 files with a header, as exported by the review site."""
    return read_headed_csv(spark, path, SCHEMAS["movie_reviews"], encoding="ISO-8859-1")
