"""Item factors on odd matrices, samples with repeated rows, and classifiers with a radial kernel."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfolio.operators.kernel_svm import partition_count, search_support_vectors
from sparkfolio.operators.sampling import sample_rows
from sparkfolio.plans import loan

PAIRS = "user_id string, product_id string, rating double"


def test_samples_draw_repeated_rows_no_more_often_than_they_occur(spark):
    rows = spark.range(5000).select((F.col("id") % 1000).alias("a.b"), F.lit(None).cast("string").alias("empty"))
    drawn = sample_rows(rows, 700, seed=3)
    assert drawn.columns == rows.columns
    counts = [r["count"] for r in drawn.groupBy("`a.b`").count().collect()]
    assert sum(counts) == 700 and max(counts) <= 5
    assert sample_rows(rows, 9000).count() == 5000
    assert sample_rows(rows.limit(0), 10).count() == 0
    assert {tuple(r) for r in drawn.collect()} != {tuple(r) for r in sample_rows(rows, 700, seed=4).collect()}


def test_radial_kernel_separates_a_ring(spark):
    rng = np.random.default_rng(5)
    angle, far = rng.uniform(0, 2 * np.pi, 600), rng.integers(0, 2, 600)
    radius = np.where(far == 1, 2.0, 0.7) + rng.normal(scale=0.1, size=600)
    rows = [(float(r * np.cos(a)), float(r * np.sin(a)), float(c), i % 5) for i, (r, a, c) in enumerate(zip(radius, angle, far))]
    ring = spark.createDataFrame(rows, "x double, y double, label double, fold int")
    found = {kernel: accuracy for kernel, _, accuracy in search_support_vectors(ring, ["x", "y"], "label", [1.0])}
    assert found["rbf"] > 0.97
    assert found["linear"] < 0.75


def test_loan_search_reports_every_setting_and_one_best(spark, root):
    rows = loan.loan_svm_search(spark, root).collect()
    assert [(r.kernel, r.c) for r in rows] == [(k, c) for k in ("linear", "rbf") for c in loan.SVM_COSTS]
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0].cv_accuracy == max(r.cv_accuracy for r in rows)
    assert all(0.5 < r.cv_accuracy <= 1 for r in rows)


def test_sums_sent_do_not_grow_with_the_rows():
    assert [partition_count(rows, 8) for rows in (0, 10_000, 100_000, 10**6, 10**8)] == [1, 1, 6, 16, 16]
