"""Vocabulary and vector steps over documents that stay where they are."""

from __future__ import annotations

import math
import os
from pyspark.sql import functions as F
from sparkfolio.plans import reviews

DOCS = [(1, ["a", "b", "a"]), (2, ["b", "c"]), (3, []), (4, ["a"]), (5, ["d"])]


def test_reviews_of_one_file_are_dealt_to_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reviews, "ROWS_PER_TASK", 50)
    words = F.when(F.col("id") % 2 == 0, "fine plot").otherwise("dull plot")  # made up for the test
    rows = spark.range(1, 1001).select(F.col("id").alias("review_id"), F.lit("m").alias("movies"), (F.col("id") % 2 * -8 + 9).cast("int").alias("ratings"), words.alias("reviews"))
    rows.coalesce(1).write.parquet(f"{tmp_path}/movie_reviews.parquet")
    fit = reviews.fit_sentiment(spark, str(tmp_path))
    sizes = [r["count"] for r in fit.features.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == fit.n_train == 990 and max(sizes) < 150
