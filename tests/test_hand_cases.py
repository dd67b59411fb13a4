"""Small hand-computed cases for boundaries and conventions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparkfolio.functions.scalar import ceil_to_slab, is_number
from sparkfolio.operators.clean import iqr_filter, mode_values
from sparkfolio.operators.features import bin_by_edges, one_hot, one_hot_levels, standard_scale, standard_scale_fit
from sparkfolio.operators.profile import describe_numeric, shape_stats
from sparkfolio.plans.courier import charge_for
from sparkfolio.plans.reviews import labelled


def test_slab_rounding(spark):
    df = spark.createDataFrame([(w,) for w in [0, 200, 500, 510, 1300]], "w long")
    got = [r[0] for r in df.select(ceil_to_slab(F.col("w"), F.lit(500))).collect()]
    assert got == [500, 500, 500, 1000, 1500]
    three = spark.createDataFrame([(300,)], "w long").select(ceil_to_slab(F.col("w"), F.lit(100))).first()[0]
    assert three == 300


def test_expected_charge_forward_and_return(spark):
    card = {"z": (500, 30, 20, 10, 15)}
    df = spark.createDataFrame([(3, "Forward charges"), (3, "Forward and RTO charges")], "n long, t string")
    got = [r[0] for r in df.select(charge_for(F.col("n"), F.lit("z"), F.col("t"), card)).collect()]
    assert got == [70.0, 110.0]


def test_levels_that_differ_in_signs_only_keep_their_own_indicators(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "a-b"), (3, "a.b"), (4, None)], "id int, kind string")
    encoded = one_hot(df, one_hot_levels(df, ["kind"]), drop_first=False)
    assert encoded.columns == ["id", "kind_a_b", "kind_a_b_2", "kind_a_b_3"]
    assert sorted(tuple(r) for r in encoded.collect()) == [(1, 1, 0, 0), (2, 0, 1, 0), (3, 0, 0, 1), (4, 0, 0, 0)]


def test_columns_with_too_many_levels_are_refused(spark):
    with pytest.raises(ValueError, match="id has more than"):
        one_hot_levels(spark.range(50_000), ["id"])


def test_quartiles_and_shape(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 10, 40]], "x double")
    d = describe_numeric(df, ["x"]).first()
    assert (d["q25"], d["q75"]) == (2.0, 8.25)
    s = shape_stats(df, ["x"]).first()
    assert s["skewness"] == pytest.approx(2.220184, rel=1e-6)
    assert s["kurtosis"] == pytest.approx(5.000981, rel=1e-6)


def test_iqr_fences_keep_nulls(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 10, 40]] + [(None,)], "x double")
    kept = sorted((r[0] for r in iqr_filter(df, ["x"]).collect()), key=lambda v: (v is None, v))
    assert kept == [1.0, 2.0, 2.0, 3.0, 10.0, None]


def test_mode_ties_go_to_the_smallest(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", None, None, None]], "c string")
    assert mode_values(df, ["c"])["c"] == "a"


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [10, 20, 21, 40]], "x double")
    got = [r[0] for r in df.select(bin_by_edges(F.col("x"), [10.0, 20.0, 30.0, 40.0])).collect()]
    assert got == [None, 0, 1, 2]


def test_standard_scale_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    got = [r[0] for r in standard_scale(df, standard_scale_fit(df, ["x"])).collect()]
    assert got == [-1.0, 1.0]


def test_rating_labels(spark):
    df = spark.createDataFrame([(i, r, "text") for i, r in enumerate([4, 5, 6, 7])], "review_id long, ratings int, reviews string")
    assert [(r["ratings"], r["label"]) for r in labelled(df).orderBy("review_id").collect()] == [(4, 0), (7, 1)]


def test_numeric_text(spark):
    vals = [" 12 ", "-1.5e3", ".5", "12,500", "?", "", "nan", "thirty"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(is_number("v")).collect()] == [True, True, True, False, False, False, False, False]
    assert not math.isnan(1.0)
