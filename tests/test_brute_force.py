"""Jobs without reference SQL, checked against direct NumPy / Python computations on whole tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
import regex

from table_checks import data_root
from sparkfolio.plans import campaign, loan, ratings, reviews

ROOT = None


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def test_exact_knn_equals_brute_force(spark, root):
    scaled, _ = loan.model_frame(spark, root)
    df = scaled.toPandas()
    train, hold = df[~df.holdout], df[df.holdout]
    X, Q = train[loan.FEATURES].to_numpy(float), hold[loan.FEATURES].to_numpy(float)
    ids = train.loan_id.to_numpy()
    expected = {}
    for qid, q in zip(hold.loan_id, Q):
        d = np.sqrt(((X - q) ** 2).sum(1))
        order = sorted(range(len(d)), key=lambda i: (d[i], ids[i]))[:3]
        votes = train.loan_status.to_numpy()[order]
        expected[qid] = "Y" if votes.sum() >= 2 else "N"
    got = loan.loan_knn_classifier(spark, root).toPandas().set_index("loan_id")["predicted"].to_dict()
    assert got == expected
    approx = loan.loan_knn_approx(spark, root).toPandas().set_index("loan_id")["predicted"]
    assert len(approx) == len(expected)
    assert np.mean([approx[k] == v for k, v in expected.items()]) >= 0.95


def test_item_factors_equal_numpy_svd(spark, root):
    f = ratings.item_factors(spark, root).toPandas().set_index("product_id")
    m = ratings.interaction_matrix(spark, root).toPandas()
    A = m.pivot_table(index="product_id", columns="user_id", values="rating", fill_value=0.0)
    U, S, _ = np.linalg.svd(A.to_numpy(), full_matrices=False)
    U = U[:, :10] * S[:10]
    for j in range(10):
        if U[np.abs(U[:, j]).argmax(), j] < 0:
            U[:, j] *= -1
    got = np.vstack(f.loc[A.index, "factors"].to_numpy())
    assert np.max(np.abs(got - U)) <= 1e-6 * np.max(np.abs(U))


def test_income_density_equals_numpy(spark, root):
    got = loan.loan_income_density(spark, root).toPandas()
    raw = pd.read_parquet(f"{root}/loan_applications.parquet")
    for status, part in got.groupby("loan_status"):
        v = raw.loc[raw.loan_status == status, "applicant_income"].dropna().to_numpy()
        h = v.std(ddof=1) * len(v) ** (-0.2)
        xs = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
        dens = np.exp(-((xs[:, None] - v[None, :]) ** 2) / (2 * h * h)).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
        part = part.sort_values("point")
        assert np.allclose(part.x.to_numpy(), xs)
        assert np.allclose(part.density.to_numpy(), dens, rtol=1e-9)


def test_chi2_independence_equals_numpy(spark, root):
    got = campaign.campaign_chi2_tests(spark, root).toPandas().set_index(["var1", "var2"])
    rows = campaign.model_rows(campaign.read_table(spark, root, "campaign_customers")).toPandas()
    for (a, b), r in got.iterrows():
        obs = pd.crosstab(rows[a], rows[b]).to_numpy(float)
        exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
        dof = (obs.shape[0] - 1) * (obs.shape[1] - 1)
        diff = np.abs(obs - exp)
        if dof == 1:
            diff = np.maximum(diff - 0.5, 0)
        assert r["statistic"] == pytest.approx((diff ** 2 / exp).sum(), rel=1e-9)
        assert r["dof"] == dof


def test_linear_explanations_sum_to_log_odds(spark, root):
    fit = reviews.fit_sentiment(spark, root)
    expl = reviews._explanations(fit).toPandas()
    scored = reviews.score(fit.model, fit.test).select("review_id", "probability").toPandas().set_index("review_id")
    total = expl.groupby("review_id").contribution.sum() + expl.groupby("review_id").base.first()
    logit = np.log(scored.probability / (1 - scored.probability))
    assert np.allclose(total.loc[logit.index], logit, rtol=1e-9, atol=1e-9)


def test_sample_is_exact_size_and_repeatable(spark, root):
    a = ratings.ratings_sample(spark, root).toPandas()
    b = ratings.ratings_sample(spark, root).toPandas()
    assert len(a) == min(10_000, len(pd.read_parquet(f"{root}/product_ratings.parquet")))
    key = ["user_id", "product_id", "rating", "ts"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    raw = pd.read_parquet(f"{root}/product_ratings.parquet").value_counts(key)
    drawn = a.value_counts(key)
    assert all(drawn[k] <= raw[k] for k in drawn.index)


def test_reach_estimates_within_bounds(spark, root):
    got = ratings.product_reach_approx(spark, root).toPandas()
    raw = pd.read_parquet(f"{root}/product_ratings.parquet")
    raw["month"] = pd.to_datetime(raw.ts, unit="s").dt.strftime("%Y-%m")
    exact = raw.groupby(["product_id", "month"]).user_id.nunique().rename("exact")
    merged = got.set_index(["product_id", "month"]).join(exact)
    err = (merged.users_approx - merged.exact).abs()
    assert (err <= 0.05 * merged.exact).mean() >= 0.95
    assert (err <= 0.15 * merged.exact + 1).all()
