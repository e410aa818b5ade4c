"""Penalised linear forecasts against closed forms computed with NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from panelcast.models.tabular import fit_per_target, predict_per_target, prepare_tabular, ridge_for
from panelcast.plans import forecast_jobs, inputs
from panelcast.spec import WEATHER
from tests.support import data_dir


def _frames(spark):
    d = data_dir("sf0.001")
    clean = inputs.cleaned_observations(spark, d, WEATHER)
    hor = inputs.cleaned_horizon(spark, d, WEATHER)
    return prepare_tabular(clean, hor, WEATHER)


def _matrix(df, label=None):
    rows = df.select(vector_to_array("features").alias("x"), *( [label] if label else [])).collect()
    x = np.array([r.x for r in rows])
    y = np.array([r[label] for r in rows]) if label else None
    return x, y


def test_ridge_matches_closed_form(spark):
    train, test = _frames(spark)
    target = "Avg_Temperature"
    models = fit_per_target(train, ridge_for(train, [target], 1.0), [target])
    got = predict_per_target(models, test, [target]).select(
        vector_to_array("features").alias("x"), target).collect()
    x, y = _matrix(train, target)
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    beta = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(x.shape[1]), xc.T @ yc)
    b0 = ym - xm @ beta
    for r in got:
        assert r[target] == pytest.approx(b0 + np.array(r.x) @ beta, rel=1e-6, abs=1e-6)


def _lasso_cd(x, y, alpha, sweeps=20000):
    n, p = x.shape
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    beta = np.zeros(p)
    norms = (xc ** 2).sum(axis=0) / n
    resid = yc.copy()
    for _ in range(sweeps):
        change = 0.0
        for j in range(p):
            old = beta[j]
            rho = xc[:, j] @ resid / n + norms[j] * old
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / norms[j]
            if new != old:
                resid -= xc[:, j] * (new - old)
                beta[j] = new
                change = max(change, abs(new - old))
        if change < 1e-13:
            break
    return ym - xm @ beta, beta


def test_lasso_forecast_takes_few_jobs(spark):
    """The number of passes over the rows doesn't depend on how slowly the weights settle."""
    def last_job() -> int:
        spark.range(1).count()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))

    before = last_job()
    assert forecast_jobs.forecast_lasso_job(spark, data_dir("sf0.001")).count() > 0
    assert last_job() - before < 60
