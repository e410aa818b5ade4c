"""Options of encoders and forecasts: refusing unseen labels, and means for failed fits."""

from __future__ import annotations

import pytest
from pyspark.ml.regression import LinearRegression
from panelcast.models.tabular import (
     prepare_with_statistics, statistic_features,
)
from panelcast.operators import encoding
from panelcast.spec import PanelSpec

SPEC = PanelSpec(targets=("Radiation", "Rain_Amount"), non_negative=(), angular=())
COLUMNS = "ID long, Year int, Month int, Day int, kingdom string"


class Failing(LinearRegression):
    def _fit(self, dataset):
        raise RuntimeError("no fit today")


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up history of two kingdoms, and a horizon that also has an unknown one."""
    history = [(i, 2000, 1 + i % 12, 1 + i % 28, "ab"[i % 2], float(i % 7), float(10 * (i % 2))) for i in range(40)]
    horizon = [(100, 2001, 1, 1, "a"), (101, 2001, 2, 1, "b"), (102, 2001, 2, 1, "new"), (103, 2001, 2, 1, "newer")]
    return (
        spark.createDataFrame(history, f"{COLUMNS}, Radiation double, Rain_Amount double"),
        spark.createDataFrame(horizon, COLUMNS),
    )


def test_strict_codes_name_unseen_labels(tables):
    history, horizon = tables
    codes = encoding.encode_sorted(history, SPEC)
    with pytest.raises(ValueError, match="'new', 'newer'"):
        encoding.apply_codes_strict(horizon, codes, SPEC)
    known = encoding.apply_codes_strict(horizon.where("ID < 102"), codes, SPEC)
    assert {r.ID: r.code for r in known.collect()} == {100: 0, 101: 1}


def test_statistics_join_the_features(tables):
    history, horizon = tables
    train, test = prepare_with_statistics(history, horizon, SPEC)
    at = {name: i for i, name in enumerate(statistic_features("Rain_Amount"))}
    rows = {r.ID: r.features_Rain_Amount for r in test.collect()}
    assert [rows[i][at["Rain_Amount_mean"]] for i in (100, 101, 102)] == [0.0, 10.0, 5.0]
    assert list(rows[102]) == list(rows[103])
    assert train.count() == 40 and len(train.first().features_Radiation) == 10
