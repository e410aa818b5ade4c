"""Model forecasts of every horizon row: tree ensembles and penalised linear models.

Each job reads observations and horizon, fails unless the required columns
exist, cleans both, fits one model per target on the shared tabular frame,
applies the physical bounds and writes ``ID`` plus the five forecasts as headed
CSV under the shared work folder; the written output is read back and returned.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.bounds import constrain_columns
from panelcast.models import linear, presets
from panelcast.models.baselines import attach_entity_means
from panelcast.models.boosting import BoostingPlan, forecast_boosted
from panelcast.models.forests import ForestPlan, forecast_trees
from panelcast.models.tabular import (
    FEATURES,
    forecast_bagging,
    forecast_per_target,
    prepare_tabular,
    prepare_with_statistics,
    ridge_for,
    tabular_frames,
)
from panelcast.operators import metrics
from panelcast.operators.cleaning import clean_horizon, clean_observations, require_columns
from panelcast.plans import inputs
from panelcast.session import new_output_dir
from panelcast.sources.sinks import (
    read_forecast,
    read_forecasts_by_model,
    write_forecast,
    write_forecasts_by_model,
)
from panelcast.spec import WEATHER

SPEC = WEATHER
T = SPEC.targets

BOOSTED_FAMILIES: dict[str, Callable[[], BoostingPlan]] = {
    "boosted_compact": presets.boosted_compact,
    "boosted_deep": presets.boosted_deep,
    "gradient_boosting": presets.gradient_boosting,
}
TABULAR_MODELS = ("forest", "boosted_compact", "boosted_deep", "gradient_boosting", "bagging")
# Models fitted at a time: boosting runs many short jobs, between which the cores are free for others.
FITS_AT_ONCE = 3


def clean_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Checked and cleaned (history, horizon) tables."""
    obs = require_columns(inputs.raw_observations(spark, data_dir), SPEC.observation_columns,
                          "observations")
    hor = require_columns(inputs.raw_horizon(spark, data_dir), SPEC.horizon_columns, "horizon")
    return clean_observations(obs, SPEC), clean_horizon(hor, SPEC)


def tabular_inputs(spark: SparkSession, data_dir: str):
    """Checked, cleaned and prepared (training, horizon) frames."""
    return prepare_tabular(*clean_inputs(spark, data_dir), SPEC)


def model_forecast(name: str, train: DataFrame, test: DataFrame) -> DataFrame:
    if name == "bagging":
        return forecast_bagging(train, test, SPEC)
    if name in BOOSTED_FAMILIES:
        return forecast_boosted(train, test, SPEC, BOOSTED_FAMILIES[name]())
    return forecast_trees(train, test, SPEC, ForestPlan(), FEATURES)


def deliver(spark: SparkSession, forecast: DataFrame, label: str) -> DataFrame:
    """Write the forecast as headed CSV and return what was written."""
    path = new_output_dir(spark, label)
    write_forecast(forecast, path, SPEC)
    return read_forecast(spark, path, SPEC)


def _family_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        train, test = tabular_inputs(spark, data_dir)
        return deliver(spark, model_forecast(name, train, test), f"forecast-{name}")

    job.__name__ = f"forecast_{name}_job"
    return job


def forecast_random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest per target: 100 trees, depth 12, at least 5 rows to split a node and 2 per leaf."""
    return _family_job("forest")(spark, data_dir)


def forecast_boosted_compact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact boosted trees per target: 200 rounds, rate 0.05, 16 leaves at most."""
    return _family_job("boosted_compact")(spark, data_dir)


def forecast_boosted_deep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deeper boosted trees per target: 200 rounds, rate 0.05, depth 8, row sampling."""
    return _family_job("boosted_deep")(spark, data_dir)


def forecast_gradient_boosting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classic gradient boosting per target: 200 rounds, rate 0.05, depth 5."""
    return _family_job("gradient_boosting")(spark, data_dir)


def forecast_bagging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bagged unpruned trees per target: 200 trees on 80% of rows and of features."""
    return _family_job("bagging")(spark, data_dir)


def forecast_all_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five tabular forecasts from one shared preparation, one output per model.

    Writes each model's forecast as headed CSV and each model's sMAPE per target
    against actuals under the shared work folder; returns the forecasts with a
    ``model`` column.
    """
    train, test = tabular_inputs(spark, data_dir)
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        fitted = pool.map(lambda name: model_forecast(name, train, test), TABULAR_MODELS)
        forecasts = [f.withColumn("model", F.lit(name)) for name, f in zip(TABULAR_MODELS, fitted)]
    union = forecasts[0]
    for f in forecasts[1:]:
        union = union.unionByName(f)
    path = new_output_dir(spark, "forecasts-all-models")
    write_forecasts_by_model(union, f"{path}/forecasts", SPEC)
    written = read_forecasts_by_model(spark, f"{path}/forecasts", SPEC)
    scores = metrics.smape_by_target(written, inputs.actuals(spark, data_dir), SPEC, ["model"])
    scores.write.parquet(f"{path}/scores")
    return written.select("model", SPEC.id_col, *T)


def forecast_with_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The random forest with each kingdom's and month-day's statistics as features too."""
    train, test = prepare_with_statistics(*clean_inputs(spark, data_dir), SPEC)
    fc = forecast_trees(train, test, SPEC, ForestPlan(), {t: f"features_{t}" for t in T})
    return deliver(spark, fc, "forecast-with-statistics")


def forecast_ridge_job(
    spark: SparkSession, data_dir: str, on_error: str = "raise", regressors: Mapping[str, object] | None = None,
) -> DataFrame:
    """L2-penalised linear model per target (alpha 1) on the six unscaled features.

    ``regressors`` replace the ridge of some targets.  With ``on_error`` "entity_mean" a
    target whose fit fails gets each kingdom's mean instead of ending the job.
    """
    history, horizon = clean_inputs(spark, data_dir)
    if on_error == "entity_mean":
        horizon = attach_entity_means(history, horizon, SPEC)
    train, test = prepare_tabular(history, horizon, SPEC)
    ridge, own = ridge_for(train, T, 1.0), regressors or {}
    fc = forecast_per_target(
        train, test, SPEC, lambda t: own[t] if t in own else ridge(t), on_error=on_error
    )
    return deliver(spark, fc, "forecast-ridge")


def forecast_lasso_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1-penalised linear model per target (alpha 0.1) on the six unscaled features.

    The models need only sums of products, so one pass over the rows fits all of them.
    """
    train, test = tabular_frames(*clean_inputs(spark, data_dir), SPEC)
    products = linear.fold_products(train.withColumn("fold", F.lit(0)), {t: FEATURES for t in T})
    lines = {t: linear.lasso(products[t], 0.1).predict(FEATURES) for t in T}
    return constrain_columns(test.withColumns(lines).select(SPEC.id_col, *T), SPEC)


def forecast_per_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any regressor per target; here a depth-8 regression tree on the six features."""
    from pyspark.ml.regression import DecisionTreeRegressor

    train, test = tabular_inputs(spark, data_dir)
    fc = forecast_per_target(
        train, test, SPEC,
        lambda t: DecisionTreeRegressor(maxDepth=8, minInstancesPerNode=5,
                                        maxBins=presets.MAX_BINS, seed=presets.SEED),
    )
    return deliver(spark, fc, "forecast-per-target")
