"""Tabular forecasts: one regressor per target over six calendar and entity features.

Training rows are the clean history with missing labels filled by the global
mean; features are year, month, day, the sorted entity code, the thirty-day
day of year and the season.  Horizon rows use the same codes, with -1 for an
entity the history never saw.  The training frame is hash-partitioned by ID and
sorted inside each partition before it is checkpointed, so the seeded row and
feature sampling of every fit sees the same rows in the same order on every run.
Regressors of several targets are fitted concurrently from separate threads, each by a
distributed MLlib job; forests of all targets grow together.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.bounds import constrain_columns
from panelcast.functions.calendar import approx_day_of_year, season
from panelcast.models import presets
from panelcast.models.forests import UNLIMITED, ForestPlan, forecast_trees
from panelcast.operators import encoding, filling, joins, stats
from panelcast.session import cut_lineage
from panelcast.spec import PanelSpec

TABULAR_FEATURES = ("Year", "Month", "Day", "kingdom_encoded", "DayOfYear", "Season")
FEATURES = "features"


def tabular_features(df: DataFrame, codes: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add the six tabular features; labels missing from ``codes`` get code -1."""
    coded = encoding.apply_codes(df, codes, spec, code_col="kingdom_encoded")
    return coded.withColumns(
        {"DayOfYear": approx_day_of_year(spec.month, spec.day), "Season": season(spec.month)}
    )


# Training rows per partition below which partitions are merged: every boosting
# round and tree level is a Spark job, and tiny tasks only add scheduling delay.
ROWS_PER_PARTITION = 50_000


def stable_training_frame(df: DataFrame, spec: PanelSpec, partitions: int | None = None):
    """Hash-partition by ID, sort each partition totally, and checkpoint.

    Without an explicit partition count, a small frame is then merged into
    fewer partitions (order kept), so concurrent fits keep every core busy.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    order = [F.col(c).asc_nulls_first() for c in df.columns if not c.startswith("features")]
    frozen = cut_lineage(df.repartition(n, spec.id_col).sortWithinPartitions(*order))
    if partitions is None:
        wanted = max(1, min(n, -(-frozen.count() // ROWS_PER_PARTITION)))
        if wanted < n:
            frozen = frozen.coalesce(wanted)
    return frozen


def tabular_frames(train_clean: DataFrame, test_clean: DataFrame, spec: PanelSpec,
                   feature_cols: Sequence[str] = TABULAR_FEATURES):
    """(training frame, horizon frame) with a ``features`` vector and filled labels.

    Entity means already attached to the horizon rows stay there.
    """
    codes = encoding.encode_sorted(train_clean, spec)
    filled = stats.fill_mean(train_clean, spec)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURES)
    train = assembler.transform(tabular_features(filled, codes, spec)).select(
        spec.id_col, FEATURES, *spec.targets
    )
    test = assembler.transform(tabular_features(test_clean, codes, spec)).select(
        spec.id_col, FEATURES, *[f"{t}_mean" for t in spec.targets if f"{t}_mean" in test_clean.columns]
    )
    return train, test


def prepare_tabular(train_clean: DataFrame, test_clean: DataFrame, spec: PanelSpec,
                    feature_cols: Sequence[str] = TABULAR_FEATURES):
    """As ``tabular_frames``, with training rows that are stored in a fixed order for many passes."""
    train, test = tabular_frames(train_clean, test_clean, spec, feature_cols)
    return stable_training_frame(train, spec), test


def statistic_features(target: str) -> list[str]:
    """The tabular features, then the entity's and the month-day's statistics of ``target``."""
    return [*TABULAR_FEATURES, *[f"{target}_{s}" for s in (*stats.STAT_SUFFIXES, "monthday_mean")]]


def prepare_with_statistics(train_clean: DataFrame, test_clean: DataFrame, spec: PanelSpec):
    """As ``prepare_tabular``, with a vector ``features_{target}`` of ten values per target.

    On horizon rows missing entity means and medians are the average of the other rows',
    and missing month-day means are the whole history's.  What is still missing is 0.
    """
    codes = encoding.encode_sorted(train_clean, spec)
    by_entity = stats.entity_stats(train_clean, spec)
    by_day = stats.monthday_means(train_clean, spec)
    day_means = [f"{t}_monthday_mean" for t in spec.targets]

    def attached(df: DataFrame) -> DataFrame:
        known = joins.attach_entity_stats(tabular_features(df, codes, spec), by_entity, spec)
        return joins.attach_monthday_means(known, by_day, spec)

    def assembled(df: DataFrame, *kept: str) -> DataFrame:
        out = filling.fill_constant(df, [*stats.stat_columns(spec), *day_means])
        for t in spec.targets:
            out = VectorAssembler(inputCols=statistic_features(t), outputCol=f"{FEATURES}_{t}").transform(out)
        return out.select(spec.id_col, *[f"{FEATURES}_{t}" for t in spec.targets], *kept)

    test = filling.fill_stat_columns(attached(test_clean), stats.stat_columns(spec, ("mean", "median")))
    overall = stats.global_means(train_clean, spec).select(
        *[F.col(f"{t}_mean").alias(f"__all_{t}") for t in spec.targets])
    test = filling.fill_from_history(test, overall, day_means, overall.columns)
    train = assembled(attached(stats.fill_mean(train_clean, spec)), *spec.targets)
    return stable_training_frame(train, spec), assembled(test)


EstimatorFor = Callable[[str], object]


def fit_threads(spark, wanted: int) -> int:
    """Concurrent fits the heap can hold.

    A tree fit keeps its forest and split statistics on the driver, and in local
    mode every running task also holds a split-statistics buffer of up to 256 MB,
    so one fit is budgeted the larger of 2 GB and 256 MB per core.
    """
    text = spark.sparkContext.getConf().get("spark.driver.memory", "1g").strip().lower()
    units = {"k": 1 / 1024 / 1024, "m": 1 / 1024, "g": 1.0, "t": 1024.0}
    try:
        gb = float(text[:-1]) * units[text[-1]] if text[-1] in units else float(text) / 2**30
    except ValueError:
        gb = 1.0
    per_fit = max(2.0, 0.25 * spark.sparkContext.defaultParallelism)
    return max(1, min(wanted, int(gb // per_fit)))


def fit_per_target(
    train: DataFrame, estimator_for: EstimatorFor, targets: Sequence[str],
    features: str | dict[str, str] = FEATURES, threads: int | None = None, on_error: str = "raise",
) -> dict[str, Model | None]:
    """Fit one model per target, concurrently; ``estimator_for(target)`` builds each.

    ``features`` names the vector column, or that of each target.  With ``on_error``
    "entity_mean" a target whose fit fails has no model, and a warning tells why.
    """
    if on_error not in ("raise", "entity_mean"):
        raise ValueError(f"on_error is 'raise' or 'entity_mean', not {on_error!r}")

    def fit(target: str):
        column = features if isinstance(features, str) else features[target]
        try:
            est = estimator_for(target)
            est = est.setFeaturesCol(column).setLabelCol(target).setPredictionCol(f"__p_{target}")
            return target, est.fit(train)
        except Exception as error:
            if on_error == "raise":
                raise
            warnings.warn(f"no model for {target}, its forecast is the entity mean: {error}", stacklevel=2)
            return target, None

    workers = threads or fit_threads(train.sparkSession, len(targets))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return dict(pool.map(fit, targets))


def predict_per_target(models: dict[str, Model | None], test: DataFrame, targets: Sequence[str]):
    """Chain every target model's ``transform``; each prediction lands in its target column.

    A target without a model takes the entity mean that ``test`` carries.
    """
    out = test
    for t in targets:
        if models[t] is None:
            out = out.withColumn(t, F.col(f"{t}_mean"))
        else:
            out = models[t].transform(out).withColumnRenamed(f"__p_{t}", t)
    return out


def forecast_per_target(
    train: DataFrame, test: DataFrame, spec: PanelSpec, estimator_for: EstimatorFor,
    features: str | dict[str, str] = FEATURES, on_error: str = "raise",
) -> DataFrame:
    """Fit ``estimator_for(target)`` per target across all entities, predict, bound.

    With ``on_error`` "entity_mean", ``test`` must carry the means of ``attach_entity_means``.
    """
    models = fit_per_target(train, estimator_for, spec.targets, features, on_error=on_error)
    out = predict_per_target(models, test, spec.targets)
    return constrain_columns(out.select(spec.id_col, *spec.targets), spec)


def ridge_for(train: DataFrame, targets: Sequence[str], alpha: float = 1.0) -> EstimatorFor:
    """Ridge estimators whose penalty is scaled by each label's row count and spread."""
    row = train.agg(
        F.count(F.lit(1)).alias("n"), *[F.stddev_pop(t).alias(t) for t in targets]
    ).first()
    n = int(row["n"])
    return lambda t: presets.ridge(alpha, n, float(row[t] or 0.0))


def feature_subsets(n_features: int, plan: presets.BaggingPlan) -> dict[tuple[int, ...], int]:
    """A balanced design of feature subsets: {feature indices: number of trees}.

    The features stand in a seeded circle, and a subset is a run of neighbours from each
    of them, so every feature is in equally many subsets.  Trees are spread evenly over the subsets.
    """
    size = max(1, round(plan.feature_fraction * n_features))
    circle = [int(i) for i in np.random.RandomState(plan.seed).permutation(n_features)]
    runs = sorted({tuple(sorted(circle[(i + j) % n_features] for j in range(size))) for i in range(n_features)})
    counts = {run: plan.trees // len(runs) + (i < plan.trees % len(runs)) for i, run in enumerate(runs)}
    return {run: count for run, count in counts.items() if count}


def forecast_bagging(
    train: DataFrame, test: DataFrame, spec: PanelSpec,
    plan: presets.BaggingPlan = presets.BaggingPlan(), n_features: int = len(TABULAR_FEATURES),
) -> DataFrame:
    """Mean of unpruned trees, each on a bootstrap of rows and a subset of features."""
    subsets = [subset for subset, count in sorted(feature_subsets(n_features, plan).items()) for _ in range(count)]
    forest = ForestPlan(plan.trees, UNLIMITED, min_split=2, min_leaf=1, row_fraction=plan.row_fraction, seed=plan.seed)
    return forecast_trees(train, test, spec, forest, FEATURES, subsets=subsets)
