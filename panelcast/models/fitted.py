"""A fitted forecast that can be stored, loaded elsewhere and applied to later rows.

What the preparation learned from the history (the entity codes) is stored beside the models,
so forecasts need neither the history nor another fit, and a row's forecast does not
depend on the rows that come with it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.bounds import constrain_columns
from panelcast.models.tabular import (
    FEATURES, TABULAR_FEATURES, EstimatorFor, fit_per_target, prepare_tabular, tabular_features,
)
from panelcast.operators import encoding
from panelcast.spec import PanelSpec


@dataclass(frozen=True)
class FittedForecast:
    """One model per target over the tabular features, with the entity codes they were fitted on."""

    codes: DataFrame
    models: PipelineModel
    spec: PanelSpec

    def save(self, folder: str) -> None:
        """Store codes and models in ``folder``, which must not hold any yet."""
        self.codes.write.parquet(f"{folder}/codes")
        self.models.save(f"{folder}/models")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, spec: PanelSpec) -> FittedForecast:
        return cls(spark.read.parquet(f"{folder}/codes"), PipelineModel.load(f"{folder}/models"), spec)

    def forecast(self, rows: DataFrame) -> DataFrame:
        """Bounded forecasts of clean horizon rows, of a table or a stream."""
        out = self.models.transform(tabular_features(rows, self.codes, self.spec))
        named = out.select(self.spec.id_col, *[F.col(f"__p_{t}").alias(t) for t in self.spec.targets])
        return constrain_columns(named, self.spec)


def fit_forecast(history: DataFrame, spec: PanelSpec, estimators: Callable[[DataFrame], EstimatorFor]) -> FittedForecast:
    """Fit one model per target on clean ``history``; ``estimators`` gets the prepared rows."""
    train, _ = prepare_tabular(history, history.select(*spec.horizon_columns), spec)
    models = fit_per_target(train, estimators(train), spec.targets)
    assembler = VectorAssembler(inputCols=list(TABULAR_FEATURES), outputCol=FEATURES)
    return FittedForecast(encoding.encode_sorted(history, spec), PipelineModel([assembler, *models.values()]), spec)
