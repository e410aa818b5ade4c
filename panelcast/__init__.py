"""panelcast: cleaning, profiling and forecasting of daily (entity, day) panels on Spark.

The library turns raw daily observations of several variables per entity into
clean typed rows, calendar features, group statistics and sequence windows, fits
MLlib regressors per target, keeps forecasts within physical bounds and scores
them with sMAPE.  Every step is a DataFrame transformation, so the same code runs
on a laptop and on a cluster.
"""

from panelcast.spec import PanelSpec, WEATHER

__all__ = ["PanelSpec", "WEATHER"]
