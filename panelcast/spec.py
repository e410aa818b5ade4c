"""Column roles of a daily panel.

One ``PanelSpec`` names the record id, the entity key, the three date parts and
the target variables, and the physical bounds applied to forecasts.  Operators
take a spec instead of hard-coding column names; ``WEATHER`` is the layout of the
daily weather tables this project ships jobs for.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PanelSpec:
    id_col: str = "ID"
    entity: str = "kingdom"
    year: str = "Year"
    month: str = "Month"
    day: str = "Day"
    targets: tuple[str, ...] = (
        "Avg_Temperature",
        "Radiation",
        "Rain_Amount",
        "Wind_Speed",
        "Wind_Direction",
    )
    # Temperature readings strictly above this are Kelvin and get the offset added.
    kelvin_column: str | None = "Avg_Temperature"
    kelvin_above: float = 100.0
    kelvin_offset: float = -273.15
    # Forecast bounds: these targets are floored at zero ...
    non_negative: tuple[str, ...] = ("Radiation", "Rain_Amount", "Wind_Speed")
    # ... and these are angles wrapped into [0, period).
    angular: tuple[str, ...] = ("Wind_Direction",)
    angle_period: float = 360.0
    # Arrival time, used to order first appearances and ties in a series.
    arrival: str | None = "received_at"
    extra: tuple[str, ...] = field(default=("received_at", "remarks"))

    @property
    def date_parts(self) -> tuple[str, str, str]:
        return (self.year, self.month, self.day)

    @property
    def observation_columns(self) -> tuple[str, ...]:
        """Columns a training table must carry."""
        return (self.id_col, *self.date_parts, self.entity, *self.targets)

    @property
    def horizon_columns(self) -> tuple[str, ...]:
        """Columns a table of rows to forecast must carry."""
        return (self.id_col, *self.date_parts, self.entity)


WEATHER = PanelSpec()
