"""Entity labels as encoders see them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing entity once labels are stringified.
MISSING_LABEL = "nan"


def category_string(value: Column | str) -> Column:
    """The entity as text, unchanged, or ``"nan"`` when missing."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(c.cast("string"), F.lit(MISSING_LABEL))
