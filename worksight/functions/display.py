"""Chart arithmetic for the sentiment bar chart and the word cloud."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A zero bar is drawn with this height so that it stays visible.
ZERO_BAR_HEIGHT = 0.01
# Word-cloud font weight per square root of a word's count.
CLOUD_SCALE = 0.02


def polarity(value: Column) -> Column:
    """'positive' when ``value >= 0`` (zero counts as positive), else 'negative'."""
    return F.when(value >= 0, F.lit("positive")).when(value < 0, F.lit("negative"))


def bar_value(value: Column) -> Column:
    """The bar height: exactly 0 becomes 0.01, anything else is unchanged."""
    return F.when(value == 0, F.lit(ZERO_BAR_HEIGHT)).otherwise(value.cast("double"))


def cloud_weight(freq: Column, scale: float = CLOUD_SCALE) -> Column:
    """Square root of a word count times ``scale``."""
    return F.sqrt(freq.cast("double")) * F.lit(scale)
