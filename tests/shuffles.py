"""How many rows a query shuffles, from the metrics of its finished plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _rows(node) -> int:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _rows(node.executedPlan())
    if name == "ShuffleQueryStage" or name == "BroadcastQueryStage" or name == "ResultQueryStage":
        return _rows(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    children = node.children()
    return own + sum(_rows(children.apply(i)) for i in range(children.size()))


def shuffled_rows(df: DataFrame) -> int:
    """Rows written to all shuffles while ``df`` is collected."""
    df.collect()
    return _rows(df._jdf.queryExecution().executedPlan())
