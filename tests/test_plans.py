"""Physical plans: pushed filters, pruned columns, broadcast lookups, no Python."""

from __future__ import annotations

from worksight import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_pushes_dates_and_prunes_columns(spark, sf001):
    text = plan(reports.flagship_series(spark, sf001))
    assert "PushedFilters: [IsNotNull(creation_date), GreaterThanOrEqual(creation_date,2015-01-01)" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "flat_works" in line]
    assert scan and all("ReadSchema: struct<abstract:string,creation_date:string>" in s for s in scan)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_analytics_stay_in_the_jvm(spark, sf001):
    for report in (reports.flagship_series, reports.word_cloud, reports.all_request_answers,
                   reports.latest_versions, reports.yearly_top_words, reports.snapshot_rules):
        text = plan(report(spark, sf001))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                            "FlatMapGroupsInPandas"):
            assert python_node not in text, (report.__name__, python_node)


def test_latest_version_aggregates_map_side(spark, sf001):
    text = plan(reports.latest_versions(spark, sf001))
    assert "partial_max" in text
    assert "Window" not in text


def test_top_k_is_take_ordered(spark, sf001):
    text = plan(reports.word_cloud(spark, sf001))
    assert "TakeOrderedAndProject" in text and "partial_count" in text
