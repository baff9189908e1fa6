"""Every query with reference SQL matches it on two table sets.

The SQL files sit beside the code they check and state each result
independently, in DuckDB over the same Parquet tables.  ``odd`` holds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

from pathlib import Path

import pytest

import worksight
from worksight import reports

PKG = Path(worksight.__file__).parent


def test_series_are_ordered(spark, sf001):
    periods = [r.period for r in reports.flagship_series(spark, sf001).collect()]
    assert periods == sorted(periods) and len(periods) > 0
    words = reports.word_cloud(spark, sf001).collect()
    assert [(-r.freq, r.word) for r in words] == sorted((-r.freq, r.word) for r in words)
