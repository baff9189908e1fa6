"""Keyword sentiment: a lexicon score of each work, averaged per period.

A work *matches* a keyword when the keyword's tokens occur as a contiguous
run of its text's tokens (see :mod:`worksight.functions.text`).  Its score
is the sum of lexicon weights over all its token occurrences.  The series
has one row per period (day, month or year of the creation date) holding at
least one matching work dated inside an inclusive range, with the number of
matching rows and their mean score.

The plan: a date range predicate on the stored text (pushed to the Parquet
scan), the phrase test on one regular-expression pass, then the tokens of
the few matching rows are exploded, joined to the broadcast lexicon and
aggregated straight to periods.  Counting ``pos = 0`` gives the number of
rows without needing a row key, and the aggregation is partial before the
shuffle, so only one small row per period and task crosses the network.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksight.functions.dates import GRAINS, parse_iso_date, period_label
from worksight.functions.display import bar_value, polarity
from worksight.functions.text import keyword_tokens, mentions_phrase, tokenize

_ISO_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

SERIES_COLUMNS = ["period", "n_docs", "sentiment"]


@dataclass(frozen=True)
class SeriesRequest:
    """Validated parameters of one keyword series."""

    tokens: tuple[str, ...]
    start: dt.date
    end: dt.date
    grain: str


def _as_date(value: str | dt.date | None, name: str) -> dt.date:
    if value is None or value == "":
        raise ValueError(f"{name} is required")
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DAY.fullmatch(value):
        raise ValueError(f"{name} must be a yyyy-MM-dd date, got {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{name} is not a calendar date: {value!r}") from exc


def resolve_series_request(keyword: str | None, start, end, grain: str = "day") -> SeriesRequest:
    """Check the parameters of a series before any job starts.

    Raises ``ValueError`` for a missing argument, a keyword without letter
    tokens, a malformed date or an unknown grain.  A start after the end is
    valid and gives an empty series.
    """
    if keyword is None or keyword == "":
        raise ValueError("keyword is required")
    tokens = keyword_tokens(keyword)
    if not tokens:
        raise ValueError(f"keyword {keyword!r} has no letters to match")
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    return SeriesRequest(tuple(tokens), _as_date(start, "start"), _as_date(end, "end"), grain)


def analysis_text(flat_works: DataFrame, text_columns: tuple[str, ...] = ("abstract",)) -> Column:
    """The text a series reads: the columns joined by single spaces, NULL as ''."""
    parts = []
    for i, c in enumerate(text_columns):
        if i:
            parts.append(F.lit(" "))
        parts.append(F.coalesce(flat_works[c], F.lit("")))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def dated_in_range(flat_works: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose creation date is a real date inside ``[start, end]``, with ``day``.

    On stored rows (text dates) the range is also stated on the text, which
    is implied by the date test for well-formed ``yyyy-MM-dd`` text, so the
    Parquet reader can skip row groups by their min/max statistics.  On the
    typed corpus (DATE column, partitioned by ``creation_year``) a year
    predicate is added so that whole partitions are pruned.
    """
    field = flat_works.schema["creation_date"].dataType
    if isinstance(field, T.DateType):
        cond = F.col("creation_date").between(F.lit(start), F.lit(end))
        if "creation_year" in flat_works.columns:
            cond = cond & F.col("creation_year").between(start.year, end.year)
        return flat_works.where(cond).withColumn("day", F.col("creation_date"))
    day = parse_iso_date(F.col("creation_date"))
    return flat_works.where(
        F.col("creation_date").between(start.isoformat(), end.isoformat())
        & day.between(F.lit(start), F.lit(end))
    ).withColumn("day", day)


def period_scores(rows: DataFrame, text: Column, keys: list[str], lexicon: DataFrame) -> DataFrame:
    """``n_docs`` and mean lexicon score of ``rows`` per ``keys``.

    Each row's tokens are exploded with their positions and left-joined to
    the lexicon; the first position of a row counts it once.  Every row here
    has at least one token (it matched a keyword), so none is lost.
    """
    exploded = rows.select(*keys, F.posexplode(tokenize(text)).alias("pos", "word"))
    weights = lexicon.select("word", "weight")
    joined = exploded.join(weights, "word", "left")
    n_docs = F.count_if(F.col("pos") == 0)
    return joined.groupBy(*keys).agg(
        n_docs.alias("n_docs"),
        (F.coalesce(F.sum("weight"), F.lit(0)) / n_docs).alias("sentiment"),
    )


def dated_tokens(flat_works: DataFrame, *keep: str) -> DataFrame:
    """``keep``, the creation ``day`` and the abstract's ``tokens`` of rows with a real creation date."""
    day = parse_iso_date(F.col("creation_date"))
    return flat_works.select(*keep, day.alias("day"), tokenize(F.col("abstract")).alias("tokens")).where(
        F.col("day").isNotNull())


def sentiment_series(
    flat_works: DataFrame,
    lexicon: DataFrame | None,
    keyword: str,
    start,
    end,
    grain: str = "day",
    text_columns: tuple[str, ...] = ("abstract",),
    scorer: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Mean sentiment of works mentioning ``keyword``, per period, in period order.

    A ``scorer`` takes the place of the lexicon: it is given rows with a
    ``text`` and returns them with a ``score``.
    """
    req = resolve_series_request(keyword, start, end, grain)
    text = analysis_text(flat_works, text_columns)
    rows = dated_in_range(flat_works.withColumn("_text", text), req.start, req.end)
    matched = rows.where(mentions_phrase(F.col("_text"), list(req.tokens)))
    labelled = matched.select(period_label(F.col("day"), req.grain).alias("period"),
                              F.col("_text").alias("text"))
    if scorer is None:
        series = period_scores(labelled, F.col("text"), ["period"], lexicon)
    else:
        series = scorer(labelled).groupBy("period").agg(
            F.count(F.lit(1)).alias("n_docs"), F.avg("score").alias("sentiment"))
    return series.orderBy("period")


def with_chart_values(series: DataFrame) -> DataFrame:
    """Add the bar chart's polarity and bar height to a series."""
    return series.withColumn("polarity", polarity(F.col("sentiment"))).withColumn(
        "bar_value", bar_value(F.col("sentiment"))
    )


def polarity_summary(series: DataFrame) -> DataFrame:
    """One row: periods above, at and below zero, and the documents behind them."""
    s = F.col("sentiment")
    return series.agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.count_if(s > 0).alias("n_above"),
        F.count_if(s == 0).alias("n_zero"),
        F.count_if(s < 0).alias("n_below"),
        F.coalesce(F.sum("n_docs"), F.lit(0)).cast("bigint").alias("n_docs"),
    )


def keyword_doc_counts(flat_works: DataFrame, keyword: str, start, end) -> DataFrame:
    """Per month: dated rows, rows mentioning ``keyword`` and their share."""
    req = resolve_series_request(keyword, start, end, "month")
    rows = dated_in_range(flat_works, req.start, req.end)
    hit = mentions_phrase(F.col("abstract"), list(req.tokens))
    return (
        rows.select(period_label(F.col("day"), "month").alias("period"), hit.alias("hit"))
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("n_all"), F.count_if("hit").alias("n_docs"))
        .withColumn("share", F.col("n_docs") / F.col("n_all"))
        .orderBy("period")
    )


def work_scores(works: DataFrame, lexicon: DataFrame, key: str = "doi", column: str = "abstract") -> DataFrame:
    """Lexicon score and number of lexicon hits of each work's ``column``, keyed by ``key``.

    ``works`` must hold one row per ``key`` (for example the latest version
    of each DOI).  Works without tokens score 0 with 0 hits.
    """
    exploded = works.select(key, F.explode_outer(tokenize(F.col(column))).alias("word"))
    weights = lexicon.select("word", "weight")
    return (
        exploded.join(weights, "word", "left")
        .groupBy(key)
        .agg(
            F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("score"),
            F.count("weight").alias("n_hits"),
        )
    )


def title_sentiment_divergence(works: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Works whose title and abstract scores have opposite signs (one above, one below 0).

    ``works`` holds one row per DOI.  Such works point at titles or
    abstracts that were cleaned wrongly or mislabelled by the lexicon.
    """
    titles = work_scores(works, lexicon, column="title").select(
        "doi", F.col("score").alias("title_score")
    )
    abstracts = work_scores(works, lexicon, column="abstract").select(
        "doi", F.col("score").alias("abstract_score")
    )
    both = titles.join(abstracts, "doi")
    opposite = ((F.col("title_score") > 0) & (F.col("abstract_score") < 0)) | (
        (F.col("title_score") < 0) & (F.col("abstract_score") > 0)
    )
    return both.where(opposite)
