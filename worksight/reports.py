"""The standard reports, each a function of a session and the tables folder.

Every report reads the landed tables below ``tables_dir`` (``flat_works``,
``api_pages``, ``dump_files``, ``sentiment_requests``, ``lexicon``,
``stop_words``) and returns a lazy DataFrame; nothing is collected.  The
parameters bound here (keywords, date ranges, grains) are the standard
views the dashboard shows; the underlying functions take any parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksight.functions.text import tokenize
from worksight.operators import chains, filters, history, offsets, pagestats, quality, update_days, versions
from worksight.operators.normalize import normalize, route_disagreements
from worksight.plans import (
    approx,
    authors,
    evidence,
    ingest,
    landing,
    model,
    requests,
    sentiment,
    suggestions,
    topics,
    word_index,
    words,
)
from worksight.session import new_run_dir
from worksight.sources import dumps, pages
from worksight.sources.tables import read_table, stream_table
from worksight.streaming import analytics, counts, failed, upsert
from worksight.streaming import ingest as stream_ingest
from worksight.streaming import requests as stream_requests

# The most requested keyword and the dashboard's default range.
FLAGSHIP_KEYWORD = "robust"
FLAGSHIP_START = "2015-01-01"
FLAGSHIP_END = "2024-12-31"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------ sentiment


def flagship_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sentiment of works mentioning 'robust', 2015 to 2024."""
    return sentiment.sentiment_series(
        _t(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "lexicon"),
        FLAGSHIP_KEYWORD, FLAGSHIP_START, FLAGSHIP_END, "day",
    )


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sentiment of works mentioning 'improved' (as typed, padded), 2021 to 2026."""
    return sentiment.sentiment_series(
        _t(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "lexicon"),
        "  Improved ", "2021-01-01", "2026-12-31", "month",
    )


def yearly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sentiment of works mentioning the accented keyword 'ANÁLISIS', 1995 to 2026."""
    return sentiment.sentiment_series(
        _t(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "lexicon"),
        "ANÁLISIS", "1995-01-01", "2026-12-31", "year",
    )


def phrase_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sentiment of works mentioning the phrase 'climate change', 2000 to 2026."""
    return sentiment.sentiment_series(
        _t(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "lexicon"),
        "Climate  Change", "2000-01-01", "2026-12-31", "month",
    )


def latest_version_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly 'robust' sentiment counting each work once, in its latest version."""
    latest = versions.latest_per_doi(_t(spark, tables_dir, "flat_works"))
    return sentiment.sentiment_series(
        latest, _t(spark, tables_dir, "lexicon"), FLAGSHIP_KEYWORD, FLAGSHIP_START, FLAGSHIP_END,
        "month",
    )


def title_and_abstract_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sentiment of works mentioning 'efficient' in title or abstract, 2015 to 2026."""
    return sentiment.sentiment_series(
        _t(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "lexicon"),
        "efficient", "2015-01-01", "2026-12-31", "year", text_columns=("title", "abstract"),
    )


def flagship_chart_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship series with the chart's polarity and bar height."""
    return sentiment.with_chart_values(flagship_series(spark, tables_dir)).orderBy("period")


def flagship_polarity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of the flagship series above, at and below zero."""
    return sentiment.polarity_summary(flagship_series(spark, tables_dir))


def machine_learning_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of dated works mentioning 'machine learning', 2010 to 2026."""
    return sentiment.keyword_doc_counts(
        _t(spark, tables_dir, "flat_works"), "machine learning", "2010-01-01", "2026-12-31"
    )


def latest_work_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon score and hits of every work's latest abstract."""
    latest = versions.latest_per_doi(_t(spark, tables_dir, "flat_works"))
    return sentiment.work_scores(latest, _t(spark, tables_dir, "lexicon"))


def latest_abstract_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token list of every work's latest abstract."""
    latest = versions.latest_per_doi(_t(spark, tables_dir, "flat_works"))
    tokens = tokenize(F.col("abstract"))
    return latest.select("doi", tokens.alias("tokens"), F.size(tokens).alias("n_tokens"))


def latest_title_abstract_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest versions whose title and abstract lexicon scores have opposite signs."""
    latest = versions.latest_per_doi(_t(spark, tables_dir, "flat_works"))
    return sentiment.title_sentiment_divergence(latest, _t(spark, tables_dir, "lexicon"))


# ------------------------------------------------------------ requests


def checked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored keyword request, validated, with its rejection reason."""
    return requests.validate_requests(_t(spark, tables_dir, "sentiment_requests"))


def all_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment series of every valid stored request, in one job."""
    return requests.answer_requests(
        checked_requests(spark, tables_dir), _t(spark, tables_dir, "flat_works"),
        _t(spark, tables_dir, "lexicon"),
    )


# ------------------------------------------------------------ words


def word_cloud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent non-stop abstract words."""
    return words.word_frequencies(_t(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "stop_words"))


def all_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every non-stop abstract word."""
    return words.word_frequencies_all(
        _t(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "stop_words")
    )


def word_cloud_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display weights of the word cloud's 100 words."""
    return words.cloud_weights(word_cloud(spark, tables_dir))


def title_word_cloud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent non-stop title words."""
    return words.word_frequencies(
        _t(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "stop_words"), column="title"
    )


def yearly_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent abstract words of each creation year."""
    return words.word_frequencies_by_year(
        _t(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "stop_words")
    )


def latest_word_cloud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word cloud counting each work once, in its latest version."""
    latest = versions.latest_per_doi(_t(spark, tables_dir, "flat_works"))
    return words.word_frequencies(latest, _t(spark, tables_dir, "stop_words"))


def robust_cooccurring_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 words found in the most abstracts mentioning 'robust'."""
    return words.keyword_cooccurrence(
        _t(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "stop_words"), FLAGSHIP_KEYWORD
    )


# ------------------------------------------------------------ corpus


def typed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored rows as the typed corpus the analytics read."""
    return ingest.typed_corpus(_t(spark, tables_dir, "flat_works"))


def latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored version of each work."""
    return versions.latest_per_doi(_t(spark, tables_dir, "flat_works"))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored more than once in identical form."""
    return versions.exact_duplicate_rows(_t(spark, tables_dir, "flat_works"))


def versions_per_doi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored versions, update days and routes of each DOI."""
    return versions.doi_versions(_t(spark, tables_dir, "flat_works"))


def case_variant_dois(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DOIs stored under spellings that differ only in case."""
    return versions.doi_case_variants(_t(spark, tables_dir, "flat_works"))


def creation_date_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty, impossible and after-update creation dates per route."""
    return quality.date_quality_report(_t(spark, tables_dir, "flat_works"))


def completeness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing fields and distinct DOIs per route and creation year."""
    return quality.corpus_profile(_t(spark, tables_dir, "flat_works"))


def volume_per_update_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and distinct works per update day and route."""
    return quality.works_per_update_day(_t(spark, tables_dir, "flat_works"))


def corpus_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty stored rows by DOI."""
    return quality.preview(_t(spark, tables_dir, "flat_works"), 20)


def updated_in_2022(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose update day falls in 2022."""
    return filters.filter_updated_range(_t(spark, tables_dir, "flat_works"), "2022-01-01", "2022-12-31")


def updated_since_june_2026(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows updated on or after 2026-06-01."""
    return filters.filter_updated_since(_t(spark, tables_dir, "flat_works"), "2026-06-01")


def landing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between update day and landing, per route."""
    return quality.landing_delay(_t(spark, tables_dir, "flat_works"))


# ------------------------------------------------------------ landing


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows of the snapshot's readable dump files."""
    return ingest.snapshot_rows(_t(spark, tables_dir, "dump_files"))


def snapshot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fields of every work in the readable dump files."""
    return dumps.scan_snapshot_items(_t(spark, tables_dir, "dump_files"))


def quarantined_dump_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump files that cannot be read as one JSON document with items."""
    return dumps.dump_file_quarantine(_t(spark, tables_dir, "dump_files"))


def backfill_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the backfill route adds from its landed responses."""
    return ingest.backfill_rows(_t(spark, tables_dir, "api_pages"))


def daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the daily route adds from its landed responses."""
    return ingest.daily_rows(_t(spark, tables_dir, "api_pages"))


def decoded_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope fields of every HTTP 200 response."""
    return pages.parse_pages(_t(spark, tables_dir, "api_pages"))


def harvested_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fields of every work on a usable response."""
    return pages.page_items(_t(spark, tables_dir, "api_pages"))


def harvest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable requests and works per harvest."""
    return pagestats.batch_counts(_t(spark, tables_dir, "api_pages"))


def snapshot_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every harvested work flattened by the snapshot route's rules."""
    return normalize(_t(spark, tables_dir, "api_pages"), "snapshot")


def backfill_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every harvested work flattened by the backfill route's rules."""
    return normalize(_t(spark, tables_dir, "api_pages"), "backfill")


def daily_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every harvested work flattened by the daily route's rules."""
    return normalize(_t(spark, tables_dir, "api_pages"), "daily")


def rule_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abstracts and creation dates on which the routes' rules disagree."""
    return route_disagreements(_t(spark, tables_dir, "api_pages"))


def chain_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill pages in cursor-chain order."""
    return chains.cursor_chain_order(_t(spark, tables_dir, "api_pages"))


def chain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each backfill chain was landed completely."""
    return chains.cursor_chain_check(_t(spark, tables_dir, "api_pages"))


def resume_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursors unfinished backfill harvests resume from."""
    return chains.backfill_resume_points(_t(spark, tables_dir, "api_pages"))


def planned_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets each daily harvest had to request."""
    return offsets.offset_plan(_t(spark, tables_dir, "api_pages"))


def missing_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned daily offsets without a usable response."""
    return offsets.offset_coverage(_t(spark, tables_dir, "api_pages"))


def requests_to_refetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursors to resume and daily offsets to fetch again, per harvest."""
    return offsets.refetch_plan(_t(spark, tables_dir, "api_pages"))


def deduplicated_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One successful response per request."""
    return pages.page_dedup(_t(spark, tables_dir, "api_pages"))


def quarantined_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed or unreadable responses and whether a retry recovered them."""
    return pages.failed_pages(_t(spark, tables_dir, "api_pages"))


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested works against stored rows per update day."""
    return pagestats.ingest_reconcile(_t(spark, tables_dir, "api_pages"), _t(spark, tables_dir, "flat_works"))


# ------------------------------------------------------------ streams
#
# Each stream report runs its stream over the landed table until it has
# caught up (a scheduled catch-up run), in a fresh folder below the
# cluster's checkpoint folder, and returns the result as stored.


def _stream_dir(spark: SparkSession, name: str) -> str:
    return new_run_dir(spark, name)


def streamed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows the continuous ingest derives from the landed responses."""
    base = _stream_dir(spark, "stream-ingest")
    queries = stream_ingest.start_ingest(
        stream_table(spark, tables_dir, "api_pages"), f"{base}/corpus", f"{base}/quarantine",
        f"{base}/checkpoint",
    )
    for q in queries:
        q.awaitTermination()
    return stream_ingest.read_stream_rows(spark, f"{base}/corpus").select(
        "route", "harvest_id", "doi", "title", "authors", "abstract", "creation_date", "update_date"
    )


def streamed_flagship_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship series kept current over the stream of landed rows."""
    base = _stream_dir(spark, "stream-series")
    q = analytics.start_sentiment_series(
        stream_table(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "lexicon"),
        FLAGSHIP_KEYWORD, FLAGSHIP_START, FLAGSHIP_END, f"{base}/series", f"{base}/checkpoint",
        every=None,
    )
    q.awaitTermination()
    return analytics.read_series(spark, f"{base}/series")


def streamed_word_cloud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word cloud kept current over the stream of landed rows."""
    base = _stream_dir(spark, "stream-cloud")
    q = analytics.start_word_cloud(
        stream_table(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "stop_words"),
        f"{base}/cloud", f"{base}/checkpoint", every=None,
    )
    q.awaitTermination()
    return analytics.read_cloud(spark, f"{base}/cloud")


def streamed_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added per landed file, over the stream of landed rows."""
    base = _stream_dir(spark, "stream-file-counts")
    q = counts.start_file_counts(
        stream_table(spark, tables_dir, "flat_works"), f"{base}/totals", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return counts.read_file_counts(spark, f"{base}/totals")


def streamed_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-version table maintained by merging the stream of landed rows."""
    base = _stream_dir(spark, "stream-upsert")
    q = upsert.start_upsert(
        stream_table(spark, tables_dir, "flat_works"), f"{base}/table", f"{base}/checkpoint"
    )
    q.awaitTermination()
    return upsert.read_table(spark, f"{base}/table")


def streamed_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to keyword requests as they arrive, over the stored corpus."""
    base = _stream_dir(spark, "stream-requests")
    q = stream_requests.start_answering(
        stream_table(spark, tables_dir, "sentiment_requests"), _t(spark, tables_dir, "flat_works"),
        _t(spark, tables_dir, "lexicon"), f"{base}/answers", f"{base}/rejected",
        f"{base}/checkpoint",
    )
    q.awaitTermination()
    return stream_requests.read_answers(spark, f"{base}/answers")


def streamed_failed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed or unreadable responses quarantined as they land."""
    base = _stream_dir(spark, "stream-failed")
    q = failed.start_quarantine(
        stream_table(spark, tables_dir, "api_pages"), f"{base}/failed", f"{base}/delivered",
        f"{base}/checkpoint",
    )
    q.awaitTermination()
    return failed.read_quarantine(spark, f"{base}/failed", f"{base}/delivered")


# ------------------------------------------------------------ approximate and model


def approximate_word_cloud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word cloud from a bounded-memory frequent-items sketch."""
    return approx.approx_top_words(_t(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "stop_words"))


def estimated_works_per_update_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct works harvested per update day."""
    return approx.approx_distinct_dois(_t(spark, tables_dir, "flat_works"))


def model_work_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every work's latest abstract scored by a model trained on lexicon-labelled works."""
    latest = versions.latest_per_doi(_t(spark, tables_dir, "flat_works"))
    labelled = model.labelled_works(latest, _t(spark, tables_dir, "lexicon"))
    fitted = model.train(labelled)
    return model.model_scores(fitted, latest)


def model_flagship_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly 'robust' series (2015-2024) scored by the model trained on readers' ratings."""
    fitted = model.rated_model(_t(spark, tables_dir, "rated_abstracts"))
    return sentiment.sentiment_series(_t(spark, tables_dir, "flat_works"), None, FLAGSHIP_KEYWORD, FLAGSHIP_START,
                                      FLAGSHIP_END, "month", scorer=model.scorer(fitted))


def scorer_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon and the trained model judged by readers' ratings that neither has seen."""
    rated = _t(spark, tables_dir, "rated_abstracts")
    return model.evaluate(rated, _t(spark, tables_dir, "lexicon"), model.rated_model(rated))


# ------------------------------------------------------------ stored results


def stored_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment per word and creation day, stored so that one word is read alone."""
    path = new_run_dir(spark, "word-index")
    word_index.store(word_index.keyword_index(_t(spark, tables_dir, "flat_works"), _t(spark, tables_dir, "lexicon")), path)
    return word_index.read_index(spark, path)


def landed_flagship_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship series over one corpus stored from all dump files and responses."""
    store = new_run_dir(spark, "landed-store")
    landing.store_landed(_t(spark, tables_dir, "dump_files"), _t(spark, tables_dir, "api_pages"), store)
    return landing.series_by_route(landing.stored_corpus(spark, store), _t(spark, tables_dir, "lexicon"),
                                   FLAGSHIP_KEYWORD, FLAGSHIP_START, FLAGSHIP_END)


def stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every work's versions with the time each was current, stored to read any past day's corpus."""
    path = new_run_dir(spark, "corpus-history")
    history.store_history(_t(spark, tables_dir, "flat_works"), path)
    return history.read_history(spark, path)


# ------------------------------------------------------------ follow-up


def answers_to_renew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests whose answer has changed because more works landed since."""
    return requests.changed_answers(_t(spark, tables_dir, "sentiment_requests"), _t(spark, tables_dir, "flat_works"),
                                    _t(spark, tables_dir, "lexicon"))


def suggested_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three corpus words spelled most like each word that users asked about."""
    return suggestions.keyword_suggestions(checked_requests(spark, tables_dir), _t(spark, tables_dir, "flat_works"),
                                           _t(spark, tables_dir, "stop_words"))


def profiled_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works, active years, co-authors and tone of every author, each work in its latest version."""
    return authors.author_profiles(versions.latest_per_doi(_t(spark, tables_dir, "flat_works")),
                                   _t(spark, tables_dir, "lexicon"))


def works_behind_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The works that pull each valid request's sentiment up and down most."""
    return evidence.request_evidence(checked_requests(spark, tables_dir), _t(spark, tables_dir, "flat_works"),
                                     _t(spark, tables_dir, "lexicon"))


def yearly_rising_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words of each creation year that gained most ground since the year before."""
    return words.rising_words(versions.latest_per_doi(_t(spark, tables_dir, "flat_works")),
                              _t(spark, tables_dir, "stop_words"))


def uncovered_update_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of update days that no complete harvest covers."""
    return update_days.update_day_gaps(_t(spark, tables_dir, "api_pages"))


def outdated_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works whose newest harvested update was never stored."""
    return pagestats.stale_works(_t(spark, tables_dir, "api_pages"), _t(spark, tables_dir, "stored_versions"))


def hourly_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses, failures, requests and works per hour of fetch time and route."""
    return pagestats.harvest_throughput(_t(spark, tables_dir, "api_pages"))


def yearly_topic_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics found in the abstracts, with the sentiment of each per creation year."""
    return topics.topic_sentiment(versions.latest_per_doi(_t(spark, tables_dir, "flat_works")),
                                  _t(spark, tables_dir, "lexicon"), _t(spark, tables_dir, "stop_words"))
