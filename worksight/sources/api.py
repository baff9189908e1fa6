"""Harvesting the works API as a Spark data source.

``spark.read.format("works_api")`` lands raw API responses as rows with the
``api_pages`` schema, so every downstream operator (parsing, route rules,
chains, offset plans, quarantine) reads them like any landed table.  Land
the rows before transforming them: a retried task may receive changed
responses from a live service.

Two paging modes, as the two harvest routes page:

* ``cursor`` (backfill): one input partition per update day in
  ``[from, until]``; each walks its own cursor chain from ``*`` on an
  executor.  A chain is sequential, so the parallelism comes from days.
* ``offset`` (daily): works updated on or after ``since``.  The driver asks
  once for the first page to learn ``total-results``; the offsets
  ``0, page_size, ...`` are then split into partitions of ``pages_per_task``
  requests each.

Every run has harvest ids and page ids of its own, so a second run of a day
lands beside the first.  To go on with a stopped run, pass its number again in
option ``run``: requests that were stored are then recognised.

Every attempt is landed, failed ones included (with their status), so the
quarantine and retry reports see them.  Whatever is not a readable page with
status 200 is retried, up to ``max_retries`` attempts; then the task fails
rather than ending the harvest silently.  A cursor chain stops on an empty page
or a missing cursor.  An offset walk goes on as far as the newest page's total
says, also if that grew since the walk was planned.

The transport is pluggable: option ``transport`` names a function
``module:function`` taking ``(request, options)`` and returning
``(http_status, body)``.  The default speaks HTTP to option ``endpoint``.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = (
    "page_id bigint, harvest_id bigint, route string, update_from date, update_until date, "
    "request_cursor string, request_offset int, attempt int, fetched_at timestamp_ntz, "
    "http_status int, body string"
)
# Status that stands for a transport error.
NO_ANSWER = 599
# A run's number is its start in seconds since this moment.
FIRST_RUN = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
# Harvests (update days) per run, and landed responses per harvest.
HARVEST_STRIDE = 10_000
PAGE_STRIDE = 1_000_000


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _load_transport(options: dict):
    spec = options.get("transport", "worksight.sources.api:http_transport")
    module, _, func = spec.partition(":")
    return getattr(importlib.import_module(module), func)


def request_params(request: dict) -> dict:
    """Query parameters of one request, as the works API expects them."""
    if request["mode"] == "cursor":
        day = request["update_from"]
        return {
            "filter": f"from-update-date:{day},until-update-date:{request['update_until']}",
            "cursor": request["cursor"],
            "rows": str(request["rows"]),
        }
    return {
        "filter": f"from-update-date:{request['update_from']}",
        "offset": str(request["offset"]),
        "rows": str(request["rows"]),
    }


def http_transport(request: dict, options: dict) -> tuple[int, str | None]:
    """GET the request from option ``endpoint``; returns status and body text."""
    endpoint = options.get("endpoint")
    if not endpoint:
        raise ValueError("option 'endpoint' is required for HTTP harvesting")
    url = endpoint + "?" + urllib.parse.urlencode(request_params(request))
    timeout = float(options.get("timeout_seconds", "30"))
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None


def request_key(request: dict) -> str:
    """A request's mode, update day and place, for messages and captured responses."""
    where = request["cursor"] if request["mode"] == "cursor" else str(request["offset"])
    return f"{request['mode']}|{request['update_from']}|{where}"


class DayPartition(InputPartition):
    """One update day of cursor paging."""

    def __init__(self, harvest: int, day: str):
        super().__init__(day)
        self.harvest = harvest
        self.day = day


class OffsetPartition(InputPartition):
    """Neighbouring offsets of one offset walk; the ``last`` ones go on to the newest total."""

    def __init__(self, harvest: int, since: str, offsets: list[int], last: bool):
        super().__init__((since, offsets[0]))
        self.harvest = harvest
        self.last = last
        self.since = since
        self.offsets = offsets


class _Fetcher:
    def __init__(self, options: dict):
        self.options = options
        self.transport = _load_transport(options)
        self.max_retries = int(options.get("max_retries", "3"))
        self.backoff = float(options.get("backoff_seconds", "1.0"))

    def attempts(self, request: dict) -> Iterator[tuple[int, int, str | None, dt.datetime]]:
        """Yield (attempt, status, body, fetched_at) until a usable answer or the last retry."""
        for attempt in range(1, self.max_retries + 1):
            request = {**request, "attempt": attempt}
            fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            try:
                status, body = self.transport(request, self.options)
            except (OSError, urllib.error.URLError) as err:
                status, body = NO_ANSWER, str(err)
            yield attempt, status, body, fetched
            if usable(status, body):
                return
            time.sleep(self.backoff * (2 ** (attempt - 1)))
        raise RuntimeError(f"request failed after {self.max_retries} attempts: {request_key(request)}")


def _message(body: str | None) -> dict:
    try:
        parsed = json.loads(body) if body else {}
    except ValueError:
        return {}
    message = parsed.get("message") if isinstance(parsed, dict) else None
    return message if isinstance(message, dict) else {}


def usable(status: int, body: str | None) -> bool:
    """Whether a response is a readable page of works."""
    return status == 200 and isinstance(_message(body).get("items"), list)


class WorksApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.mode = self.options.get("mode", "cursor")
        if self.mode not in ("cursor", "offset"):
            raise ValueError("option 'mode' must be 'cursor' or 'offset'")
        self.rows = int(self.options.get("page_size", "20"))

    def partitions(self):
        now = int((dt.datetime.now(dt.timezone.utc) - FIRST_RUN).total_seconds())
        harvest = int(self.options.get("run", now)) * HARVEST_STRIDE
        if self.mode == "cursor":
            start, end = _day(self.options["from"]), _day(self.options["until"])
            days = (end - start).days + 1
            return [DayPartition(harvest + i, (start + dt.timedelta(days=i)).isoformat())
                    for i in range(max(days, 0))]
        since = _day(self.options["since"]).isoformat()
        first = {"mode": "offset", "update_from": since, "offset": 0, "rows": self.rows}
        total = 0
        for _, status, body, _ in _Fetcher(self.options).attempts(first):
            if usable(status, body):
                total = int(_message(body).get("total-results") or 0)
        offsets = list(range(0, max(total, 1), self.rows)) or [0]
        per_task = int(self.options.get("pages_per_task", "50"))
        return [OffsetPartition(harvest, since, offsets[i:i + per_task], i + per_task >= len(offsets))
                for i in range(0, len(offsets), per_task)]

    def read(self, partition):
        fetcher = _Fetcher(self.options)
        if isinstance(partition, DayPartition):
            yield from self._walk_cursor(fetcher, partition.harvest, partition.day)
        else:
            yield from self._walk_offsets(fetcher, partition)

    def _walk_cursor(self, fetcher: _Fetcher, harvest: int, day: str):
        cursor, seq = "*", 0
        while cursor is not None:
            request = {"mode": "cursor", "update_from": day, "update_until": day, "cursor": cursor,
                       "rows": self.rows}
            nxt = None
            for attempt, status, body, fetched in fetcher.attempts(request):
                seq += 1
                yield (harvest * PAGE_STRIDE + seq, harvest, "backfill",
                       _day(day), _day(day), cursor, None, attempt, fetched, status, body)
                if usable(status, body):
                    message = _message(body)
                    items = message.get("items") or []
                    nxt = message.get("next-cursor") if items else None
            cursor = nxt

    def _walk_offsets(self, fetcher: _Fetcher, partition: OffsetPartition):
        harvest, offset = partition.harvest, partition.offsets[0]
        end = partition.offsets[-1] + self.rows
        while offset < end:
            request = {"mode": "offset", "update_from": partition.since, "offset": offset,
                       "rows": self.rows}
            first = offset // self.rows * fetcher.max_retries
            for attempt, status, body, fetched in fetcher.attempts(request):
                yield (harvest * PAGE_STRIDE + first + attempt, harvest, "daily",
                       _day(partition.since), None, None, offset, attempt, fetched, status, body)
                if partition.last and usable(status, body):
                    end = max(end, int(_message(body).get("total-results") or 0))
            offset += self.rows


class WorksApiDataSource(DataSource):
    """``spark.read.format("works_api")``: landed responses of a paged harvest."""

    @classmethod
    def name(cls) -> str:
        return "works_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WorksApiReader(self.options)


def register(spark) -> None:
    """Make ``format("works_api")`` available in ``spark``."""
    spark.dataSource.register(WorksApiDataSource)
