"""Builders of landed API responses for tests.

All bodies, cursors and works here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from worksight import schemas

DAY = dt.date(2024, 2, 26)


def body(items=None, next_cursor=None, total=None, extra=None) -> str:
    message = {"facets": {}, "items-per-page": 20}
    if items is not None:
        message["items"] = items
    if next_cursor is not None:
        message["next-cursor"] = next_cursor
    if total is not None:
        message["total-results"] = total
    env = {"status": "ok", "message-type": "work-list", "message": message}
    env.update(extra or {})
    return json.dumps(env)


def work(doi, title=None, abstract=None, date_time=None, parts=None, authors=None):
    w = {"DOI": doi, "publisher": "ignored"}
    if title is not None:
        w["title"] = title
    if abstract is not None:
        w["abstract"] = abstract
    if authors is not None:
        w["author"] = authors
    created = {}
    if date_time is not None:
        created["date-time"] = date_time
    if parts is not None:
        created["date-parts"] = parts
    if created:
        w["created"] = created
    return w


def page(page_id, harvest_id, route, *, cursor=None, offset=None, status=200, text=None,
         fetched_minute=None, update_from=DAY):
    fetched = dt.datetime(2024, 2, 26, 4, 0) + dt.timedelta(minutes=fetched_minute or page_id)
    until = update_from if route == "backfill" else None
    return (page_id, harvest_id, route, update_from, until, cursor, offset, 1, fetched, status, text)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.API_PAGES)
