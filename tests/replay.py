"""Captured API responses served in place of a live service."""

from __future__ import annotations

import json

from worksight.sources.api import request_key


def replay_transport(request: dict, options: dict) -> tuple[int, str | None]:
    """Serve captured responses from the JSON-lines file in option ``replay_file``.

    Each line is ``{"key": ..., "responses": [[status, body], ...]}``; the
    n-th attempt of a request gets the n-th response (the last one repeats).
    Unknown requests get an empty page.
    """
    path = options["replay_file"]
    cache = _REPLAY_CACHE.get(path)
    if cache is None:
        cache = {}
        with open(path, encoding="utf-8") as fh:
            for line in fh:
                if line.strip():
                    entry = json.loads(line)
                    cache[entry["key"]] = entry["responses"]
        _REPLAY_CACHE[path] = cache
    responses = cache.get(request_key(request))
    if not responses:
        return 200, json.dumps({"status": "ok", "message": {"items": [], "total-results": 0}})
    status, body = responses[min(request["attempt"] - 1, len(responses) - 1)]
    return status, body


_REPLAY_CACHE: dict[str, dict] = {}
