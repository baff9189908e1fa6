"""Schemas of raw work records, API pages and the flat corpus.

Raw JSON is always read with an explicit schema: inference would scan the
data twice and could type the same field differently from file to file.
Keys other than those listed here are ignored by the JSON reader, which is
how column pruning reaches the raw records.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUTHOR = T.StructType(
    [
        T.StructField("given", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

CREATED = T.StructType(
    [
        T.StructField("date-time", T.StringType()),
        T.StructField("date-parts", T.ArrayType(T.ArrayType(T.IntegerType()))),
    ]
)

WORK = T.StructType(
    [
        T.StructField("DOI", T.StringType()),
        T.StructField("title", T.ArrayType(T.StringType())),
        T.StructField("author", T.ArrayType(AUTHOR)),
        T.StructField("abstract", T.StringType()),
        T.StructField("created", CREATED),
    ]
)

# A dump file: one JSON document holding the works.
DUMP = T.StructType([T.StructField("items", T.ArrayType(WORK))])

# An API response envelope; each key is optional.
PAGE = T.StructType(
    [
        T.StructField(
            "message",
            T.StructType(
                [
                    T.StructField("items", T.ArrayType(WORK)),
                    T.StructField("next-cursor", T.StringType()),
                    T.StructField("total-results", T.LongType()),
                ]
            ),
        )
    ]
)

# The syntax probe: a document wrapped in brackets must parse as an array of
# exactly one object.  The parser skips every field it does not know, so no
# value is built; text after the object makes the array malformed.
SYNTAX_PROBE = T.ArrayType(T.StructType([T.StructField("_probe", T.StringType())]))

# The five text fields every ingest route writes.
FLAT_FIELDS = ["doi", "title", "authors", "abstract", "creation_date"]

FLAT_WORKS = T.StructType(
    [T.StructField(c, T.StringType()) for c in FLAT_FIELDS]
    + [
        T.StructField("route", T.StringType()),
        T.StructField("update_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

FLAT_WORK_COLUMNS = [f.name for f in FLAT_WORKS.fields]

API_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("harvest_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("update_from", T.DateType()),
        T.StructField("update_until", T.DateType()),
        T.StructField("request_cursor", T.StringType()),
        T.StructField("request_offset", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SENTIMENT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("grain", T.StringType()),
    ]
)

DUMP_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Rows a route appends to the corpus, with the request they came from so a
# rerun can skip requests already stored.
INGESTED = T.StructType(
    [
        T.StructField("route", T.StringType()),
        T.StructField("harvest_id", T.LongType()),
        T.StructField("request_cursor", T.StringType()),
        T.StructField("request_offset", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FLAT_FIELDS]
    + [T.StructField("update_date", T.DateType())]
)
