"""Scholarly-work metadata on Spark: ingest, clean, and keyword analytics.

Work records (DOI, titles, authors, JATS-marked abstracts, creation dates)
land from JSON dump files and paged API harvests.  This package flattens them
into one corpus and answers two questions over it, in batch or as streams:
how the sentiment around a keyword moves over a date range, and which words
are most frequent.
"""

__version__ = "0.1.0"
