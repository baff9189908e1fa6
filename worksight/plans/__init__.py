"""Analytics and ingest plans built from the operators."""
