"""Readers and decoders for landed tables, dump files and API responses."""
