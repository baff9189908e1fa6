"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents; ``queries`` applies
them to the tables below a folder.  Nothing outside this package imports it.
"""
