"""Column expressions for the identifier, title and author fields of a work."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def work_doi(doi: Column) -> Column:
    """The identifier as given, with no case folding; '' when missing."""
    return F.coalesce(doi, F.lit(""))


def first_title(title: Column) -> Column:
    """First element of the title array, markup kept; '' when absent.

    ``get`` returns NULL past the end, where ``title[0]`` would throw under
    ANSI mode.
    """
    return F.coalesce(F.get(title, 0), F.lit(""))


def author_name(author: Column) -> Column:
    """Given name, one space, family name; the space stays if a part is missing."""
    return F.concat(
        F.coalesce(author["given"], F.lit("")),
        F.lit(" "),
        F.coalesce(author["family"], F.lit("")),
    )


def author_list(authors: Column) -> Column:
    """Author names in input order joined by ', '; '' when there are none."""
    return F.coalesce(F.array_join(F.transform(authors, author_name), ", "), F.lit(""))
