"""Column expressions for abstracts, titles and keyword tokens.

Everything here is a built-in Spark expression (regular expressions, ``lower``,
array functions), so it runs inside whole-stage code generation on the
executors and needs no Python worker.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's ``str.strip()`` treats as white space:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.  Spark's ``trim`` removes spaces only.
PYTHON_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Opening and closing JATS tags, each removed in its own pass: the text from
# "<jats:" (or "</jats:") up to the next ">", across newlines.
_OPEN_JATS = r"<jats:[^>]*>"
_CLOSE_JATS = r"</jats:[^>]*>"
# One left-to-right pass over both kinds, as the tokenizer reads text.
_ANY_JATS = r"</?jats:[^>]*>"
# Bodies of attribute-free paragraphs, up to the next closing tag.
_PARAGRAPH = r"(?s)<jats:p>(.*?)</jats:p>"
_LETTER_RUN = r"\p{L}+"
_NON_LETTERS = r"\P{L}+"


def strip_jats(text: Column) -> Column:
    """Delete opening then closing JATS tags and trim Python white space.

    Other markup (``<p>``, entities) is kept and nothing is inserted where a
    tag was, so a section title is glued to the next word.  NULL gives ''.
    """
    no_open = F.regexp_replace(text, _OPEN_JATS, "")
    no_tags = F.regexp_replace(no_open, _CLOSE_JATS, "")
    return F.coalesce(F.btrim(no_tags, F.lit(PYTHON_WHITESPACE)), F.lit(""))


def jats_paragraphs(text: Column) -> Column:
    """Bodies of ``<jats:p>`` elements without attributes, joined by newlines.

    Inner tags stay and nothing is trimmed; text outside such paragraphs is
    lost, so untagged abstracts give ''.  NULL gives ''.
    """
    bodies = F.regexp_extract_all(text, F.lit(_PARAGRAPH), 1)
    return F.coalesce(F.array_join(bodies, "\n"), F.lit(""))


def token_source(text: Column) -> Column:
    """Text the analytics tokenise: JATS tags removed, then lower-cased."""
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), _ANY_JATS, ""))


def tokenize(text: Column) -> Column:
    """Maximal runs of Unicode letters of the tag-free, lower-cased text."""
    return F.regexp_extract_all(token_source(text), F.lit(_LETTER_RUN), 0)


def token_line(text: Column) -> Column:
    """The tokens as one string, each surrounded by single spaces.

    ``' a b c '`` contains ``' b c '`` exactly when ``b c`` is a contiguous
    run of tokens, because tokens never contain spaces.  Matching a phrase
    this way is one regular-expression pass and a substring search, with no
    array materialised.
    """
    spaced = F.regexp_replace(token_source(text), _NON_LETTERS, " ")
    return F.concat(F.lit(" "), spaced, F.lit(" "))


def keyword_tokens(keyword: str | None) -> list[str]:
    """Tokens of a keyword, computed on the driver before any job starts."""
    if keyword is None:
        return []
    return regex.findall(_LETTER_RUN, keyword.lower())


def keyword_tokens_col(keyword: Column) -> Column:
    """Tokens of a keyword column (no tag removal); NULL gives []."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(keyword), F.lit(_LETTER_RUN), 0),
        F.array().cast("array<string>"),
    )


def phrase_pattern(tokens: list[str]) -> str:
    """The search string that :func:`token_line` must contain for a phrase."""
    return " " + " ".join(tokens) + " "


def contains_phrase(line: Column, tokens: list[str]) -> Column:
    """True when ``tokens`` occur contiguously in a :func:`token_line`."""
    return F.instr(line, phrase_pattern(tokens)) > 0


def may_contain_phrase(text: Column, tokens: list[str]) -> Column:
    """A cheap necessary condition for :func:`mentions_phrase`.

    Without a JATS tag, the token source is just the lower-cased text, so
    every token of a matching phrase is a substring of it.  With a tag, a
    removed tag may join two pieces of a word, so such rows always pass on
    to the exact test.  Substring searches cost far less than the regular
    expressions of :func:`token_line`.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    each = [F.instr(lowered, t) > 0 for t in tokens]
    all_tokens = each[0]
    for cond in each[1:]:
        all_tokens = all_tokens & cond
    return (F.instr(F.coalesce(text, F.lit("")), "jats:") > 0) | all_tokens


def mentions_phrase(text: Column, tokens: list[str]) -> Column:
    """True when ``tokens`` occur contiguously among the tokens of ``text``.

    The exact test runs only on rows that pass :func:`may_contain_phrase`
    (``AND`` evaluates its right side only when the left side holds).
    """
    return may_contain_phrase(text, tokens) & contains_phrase(token_line(text), tokens)
