"""Abstract cleaning, tokenisation and phrase matching on edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from worksight.functions.text import (
    PYTHON_WHITESPACE,
    jats_paragraphs,
    keyword_tokens,
    strip_jats,
    token_line,
    tokenize,
)

ABSTRACTS = [
    # (input, strip_jats, jats_paragraphs)
    ("<jats:title>Abstract</jats:title><jats:p>One.</jats:p><jats:p>Two.</jats:p>",
     "AbstractOne.Two.", "One.\nTwo."),
    ("<jats:p>H<jats:sub>2</jats:sub>O</jats:p>", "H2O", "H<jats:sub>2</jats:sub>O"),
    ('<jats:p id="p1">Text</jats:p>', "Text", ""),
    ("plain text", "plain text", ""),
    ("\n <jats:p>a\nb</jats:p> \n", "a\nb", "a\nb"),
    ("<p>x &amp; y</p>", "<p>x &amp; y</p>", ""),
    ("<jats:p>open", "open", ""),
    ("<jats:p></jats:p><jats:p> k </jats:p>", "k", "\n k "),
    ("</jats:a <jats:b>c>d", "d", ""),
    (None, "", ""),
    ("\u3000\x85 edge \xa0", "edge", ""),
]


def test_abstract_rules(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in ABSTRACTS], "a string")
    got = df.select(strip_jats(F.col("a")), jats_paragraphs(F.col("a"))).collect()
    assert [tuple(r) for r in got] == [(s, p) for _, s, p in ABSTRACTS]


def test_whitespace_matches_python():
    assert sorted(PYTHON_WHITESPACE) == sorted(c for c in map(chr, range(0x110000)) if c.isspace())


TOKENS = [
    ("The <jats:italic>Robust</jats:italic> way", ["the", "robust", "way"]),
    ("covid-19 isn't", ["covid", "isn", "t"]),
    ("</jats:a <jats:b>c>d", ["c", "d"]),
    ("\u0130lkokul AN\u00c1LISIS", ["i", "lkokul", "an\u00e1lisis"]),
    ("zero\u200bwidth \ufb01ne", ["zero", "width", "\ufb01ne"]),
    ("<i>E. coli</i>", ["i", "e", "coli", "i"]),
    ("", []),
    (None, []),
]


def test_tokenize(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKENS], "t string")
    got = [r[0] for r in df.select(tokenize(F.col("t"))).collect()]
    assert got == [want for _, want in TOKENS]


def test_token_line_phrase_contiguity(spark):
    df = spark.createDataFrame(
        [("Climate change. Change climate",), ("climate, x change",), ("climatechange",)], "t string"
    )
    lines = [r[0] for r in df.select(token_line(F.col("t"))).collect()]
    assert [" climate change " in line for line in lines] == [True, False, False]
    assert [" change climate " in line for line in lines] == [True, False, False]


@pytest.mark.parametrize(
    "keyword,tokens",
    [("  Improved ", ["improved"]), ("Climate  Change", ["climate", "change"]),
     ("ANÁLISIS", ["análisis"]), ("¿?!", []), (None, []), ("co2", ["co"])],
)
def test_keyword_tokens(keyword, tokens):
    assert keyword_tokens(keyword) == tokens


def test_prefilter_never_rejects_a_match(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from worksight.functions.text import contains_phrase, may_contain_phrase, token_line

    pieces = st.sampled_from(["Rob", "ust", "ROBUST", "robust", " ", ".", "<jats:italic>", "</jats:italic>",
                              "İ", "análisis", "ANÁLISIS", "-", "\n", "x", "ust<jats:p>"])
    texts = st.lists(st.lists(pieces, max_size=8).map("".join), min_size=20, max_size=40)

    @settings(max_examples=5, deadline=None)
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "t string")
        for tokens in (["robust"], ["análisis"], ["robust", "x"]):
            exact = contains_phrase(token_line(F.col("t")), tokens)
            bad = df.where(exact & ~may_contain_phrase(F.col("t"), tokens)).count()
            assert bad == 0

    check()
