"""License mentions by a positional index of rare words.

Every license template is a sequence of words with key phrases that must be
there.  The index lists, for each template, the places of its rarest words by
document frequency over the corpus.  A text looks its words up; finds that
agree on where the template would begin support one another, and a place with
enough support is verified by its key phrases.  Short notices are templates
whose only key phrase is the notice itself.

Null and empty texts have no words and no license.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksight.llm.expressions import words

# Rare words indexed per template, and the share of them that must agree on a place.
INDEXED = 8
SUPPORT = 0.5
# Words by which a key phrase may be off its place in the template.
SLACK = 6


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    notice: bool = False  # a phrase that names a license by itself

    @property
    def words(self) -> list[str]:
        return split(self.text)


NOTICES = (
    Template("mit", "under the MIT License", notice=True),
    Template("apache-2", "Apache License Version 2", notice=True),
    Template("cc-by-nc", "CC BY NC", notice=True),
)
# The opening words of well-known public licenses and their notices.
LICENSES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
             "this software and associated documentation files (the Software), to deal in the "
             "Software without restriction", ("permission is hereby granted free of charge",)),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose "
             "with or without fee is hereby granted", ("with or without fee is hereby granted",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, "
             "are permitted provided that the following conditions are met",
             ("redistribution and use in source and binary forms",)),
    Template("gpl", "licensed under the GNU General Public License", ("gnu general public license",)),
    Template("lgpl", "under the terms of the GNU Lesser General Public License",
             ("gnu lesser general public license",)),
    Template("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0",
             ("mozilla public license",)),
    Template("cc0", "dedicated to the public domain under CC0 1.0 Universal", ("cc0 1 0 universal",)),
)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split(text: str | None) -> list[str]:
    """Words of ``text`` with A-Z lower-cased."""
    return _WORD.findall((text or "").translate(_LOWER))


def word_rarity(docs: DataFrame, templates: tuple[Template, ...], text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency of every template word over all of ``docs``."""
    vocabulary = sorted({w for t in templates for w in t.words})
    known = F.array_intersect(words(docs[text_col]), F.array(*map(F.lit, vocabulary)))
    counts = dict(docs.select(F.explode(known).alias("word")).groupBy("word").count().collect())
    total = docs.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


class Scanner:
    """The index over ``templates`` for given word rarities."""

    def __init__(self, templates: tuple[Template, ...], rarity: dict[str, float]):
        self.templates = templates
        self.postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self.indexed: list[int] = []
        for t, template in enumerate(templates):
            tokens = template.words
            rare = sorted(range(len(tokens)), key=lambda i: (-rarity.get(tokens[i], math.inf), i))
            rare = rare[: 1 if template.notice else INDEXED]
            self.indexed.append(len(rare))
            for place in rare:
                self.postings[tokens[place]].append((t, place))

    def scan(self, tokens: list[str]) -> list[tuple[int, int, float]]:
        """Verified finds as (template, first word, share of indexed words that agree)."""
        support: Counter[tuple[int, int]] = Counter()
        for word in self.postings.keys() & set(tokens):
            places = [i for i, w in enumerate(tokens) if w == word]
            support.update((t, i - place) for t, place in self.postings[word] for i in places)
        found = []
        for (t, start), votes in support.items():
            share = votes / self.indexed[t]
            if share >= SUPPORT and self._verified(self.templates[t], tokens, start):
                found.append((t, start, share))
        return sorted(found)

    @staticmethod
    def _verified(template: Template, tokens: list[str], start: int) -> bool:
        own = template.words
        if template.notice:
            return start >= 0 and tokens[start : start + len(own)] == own
        near = f" {' '.join(tokens[max(0, start - SLACK) : max(0, start + len(own) + SLACK)])} "
        return all(f" {phrase} " in near for phrase in template.key_phrases)


def mentions(docs: DataFrame, notices: tuple[Template, ...] = NOTICES,
             licenses: tuple[Template, ...] = LICENSES, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Per document the places of notices and the labels of all licenses found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    notices alone; ``score`` is the best support of any find.
    """
    templates = notices + licenses
    scanner = Scanner(templates, word_rarity(docs, templates, text_col))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = split(text.as_py())
                found = scanner.scan(tokens)
                base = [f for f in found if templates[f[0]].notice]
                starts = [start for _, start, _ in base]
                label = lambda finds: ",".join(sorted({templates[t].label for t, _, _ in finds}))
                rows.append((len(tokens), len(base), min(starts, default=None), max(starts, default=None),
                             label(base), label(found), max((s for _, _, s in found), default=0.0)))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), types)] if rows else [
                pa.array([], kind) for kind in types]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], names)

    names = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        scanned, f"id {id_type}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double").withColumnRenamed("id", id_col)
