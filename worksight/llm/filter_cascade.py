"""Exact membership in a key list by a cascade of Bloom filters.

The first filter holds the listed keys.  The keys of the corpus that it lets
through by mistake go into a second filter, the listed keys that this one lets
through into a third, and so on until no mistake is left.  Over all keys of
the corpus the answer is exact, and looking a key up needs no join.

The first filter is sized so that it lets through about as many other keys as are
listed.  All levels together so follow the list's length, and hardly the corpus.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksight.llm import bloom
from worksight.llm.expressions import stored


class FilterCascade:
    """Levels alternate between listed keys and other keys wrongly let through."""

    def __init__(self, listed: DataFrame, universe: DataFrame, bits_per_key: int = 12):
        """``listed`` and ``universe`` have one column, ``key``; nulls are in neither."""
        listed = stored(listed.where("key is not null").distinct(), "listed-keys")
        others = universe.where("key is not null").distinct()
        per_listed = universe.agg(F.approx_count_distinct("key")).first()[0] / max(1, listed.count())
        # A key that isn't listed passes with a chance of (hashes / bits per key) ** hashes.
        first_bits = max(bits_per_key, ceil(bloom.HASHES * per_listed ** (1 / bloom.HASHES)))
        self.levels: list[bloom.BloomFilter] = []
        holds, lets_through = listed, others.join(listed, "key", "left_anti")
        while not self.levels or not holds.isEmpty():
            level = bloom.build(holds, "key", bits_per_key if self.levels else first_bits, seed=1000 * len(self.levels))
            self.levels.append(level)
            wrong = stored(lets_through.where(level.may_contain(F.col("key"))), "let-through")
            holds, lets_through = wrong, holds

    def contains(self, key: Column) -> Column:
        """Whether ``key``, which must be of the universe or listed, is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(self.levels[i].may_contain(key), answer).otherwise(i % 2 == 1)
        return answer
