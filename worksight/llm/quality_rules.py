"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps what was measured
and one bit per failed rule, so a policy (a set of rules that reject) can be
changed, compared or taken apart later without reading a text again.

Null and empty texts have no words and fail ``too_few_words``.  Each row is
judged on its own; repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksight.llm.expressions import bind, windows

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

# Each rule's bit is its position here; new rules go to the end.
RULES = {
    "too_few_words": lambda m: m.n_words < 10,
    "repeated_windows": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "duplicate_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "shouting": lambda m: 10 * m.n_capitals > 3 * m.word_chars,
    "word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words),
}


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a version name."""

    version: str
    rejects: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rejects)


BASE = Policy("base-1", ("too_few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(RULES))


def _covered(starts: Column) -> Column:
    """Words inside the windows that begin at the sorted ``starts``."""
    after = F.transform(starts, lambda s, i: F.least(
        F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(after, F.lit(0).cast("bigint"), lambda total, n: total + n)


def _repeated_starts(hashes: Column) -> Column:
    """Sorted starts of the windows whose hash occurs at least twice."""
    placed = F.sort_array(F.transform(hashes, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    alike = lambda a, b: F.coalesce(a["w"] == b["w"], F.lit(False))
    return bind(placed, lambda p: F.sort_array(F.transform(
        F.filter(p, lambda x, i: alike(x, F.get(p, i + 1)) | alike(x, F.get(p, i - 1))),
        lambda x: x["i"])))


def _repeat_words(tokens: Column) -> Column:
    return bind(windows(tokens, WINDOW, F.xxhash64), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint")
    ).otherwise(bind(_repeated_starts(w), _covered)))


def measures(text: Column) -> Column:
    """A struct of all counts the rules need, over the whole of ``text``.

    ``n_repeat_words`` counts the words inside five-word windows found twice
    or more, the first included; windows are compared by 64-bit hash.
    """
    text = F.coalesce(text, F.lit(""))
    tokens = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda chars: F.length(text) - F.length(F.regexp_replace(text, chars, ""))
    counts = {
        "n_words": bind(tokens, lambda t: F.struct(
            F.size(t).alias("n"), F.length(F.array_join(t, "")).alias("chars"),
            _repeat_words(t).alias("repeated"))),
        "n_lines": bind(lines, lambda x: F.struct(
            F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))),
    }
    return bind(F.struct(*(c.alias(k) for k, c in counts.items())), lambda c: F.struct(
        c.n_words.n.cast("long").alias("n_words"),
        c.n_words.chars.cast("long").alias("word_chars"),
        count("[#*$%&|<>]+").cast("long").alias("n_symbols"),
        c.n_lines.again.cast("long").alias("n_dup_lines"),
        c.n_words.repeated.cast("long").alias("n_repeat_words"),
        c.n_lines.n.cast("long").alias("n_lines"),
        count(r"\p{Lu}+").cast("long").alias("n_capitals"),
    ))


def failed_rules(measured: Column) -> Column:
    """One bit per failed rule, as a long."""
    bits = [F.when(rule(measured), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, rule in enumerate(RULES.values())]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def passes(failed: Column, policy: Policy) -> Column:
    """Whether no rule of ``policy`` is among the failure bits."""
    return failed.bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, every measurement, and the failure bits in ``failed``."""
    entry = bind(measures(docs[text_col]), lambda m: F.struct(
        m.alias("measured"), failed_rules(m).alias("failed")))
    return docs.select(docs[id_col], entry.alias("entry")).select(
        id_col, "entry.measured.*", "entry.failed")


def keep_passing(docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``policy`` accepts, with all their columns."""
    return docs.where(bind(measures(docs[text_col]), lambda m: passes(failed_rules(m), policy)))


def ablation(entries: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it rejects.

    The ledger is first reduced to one row per combination of failure bits.
    """
    patterns = entries.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    rejecting = F.col("failed").bitwiseAND(F.lit(policy.mask).cast("long"))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, name in enumerate(RULES) if name in policy.rejects))
    return (
        patterns.select(rejecting.alias("rejecting"), "n", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(F.sum(F.when(F.col("rejecting").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))
                   .otherwise(0)).alias("n_failed"),
             F.sum(F.when(F.col("rejecting") == F.col("r.bit"), F.col("n"))
                   .otherwise(0)).alias("n_only_this"))
    )
