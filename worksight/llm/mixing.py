"""Mixing documents so that domains reach target shares of the tokens.

A document belongs to several domains at once, by probability.  A classifier
trained on a labelled table gives these probabilities.  Then every document
gets a rate (how often it should appear) such that the expected tokens per
domain meet the targets: non-negative least squares by projected gradient
steps from a rate of 1, with a small weight that keeps rates near 1.

Spark sums each domain's tokens; the driver only sees those sums.  Null and
empty texts have no words and get the probabilities of an empty text.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksight.llm import bloom
from worksight.llm.expressions import bind, stored, text_key, words

# Words and stems that tell the domains of labelled documents apart best.
FEATURES = 4_000
# Words also count by their first letters, so that unseen endings of a known word are known too.
STEM = 5
# Weight of rates near 1 against exact targets, as a share of all tokens.  Without
# it, targets that no mix reaches would throw out all documents in doubt.
NEAR_ONE = 0.001
# Fitting ends when the gradient is this small, as a share of all tokens.
TOLERANCE = 0.001
MAX_STEPS = 50


def _features(found: Column) -> Column:
    """The distinct words among ``found`` and their stems; a short word is its own stem."""
    return F.array_distinct(F.concat(found, F.transform(found, lambda word: F.substring(word, 1, STEM))))


def _telling_words(learning: DataFrame) -> list[str]:
    """Words whose presence depends most on the label, by the chi-squared statistic."""
    sizes = {row["label"]: row["n"] for row in learning.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    seen = learning.select("label", F.explode("tokens").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_all"), *(F.count_if(F.col("label") == k).alias(f"n_{i}") for i, k in enumerate(sizes)))
    expected = [F.col("n_all") * (n / total) for n in sizes.values()]
    chi = sum(((F.col(f"n_{i}") - e) ** 2 / e for i, e in enumerate(expected)), F.lit(0.0))
    ranked = seen.where("n_all > 1").select("word", chi.alias("chi")).orderBy(F.desc("chi"), "word").limit(FEATURES)
    return [row["word"] for row in ranked.collect()]


def _labelled(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``texts`` with their labels; few texts without one are shuffled."""
    # Equal ids of different types have different hashes.
    if texts.schema["id"].dataType == labels.schema["id"].dataType:
        texts = bloom.keep_possible(texts, "id", labels, "id")
    # Labels are hashed, so that texts need not be sorted, however many there are.
    return texts.join(labels.hint("shuffle_hash"), "id")


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str],
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_tokens`` and the ``posterior`` of each of ``domains`` for every document.

    ``text_key`` tells apart different texts under one id or without an id.
    ``labelled`` gives the domain of some documents (``id``, ``domain``); all of them
    are learned from.  Without any label all domains are equally likely.
    """
    known = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    labels = stored(labelled.where(F.col("domain").isin(domains) & F.col("id").isNotNull())
                    .select("id", known.cast("double").alias("label")), "labels")
    tokens = lambda rows: rows.withColumn("t", bind(words(F.col("text")), lambda found: F.struct(
        F.size(found).cast("long").alias("n_tokens"), _features(found).alias("tokens")))).drop("text").select(
        "*", "t.*").drop("t")
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    rows = tokens(texts.withColumn("text_key", text_key(F.col("text"))))
    learning = stored(tokens(_labelled(texts, labels)), "labelled-documents")
    if learning.select("label").distinct().count() < 2:
        only = learning.first()
        shares = [float(k == only["label"]) if only else 1 / len(domains)
                  for k in range(len(domains))]
        return stored(rows.select("id", "text_key", "n_tokens", F.array(*map(F.lit, shares)).alias("posterior")),
                      "posteriors")
    known_words = _telling_words(learning)
    if not known_words:
        known_words = [""]
    presence = CountVectorizerModel.from_vocabulary(known_words, "tokens", "features", binary=True)
    # Fitting passes over the features more than once.
    found = stored(presence.transform(learning).select("features", "label"), "features")
    model = LogisticRegression(family="multinomial", maxIter=30, regParam=0.001).fit(found)
    # Domains after the last labelled one are unknown to the model.  The model's column is
    # named once and outside of lambdas, where it would run again for every domain.
    posterior = F.slice(F.concat(vector_to_array("probability"), F.array_repeat(F.lit(0.0), len(domains))),
                        1, len(domains))
    return stored(model.transform(presence.transform(rows)).select(
        "id", "text_key", "n_tokens", posterior.alias("posterior")), "posteriors")


def _rate(pull: np.ndarray) -> Column:
    """A rate of 1 moved along the posteriors by ``pull`` and projected to be non-negative."""
    moved = sum((F.get("posterior", F.lit(k)) * float(x) for k, x in enumerate(pull)), F.lit(0.0))
    return F.greatest(1.0 - moved, F.lit(0.0))


def fit_rates(posteriors: DataFrame, targets: list[float]) -> DataFrame:
    """``posteriors`` with a ``rate`` per document that brings domains to ``targets`` tokens.

    Minimises the squared distance to the targets plus ``NEAR_ONE`` times that
    of the rates to 1 (weighted by tokens), over non-negative rates.
    """
    n = len(targets)
    pull = np.zeros(n)
    p = [F.get("posterior", F.lit(k)) for k in range(n)]
    tokens = F.col("n_tokens")
    sums = [F.sum(tokens), *(F.sum(F.col("rate") * tokens * x) for x in p), *(
        F.sum(F.when(F.col("rate") > 0, tokens * a * b)) for a in p for b in p)]
    for _ in range(MAX_STEPS):
        row = posteriors.withColumn("rate", _rate(pull)).agg(
            *(s.alias(f"s{i}") for i, s in enumerate(sums))).first()
        total, *found = (x or 0.0 for x in row)
        gradient = np.array(found[:n]) - targets - NEAR_ONE * total * pull
        if not total or np.abs(gradient).max() <= TOLERANCE * total:
            break
        # Scaled by how the documents with a rate above zero answer a pull.
        answer = np.array(found[n:]).reshape(n, n) + NEAR_ONE * total * np.eye(n)
        pull = pull + np.linalg.solve(answer, gradient)
    return posteriors.withColumn("rate", _rate(pull))


def expected_tokens(posteriors: DataFrame, n_domains: int) -> list[float]:
    """Tokens of each domain if every document appears once."""
    sums = posteriors.agg(*(F.sum(F.col("n_tokens") * F.get("posterior", F.lit(k))).alias(f"s{k}")
                            for k in range(n_domains))).first()
    return [x or 0.0 for x in sums]


def repeat_by_rate(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Each document as often as its rate says.

    The fraction of a rate is the chance of one more appearance, drawn by a hash of
    the document, so that domain totals are met on average and runs agree.
    ``rates`` has an ``id``, ``text_key`` and ``rate`` per document; rows of
    ``docs`` without a rate stay once.
    """
    drawn = F.pmod(F.xxhash64("id", "text_key"), F.lit(1 << 20)) / (1 << 20)
    whole = F.floor("rate")
    times = whole + (F.col("rate") - whole > drawn).cast("int")
    changed = stored(rates.select("id", "text_key", times.cast("int").alias("times")).where("times != 1")
                     .groupBy("id", "text_key").agg(F.max("times").alias("times")), "changed-rates")
    # Most documents stay once, and need not be shuffled for that.
    may_change = bloom.membership(changed, "text_key")(text_key(docs[text_col]))
    times = F.coalesce(changed["times"], F.lit(1))
    row = F.struct(*(docs[c] for c in docs.columns))
    same = docs[id_col].eqNullSafe(changed["id"]) & (text_key(docs[text_col]) == changed["text_key"])
    return docs.where(~may_change).union(docs.where(may_change).join(changed, same, "left").select(
        F.explode(F.array_repeat(row, times)).alias("row")).select("row.*"))
