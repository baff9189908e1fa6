"""A trained sentiment model as an alternative to the lexicon.

The lexicon scores only the words it lists.  The model learns a weight for
every word from works the lexicon labels clearly (score above or below
zero), so it can also score works whose abstracts use none of the lexicon's
words.  It is a Spark ML pipeline - hashed term frequencies, IDF weighting,
logistic regression - trained and applied on the executors.

A work's model score is ``2 * P(positive) - 1``, in ``[-1, 1]``; the keyword
series can average it per period in place of the lexicon score.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksight.functions.text import tokenize
from worksight.plans.sentiment import work_scores
from worksight.session import checkpoint_root
from worksight.sources.tables import is_directory

NUM_FEATURES = 1 << 16
SEED = 7
# Readers rate few abstracts with many words: most words get no weight at all.
FEW_WORDS = {"maxIter": 50, "regParam": 0.01, "elasticNetParam": 1.0, "standardization": False}


def labelled_works(works: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Works (one per DOI) with tokens and a lexicon label where the score is not 0."""
    scores = work_scores(works, lexicon)
    return (
        works.select("doi", tokenize(F.col("abstract")).alias("tokens"))
        .join(scores, "doi")
        .withColumn(
            "label", F.when(F.col("score") > 0, 1.0).when(F.col("score") < 0, 0.0)
        )
    )


def sentiment_pipeline(regression: LogisticRegression) -> Pipeline:
    """Hashed term frequencies, IDF weighting and logistic regression."""
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            regression,
        ]
    )


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the pipeline on the works the lexicon labels."""
    regression = LogisticRegression(maxIter=20, regParam=0.01, elasticNetParam=0.0)
    return sentiment_pipeline(regression).fit(labelled.where(F.col("label").isNotNull()))


def model_scores(model: PipelineModel, works: DataFrame) -> DataFrame:
    """``doi``, the model score in ``[-1, 1]`` and the predicted polarity of each work."""
    tokens = works.select("doi", tokenize(F.col("abstract")).alias("tokens"))
    scored = model.transform(tokens)
    p_pos = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "doi",
        (p_pos * 2 - 1).alias("model_score"),
        F.when(F.col("prediction") == 1.0, F.lit("positive")).otherwise(F.lit("negative")).alias(
            "predicted_polarity"
        ),
    )


def held_out_accuracy(labelled: DataFrame, fraction: float = 0.2) -> float:
    """Accuracy on a held-out share of the labelled works (a driver-side scalar)."""
    usable = labelled.where(F.col("label").isNotNull())
    train_part, test_part = usable.randomSplit([1 - fraction, fraction], seed=SEED)
    model = train(train_part)
    predicted = model.transform(test_part)
    row = predicted.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()
    return float(row[0]) if row and row[0] is not None else float("nan")


def scorer(model: PipelineModel) -> Callable[[DataFrame], DataFrame]:
    """A trained model as the ``scorer`` of a keyword series."""
    def score(rows: DataFrame) -> DataFrame:
        scored = model.transform(rows.withColumn("tokens", tokenize(F.col("text"))))
        return scored.withColumn("score", vector_to_array(F.col("probability"))[1] * 2 - 1)

    return score


def rated_training_rows(rated: DataFrame) -> DataFrame:
    """Abstracts that readers rated positive or negative and that are not held out, with their label."""
    return rated.where("NOT held_out AND rating IN ('positive', 'negative')").select(
        tokenize(F.col("abstract")).alias("tokens"), (F.col("rating") == "positive").cast("double").alias("label"))


def rated_model(rated: DataFrame) -> PipelineModel:
    """The model trained on readers' ratings, stored once for each state of the ratings.

    It lies in the cluster's shared folder under a name made from the ratings it
    was trained on.  New ratings give a new model; the same ones load the stored.
    """
    rows = rated_training_rows(rated)
    state = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("tokens", "label").cast("decimal(38,0)"))).first()
    if not state[0]:
        raise ValueError("there are no rated abstracts to train on")
    path = f"{checkpoint_root(rated.sparkSession)}/sentiment-model-{state[0]}-{state[1]}"
    # The data of a model is written last, so a folder with it is whole.
    if not is_directory(rated.sparkSession, f"{path}/stages"):
        save(sentiment_pipeline(LogisticRegression(**FEW_WORDS)).fit(rows), path)
    return load(path)


def evaluate(rated: DataFrame, lexicon: DataFrame, model: PipelineModel) -> DataFrame:
    """How well the lexicon and the model predict held-out ratings; a score from 0 on counts as positive."""
    judged = rated.where("held_out AND rating IN ('positive', 'negative')").select(
        "rating_id", "abstract", F.col("abstract").alias("text"), (F.col("rating") == "positive").alias("liked"))
    by_lexicon = work_scores(judged, lexicon, key="rating_id").join(judged.select("rating_id", "liked"), "rating_id")
    scored = by_lexicon.select(F.lit("lexicon").alias("scorer"), F.col("score").cast("double"), "liked").unionByName(
        scorer(model)(judged).select(F.lit("model").alias("scorer"), "score", "liked"))
    up, liked = F.col("score") >= 0, F.col("liked")
    counts = scored.groupBy("scorer").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.count_if(up & liked).alias("true_positive"), F.count_if(up & ~liked).alias("false_positive"),
        F.count_if(~up & ~liked).alias("true_negative"), F.count_if(~up & liked).alias("false_negative"))
    # A scorer without any rating to judge it by still has its row.
    scorers = rated.sparkSession.createDataFrame([("lexicon",), ("model",)], "scorer string")
    names = [c for c in counts.columns if c != "scorer"]
    return scorers.join(counts, "scorer", "left").fillna(0, names).withColumn(
        "accuracy", F.try_divide(F.col("true_positive") + F.col("true_negative"), F.col("n_rated")))


def save(model: PipelineModel, path: str) -> None:
    """Store a trained pipeline (replacing an earlier one at ``path``)."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    """A pipeline stored by :func:`save`."""
    return PipelineModel.load(path)
