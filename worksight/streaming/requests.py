"""Keyword requests answered as they arrive, against the stored corpus.

Each micro-batch of requests is validated; invalid ones are stored with
their reason in a quarantine folder, valid ones are answered in one job
over the whole corpus (see :mod:`worksight.plans.requests`).  Answers and
quarantined requests are stored per micro-batch, so a replay after a
restart replaces its own output and no request is answered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from worksight.plans.requests import answer_requests, validate_requests
from worksight.streaming import runner, sinks

ANSWERS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("period", T.StringType()),
        T.StructField("n_docs", T.LongType()),
        T.StructField("sentiment", T.DoubleType()),
    ]
)
REJECTED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def start_answering(requests: DataFrame, flat_works: DataFrame, lexicon: DataFrame,
                    answers_dir: str, rejected_dir: str, checkpoint_dir: str,
                    every: str | None = None) -> StreamingQuery:
    """Answer a stream of keyword requests over a static corpus."""

    def run(batch: DataFrame, batch_id: int) -> None:
        checked = validate_requests(batch).persist()
        try:
            sinks.write_batch(
                checked.where("NOT valid").select("request_id", "reason"), rejected_dir, batch_id
            )
            sinks.write_batch(answer_requests(checked, flat_works, lexicon), answers_dir, batch_id)
        finally:
            checked.unpersist()

    return runner.start(requests, run, checkpoint_dir, every)


def read_answers(spark, answers_dir: str) -> DataFrame:
    """All answers stored so far."""
    return sinks.read_batches(spark, answers_dir, ANSWERS).drop(sinks.BATCH_COLUMN)
