"""A table holding the latest version of every work, merged as rows land.

Each micro-batch stores the latest versions of its own works in a folder of
its own, and readers keep the latest version over all folders, with the
precedence of :func:`worksight.operators.versions.latest_per_doi`.  A batch
therefore costs what its own rows cost, however large the table is, and no
stored row is ever rewritten: a replay replaces only its own folder, and a
crash leaves everything else as it was.  A late-landing older version never
wins.  Rows with a NULL or empty DOI are not merged.

:func:`compact` drops the outdated versions when they have become many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from worksight import schemas
from worksight.operators.versions import latest_per_doi
from worksight.streaming import runner, sinks


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of every work merged so far."""
    stored = sinks.read_batches(spark, table_dir, schemas.FLAT_WORKS)
    return latest_per_doi(stored.select(*schemas.FLAT_WORK_COLUMNS))


def start_upsert(rows: DataFrame, table_dir: str, checkpoint_dir: str,
                 every: str | None = None) -> StreamingQuery:
    """Merge a stream of corpus rows into the latest-version table."""
    store = sinks.append_per_batch(table_dir, checkpoint_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        store(latest_per_doi(batch), batch_id)

    return runner.start(rows, run, checkpoint_dir, every)


def compact(spark: SparkSession, table_dir: str, new_dir: str) -> None:
    """Begin a table in ``new_dir`` with one version of each work in ``table_dir``.

    Run it while the stream is stopped, then start the stream on ``new_dir``
    with the checkpoint it had.
    """
    sinks.write_batch(read_table(spark, table_dir), f"{new_dir.rstrip('/')}/stream=compacted", 0)
