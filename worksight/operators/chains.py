"""Cursor chains of backfill harvests, ordered without walking them in one task.

Each usable backfill response (one per request) is a node; its successor is
the request of the same harvest whose cursor equals the node's
``next-cursor``, as long as the node has items.  A chain starts at the
request with cursor ``*``.

Positions are found by pointer doubling: ``jump[k]`` links every node to
the node ``2**k`` steps ahead, and the reached set grows from positions
``[0, 2**k)`` to ``[0, 2**(k+1))`` in round ``k``.  A chain of length L
needs about ``log2(L)`` rounds of two equi-joins each, all distributed; a
harvest's pages never have to fit in one task.  Each round's small result
is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksight.session import ensure_rdd_checkpoint_dir
from worksight.sources.pages import counted_pages, one_per_request

CHAIN_START = "*"
# Enough rounds for a chain of 2**62 pages; a cycle ends earlier because
# nodes already reached are never added again.
MAX_ROUNDS = 62


def chain_nodes(api_pages: DataFrame) -> DataFrame:
    """One node per backfill request: cursor, page, items and next cursor."""
    backfill = api_pages.where(F.col("route") == "backfill")
    pages = one_per_request(counted_pages(backfill))
    return pages.select(
        "harvest_id",
        F.col("request_cursor").alias("cursor"),
        "page_id",
        "n_items",
        "next_cursor",
    )


def _first_jumps(nodes: DataFrame) -> DataFrame:
    src = nodes.where(F.col("next_cursor").isNotNull() & (F.col("n_items") > 0)).alias("s")
    dst = nodes.alias("d")
    cond = (F.col("s.harvest_id") == F.col("d.harvest_id")) & (
        F.col("s.next_cursor") == F.col("d.cursor")
    )
    return src.join(dst, cond).select(
        F.col("s.page_id").alias("page_id"), F.col("d.page_id").alias("target")
    )


def chain_positions(api_pages: DataFrame) -> DataFrame:
    """Reached pages of every backfill chain: harvest, position, page and items."""
    spark = api_pages.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    nodes = chain_nodes(api_pages).checkpoint()
    jumps = _first_jumps(nodes).checkpoint()
    reached = (
        nodes.where(F.col("cursor") == CHAIN_START)
        .select("page_id", F.lit(0).cast("long").alias("position"))
        .checkpoint()
    )
    step = 1
    for _ in range(MAX_ROUNDS):
        ahead = (
            reached.join(jumps, "page_id")
            .select(F.col("target").alias("page_id"), (F.col("position") + step).alias("position"))
            .join(reached.select("page_id"), "page_id", "left_anti")
            .checkpoint()
        )
        if ahead.isEmpty():
            break
        reached = reached.unionByName(ahead).checkpoint()
        j2 = jumps.alias("b").select(F.col("page_id").alias("mid"), F.col("target").alias("t2"))
        jumps = (
            jumps.join(j2, jumps["target"] == j2["mid"])
            .select("page_id", F.col("t2").alias("target"))
            .checkpoint()
        )
        step *= 2
    return reached.join(nodes, "page_id").select(
        "harvest_id", F.col("position").cast("int"), "page_id", "n_items", "next_cursor"
    )


def cursor_chain_order(api_pages: DataFrame) -> DataFrame:
    """Each backfill harvest's reached pages in chain order."""
    return chain_positions(api_pages).select("harvest_id", "position", "page_id", "n_items")


def chain_status(api_pages: DataFrame) -> DataFrame:
    """Per backfill harvest: pages and items reached, completeness and resume cursor."""
    harvests = (
        api_pages.where(F.col("route") == "backfill")
        .groupBy("harvest_id")
        .agg(F.min("update_from").alias("update_from"), F.min("update_until").alias("update_until"))
    )
    last = F.max_by(F.struct("n_items", "next_cursor"), F.col("position"))
    per_chain = (
        chain_positions(api_pages)
        .groupBy("harvest_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_pages"),
            F.sum("n_items").cast("bigint").alias("n_items"),
            last.alias("last"),
        )
    )
    joined = harvests.join(per_chain, "harvest_id", "left")
    reached_any = F.col("n_pages").isNotNull()
    return joined.select(
        "harvest_id",
        "update_from",
        "update_until",
        F.coalesce("n_pages", F.lit(0)).alias("n_pages"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        (reached_any & (F.col("last.n_items") == 0)).alias("complete"),
        F.when(reached_any, F.col("last.next_cursor")).otherwise(F.lit(CHAIN_START)).alias(
            "resume_cursor"
        ),
    )


def cursor_chain_check(api_pages: DataFrame) -> DataFrame:
    """Whether each backfill harvest's chain was landed to its empty last page."""
    return chain_status(api_pages).select("harvest_id", "update_from", "n_pages", "n_items", "complete")


def backfill_resume_points(api_pages: DataFrame) -> DataFrame:
    """Cursor each unfinished backfill harvest must resume from, with its filter."""
    return chain_status(api_pages).where(~F.col("complete")).select(
        "harvest_id",
        "update_from",
        "update_until",
        "resume_cursor",
        F.col("n_items").alias("n_items_done"),
    )
