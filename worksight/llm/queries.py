"""The operators over whole tables below a folder, with their production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksight.llm import (
    decontamination,
    embedding_duplicates,
    licenses,
    line_duplicates,
    mixing,
    near_duplicates,
    periodic_runs,
    quality_network,
    quality_rules,
    sharding,
    token_files,
    url_rules,
    whitening,
)
from worksight.sources.tables import read_table

# Shares of all tokens in a training mix.
TARGET_SHARES = {"clean": 0.95, "low_quality": 0.05, "toxic": 0.0}

SHARD_BYTES = 64 << 20

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Host names of advertising, gambling and spam.
UNWANTED_NAMES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's rule measurements, failure bits and verdict."""
    entries = quality_rules.ledger(read_table(spark, sf_dir, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(F.col("failed"), quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(F.col("failed"), quality_rules.STANDARD).alias("kept"),
        "failed",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = decontamination.contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    found = near_duplicates.groups(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "group_id")


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's token ids lie in the token files, and their checksum."""
    return token_digests(read_table(spark, sf_dir, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    """``docs`` written as token files and read back."""
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    return token_files.read_digests(token_files.write_tokens(docs, vocabulary))


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often every document should appear for the domains to reach their target shares."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(
        F.col("quality") == 1, "clean")
    names = list(TARGET_SHARES)
    posteriors = mixing.domain_posteriors(
        docs, labels.select(F.col("doc_id").alias("id"), domain.alias("domain")), names)
    total = sum(mixing.expected_tokens(posteriors, len(names)))
    rates = mixing.fit_rates(posteriors, [total * TARGET_SHARES[name] for name in names])
    return rates.select(
        F.col("id").alias("doc_id"), "n_tokens",
        *(F.get("posterior", F.lit(k)).alias(f"p_{name}") for k, name in enumerate(names)), "rate")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` mixed so that toxic text has no share and all other text keeps its amount.

    Each document stays once or goes, whichever is nearer its rate: no clean one is
    lost by chance, and none is repeated.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "other")
    posteriors = mixing.domain_posteriors(
        docs, labels.select(F.col("doc_id").alias("id"), domain.alias("domain")), ["other", "toxic"])
    other, _ = mixing.expected_tokens(posteriors, 2)
    rates = mixing.fit_rates(posteriors, [other, 0.0])
    return mixing.repeat_by_rate(docs, rates.withColumn("rate", (F.col("rate") >= 0.5).cast("double")))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each web page may be used, and the rule that says so."""
    return url_rules.judge(read_table(spark, sf_dir, "pages"), URL_RULES, UNWANTED_NAMES)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard that each document was written to, and its bytes there."""
    docs = read_table(spark, sf_dir, "documents")
    written = sharding.write_shards(docs, SHARD_BYTES)
    return written.select("doc_id", sharding.row_bytes(written, docs.columns).alias("n_bytes"), "shard")


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices and license texts in every document."""
    return licenses.mentions(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by a network that has not seen the held-out labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, sf_dir, "documents")
    labelled = read_table(spark, sf_dir, "labels").where(~held_out).select(
        F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scored = quality_network.scores(docs, quality_network.fit(docs, labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def duplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lines of every document that stood before in the corpus."""
    found = line_duplicates.duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_lines", F.size("duplicates").cast("long").alias("n_duplicates"),
                        "duplicates")


def run_digests(docs: DataFrame) -> DataFrame:
    """The most repetitive run of every document, with checksums of all runs and of the collapsed text."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    top = F.reduce("runs", none, lambda best, run: F.when(best.isNull() | more(run, best), run).otherwise(best))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return periodic_runs.periodic_runs(docs).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first whitened coordinates of every embedding."""
    return whitening.whitened_rows(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding; the one with a component's smallest id is kept."""
    found = embedding_duplicates.near_duplicates(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
