"""Each corpus operator on small tables against plain Python, odd rows included."""

from __future__ import annotations

import json
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from shuffles import shuffled_rows

from worksight.llm import (
    bloom,
    components,
    decontamination,
    filter_cascade,
    licenses,
    line_duplicates,
    mixing,
    near_duplicates,
    quality_network,
    quality_rules,
    sharding,
    token_files,
    url_rules,
)

# Extra columns whose names the operators use inside.
SCHEMA = "doc_id long, text string, id long, key string, times int, items string, n long"


def prose(seed: int, n: int = 60) -> list[str]:
    rng = np.random.default_rng(seed)
    return [f"w{x}" for x in rng.integers(0, 5000, n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long texts, and a null and a repeated id."""
    texts = [(1, " ".join(prose(1))), (1, " ".join(prose(1))), (2, None), (3, ""), (4, " \n "),
             (None, " ".join(prose(2))), (5, "# $ % " * 30), (6, " ".join(prose(3, 40_000))),
             (7, "aé 中 \U0001F600"), (5, " ".join(prose(4)))]
    return spark.createDataFrame([(i, t, 9, "k", 3, "x", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=str)


def test_quality_measures_by_hand(spark):
    text = "a b c d e x a b c d e\nsame line\nsame line\n| #"
    row = quality_rules.ledger(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols) == (17, 29, 2)
    assert (row.n_dup_lines, row.n_repeat_words, row.n_lines) == (1, 10, 4)


def test_quality_policies_and_ablation(odd, empty):
    entries = quality_rules.ledger(odd)
    assert entries.count() == odd.count()
    kept = quality_rules.keep_passing(odd)
    assert kept.columns == odd.columns
    assert ids(kept) == [1, 1, 5, 6, None]
    report = {r["rule"]: (r["n_failed"], r["n_only_this"]) for r in quality_rules.ablation(entries).collect()}
    assert report["too_few_words"] == (4, 3)
    assert report["symbols"][0] == 1
    assert quality_rules.ledger(empty).count() == quality_rules.keep_passing(empty).count() == 0


def test_near_duplicates_group_copies_and_edits(spark, empty):
    base = prose(10, 200)
    edited = [*base[:100], "changed", *base[101:]]
    half = [*base[:100], *prose(11, 100)]
    rows = [(5, " ".join(base)), (3, " ".join(base)), (4, " ".join(edited)), (9, " ".join(half)),
            (7, None), (8, ""), (6, "two words"), (2, "Two, words!"), (2, "Two, words!"), (None, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates.groups(docs).collect()}
    assert found == {5: 3, 3: 3, 4: 3, 9: 9, 7: 7, 8: 7, 6: 2, 2: 2, None: None}
    assert ids(near_duplicates.keep_one(docs)) == [2, 3, 7, 9, None]
    assert near_duplicates.groups(empty).count() == near_duplicates.keep_one(empty).count() == 0


def test_one_text_of_each_group_stays_without_or_under_one_id(spark):
    texts = [" ".join(prose(400 + i)) for i in range(6)]
    rows = [(None, t) for t in texts[:3]] + [(1, t) for t in texts[3:]] + [(None, texts[0]), (None, texts[3])]
    rows += [(None, None), (None, "")]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == sorted(
        [(0, t) for t in texts[:3]] + [(1, t) for t in texts[3:]] + [(0, "")])


def test_rates_apply_to_texts_without_or_under_one_id(spark):
    docs = spark.createDataFrame([(None, "drop"), (None, "keep"), (1, "drop"), (1, "keep")], "doc_id long, text string")
    rates = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"),
                        F.when(F.col("text") == "drop", 0.0).otherwise(1.0).alias("rate"))
    assert [r["text"] for r in mixing.repeat_by_rate(docs, rates).collect()] == ["keep", "keep"]


def test_near_duplicates_do_not_depend_on_hubs(spark, monkeypatch):
    with_hubs = near_duplicates._candidates
    monkeypatch.setattr(near_duplicates, "_candidates", lambda nodes: with_hubs(nodes).limit(0))
    rng, rows = np.random.default_rng(9), []
    for k in range(60):
        text = prose(500 + k % 3, 200)
        for place in rng.integers(0, 200, rng.integers(0, 6)):
            text[place] = f"edit{k}"
        rows.append((k, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hashes = {r["doc_id"]: np.array(r["h"], np.int64).view(np.uint64) for r in docs.select(
        "doc_id", near_duplicates.shingles(F.col("text")).alias("h")).collect()}
    want = {k: k for k in hashes}
    for a in hashes:
        for b in range(a):
            if near_duplicates.alignment(hashes[a], hashes[b]) >= near_duplicates.SIMILARITY:
                low, high = sorted((want[a], want[b]))
                want = {k: low if root == high else root for k, root in want.items()}
    assert 3 < len(set(want.values())) < 60
    assert {r["doc_id"]: r["group_id"] for r in near_duplicates.groups(docs).collect()} == want


def test_alignment_needs_order_and_distinct_shingles():
    x = np.arange(100, dtype=np.uint64)
    assert near_duplicates.alignment(x, x) == 1
    assert near_duplicates.alignment(x, np.roll(x, 50)) < 0.8
    line = np.full(500, 7, np.uint64)
    assert near_duplicates.alignment(np.r_[x, line], np.r_[x + np.uint64(1000), line]) < 0.1


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(5, 5), (101, 100)]
    found = dict(components.connected(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(21)} | {k: 100 for k in range(100, 130)}


def test_decontamination_against_brute_force(spark, odd, empty):
    items = [(1, " ".join(prose(20, 30))), (2, "Exact short Item"), (3, None), (4, ""), (5, " ".join(prose(20, 30)))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    inside = " ".join(prose(20, 30)[8:22])
    rows = [(1, f"before {inside} after"), (2, " ".join(prose(20, 30)[:12])), (3, None), (3, "exact, SHORT item"),
            (4, "exact short item " * 2), (4, "exact short item " * 2), (5, " ".join(prose(21, 400)) + " " + inside)]
    found = decontamination.contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"]), r["contaminated"]) for r in found.collect())
    assert got == [(1, 16, 14, ("1", "5"), True), (2, 12, 0, (), False), (3, 0, 0, (), False),
                   (3, 3, 3, ("2",), True), (4, 6, 6, ("2",), True), (4, 6, 6, ("2",), True),
                   (5, 414, 14, ("1", "5"), False)]
    assert ids(decontamination.drop_contaminated(odd, bench)) == ids(odd)
    assert decontamination.contamination(odd, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.contamination(empty, bench).count() == 0


def test_token_files_round_trip(odd, empty, spark):
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(str(path))
    spaced = spark.createDataFrame(
        [(20 + i, t) for i, t in enumerate([" a  b", "a \n b", "it's <|endoftext|> x ", "tab\t x", "a  b"])],
        "doc_id long, text string").select("doc_id", "text", *(F.lit(None).alias(c) for c in odd.columns[2:]))
    docs = odd.unionByName(spaced).where("doc_id is not null")
    want = sorted((r["doc_id"], zlib.crc32(np.array(
        [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4"))) for r in docs.collect())
    got = token_files.read_digests(token_files.write_tokens(docs, path.read_text())).collect()
    assert sorted((r["doc_id"], r["ids_crc32"]) for r in got) == want
    at = 0
    for row in sorted(got, key=lambda r: r["start"]):
        assert row["start"] == at
        at += row["n_tokens"]
    assert token_files.read_digests(token_files.write_tokens(empty, path.read_text())).count() == 0


def test_remembered_pieces_encode_as_whole_texts():
    encoder = token_files.Encoder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text())
    rng = np.random.default_rng(7)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "a", "word", "don't", "'s", "\u00e9", "\u00df",
             "9", "12", "\u00b2", ",", "?!", "_", "\u4e2d", "\U0001F642", "\u0301", "\x00", "`", "[", "<|endoftext|>"]
    for n in rng.integers(0, 10, 5_000):
        text = "".join(rng.choice(parts, n))
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == whole, repr(text)


def test_vocabularies_with_other_rules_encode_whole_texts():
    rules = json.loads(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text())
    usual = rules["pre_tokenizer"]
    digits = {"type": "Sequence", "pretokenizers": [{"type": "Digits", "individual_digits": True}, usual]}
    for changed in ({"pre_tokenizer": digits}, {"normalizer": {"type": "Lowercase"}},
                    {"pre_tokenizer": usual | {"add_prefix_space": True}}):
        encoder = token_files.Encoder(json.dumps(rules | changed))
        for text in ("In 2024 and 1999", "A word", "", "12 345  x"):
            whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == whole, (changed, text)


def test_token_files_split_rows_without_ids(spark):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    docs = spark.range(4000).select(F.when(F.col("id") % 4 == 0, F.col("id")).alias("doc_id"),
                                    F.concat(F.lit("text "), F.repeat(F.col("id").cast("string"), 300)).alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = token_files.write_tokens(docs, vocabulary)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts.where("first is null").count() > 3
    got = [r["doc_id"] for r in token_files.read_digests(parts).orderBy("start").collect()]
    assert got == [None] * 3000 + list(range(0, 4000, 4))


def test_shards_fit_their_limit(odd, empty):
    many = odd.withColumn("text", F.explode(F.array_repeat("text", 50)))
    found = sharding.assign(many, 30_000).collect()
    assert len(found) == many.count()
    sizes: dict[str, list[int]] = {}
    for row in found:
        sizes.setdefault(row["shard"], []).append(row["n_bytes"])
    assert all(sum(s) <= 30_000 or len(s) == 1 for s in sizes.values())
    assert sharding.assign(empty, 1000).count() == 0


@pytest.mark.parametrize("limit", [2_000, 1 << 30])
def test_shards_hold_all_rows_and_columns(odd, empty, scratch, limit):
    many = odd.withColumn("text", F.explode(F.array_repeat("text", 20)))
    written = sharding.write_shards(many, limit, f"{scratch}/shards")
    assert written.columns == [*many.columns, "shard"]
    assert sorted(map(repr, written.drop("shard").collect())) == sorted(map(repr, many.collect()))
    folders = {p.name.removeprefix("shard=") for p in Path(scratch, "shards").glob("shard=*")}
    assert folders == {r["shard"] for r in written.select("shard").distinct().collect()}
    sizes = written.groupBy("shard").agg(
        F.sum(sharding.row_bytes(written, many.columns)).alias("n_bytes"), F.count(F.lit(1)).alias("n"))
    assert sizes.where((F.col("n_bytes") > limit) & (F.col("n") > 1)).count() == 0
    assert sharding.write_shards(empty, limit).count() == 0


def test_filter_cascade_is_exact(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("key % 7 = 0").unionByName(universe.limit(1).select(F.lit(None).cast("string").alias("key")))
    cascade = filter_cascade.FilterCascade(listed, universe, bits_per_key=3)
    assert len(cascade.levels) > 2
    assert universe.where(cascade.contains(F.col("key")) != (F.col("key") % 7 == 0)).count() == 0


def test_filter_cascade_of_more_keys_than_one_filter_holds(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BITS", 1 << 12)
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = filter_cascade.FilterCascade(universe.where("key % 7 = 0"), universe)
    assert len(cascade.levels[0].parts) > 4 and len(cascade.levels) < 8
    assert universe.where(cascade.contains(F.col("key")) != (F.col("key") % 7 == 0)).count() == 0
    kept = bloom.keep_possible(universe, "key", universe.where("key % 7 = 0"), "key")
    assert kept.where("key % 7 = 0").count() == 2858


def test_url_rules(spark):
    urls = ["https://A.Example.ORG/en/12?q=/es/", "http://org/", "http://org", "x.org/", None, "ftp://b.bad.net#://org/",
            "http://notexample.org/es/1", "http://example.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    got = [tuple(r) for r in url_rules.judge(pages, rules, ["bad"]).orderBy("page_id").collect()]
    assert got == [(0, "a.example.org", "/en/12", "example.org/en/1", "block"), (1, "org", "/", "org/", "allow"),
                   (2, "org", "", None, "allow"), (3, "", "", None, "allow"), (4, "", "", None, "allow"),
                   (5, "b.bad.net", "", None, "block"), (6, "notexample.org", "/es/1", "org/", "allow"),
                   (7, "example.org", "/es/", "example.org/es/", "block")]


@pytest.mark.parametrize("crowd", [1, 32])
def test_lines_one_edit_apart(spark, odd, monkeypatch, crowd):
    monkeypatch.setattr(line_duplicates, "CROWD", crowd)
    line = "a line of more than sixteen characters"
    rows = [(1, f"{line}\nshort\n\n{line}"), (2, line.replace("more", "mure")), (3, line + "s\nshirt\nshort"),
            (4, line.replace("line", "lime") + "\n" + line.replace("than", "then")), (5, None), (6, line[3:])]
    found = line_duplicates.duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: (r["n_lines"], r["duplicates"]) for r in found.collect()}
    assert got == {1: (4, [3]), 2: (1, [0]), 3: (3, [0, 2]), 4: (2, [0, 1]), 5: (1, []), 6: (1, [])}
    cleaned = line_duplicates.drop_lines(odd)
    assert cleaned.columns == odd.columns and cleaned.count() == odd.count()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, line: str, times: int) -> str:
    for _ in range(times):
        at, kind = int(rng.integers(0, len(line))), rng.integers(0, 3)
        line = line[:at] + ["", "é", "é" + line[at]][kind] + line[at + 1 :]
    return line


def test_banded_distance_against_plain_one():
    rng = np.random.default_rng(3)
    for _ in range(400):
        a = "".join(rng.choice(list("ab"), rng.integers(5, 80)))
        b = changed(rng, a, rng.integers(0, 4))
        for limit in range(4):
            assert line_duplicates.within(a, b, limit) == (edits(a, b) <= limit), (a, b, limit)


@pytest.mark.parametrize("crowd", [1, 32])
def test_duplicate_lines_against_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_duplicates, "CROWD", crowd)
    rng = np.random.default_rng(5)
    bases = [" ".join(prose(600 + i, 8)) for i in range(4)] + ["short one"]
    texts = ["\n".join(changed(rng, bases[rng.integers(0, 5)], rng.integers(0, 3)) for _ in range(rng.integers(1, 5)))
             for _ in range(40)]
    # Repeated rows, and different texts without an id or under one.
    rows = [(None if i % 3 == 0 else i // 4, t) for i, t in enumerate(texts + texts[:6])] + [(None, texts[0])] * 2 + [(2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    seen, want, left = [], [], []
    for doc_id, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        again, lines = [], (text or "").split("\n")
        for at, line in enumerate(lines):
            near = [s for s in seen if s == line or min(len(s), len(line)) >= line_duplicates.SHORTEST and edits(s, line) <= 1]
            if line and near:
                again.append(at)
            seen.append(line)
        want.append((doc_id, len(lines), again))
        left.append((doc_id, None if text is None else "\n".join(x for at, x in enumerate(lines) if at not in again)))
    assert sorted(map(repr, map(tuple, line_duplicates.duplicates(docs).collect()))) == sorted(map(repr, want))
    assert sorted(map(repr, map(tuple, line_duplicates.drop_lines(docs).collect()))) == sorted(map(repr, left))


def test_very_long_lines_cost_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(line_duplicates, "CROWD", 2)
    long = " ".join(prose(700, 20_000))
    rows = [(i, long[:-9] + f"{i:09d}") for i in range(9)] + [(9, long[:-9] + "00000000"), (10, long[:-9] + "987654321")]
    found = line_duplicates.duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in found if r["duplicates"]) == list(range(1, 10))


def test_texts_that_share_a_passage_are_not_all_paired(spark, monkeypatch):
    kept, store, with_hubs = {}, near_duplicates.stored, near_duplicates._candidates
    monkeypatch.setattr(near_duplicates, "stored", lambda df, name: kept.update({name: store(df, name)}) or kept[name])
    monkeypatch.setattr(near_duplicates, "_candidates", lambda nodes: with_hubs(nodes).limit(0))
    monkeypatch.setattr(near_duplicates, "COMMON", 0)
    passage = prose(1, 30)
    texts = [prose(1000 + i, 70) + passage for i in range(200)]
    # Copies of the first twenty with another last word.
    texts += [text[:-1] + ["other"] for text in texts[:20]]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates.groups(docs).collect()}
    assert found == {i: i % 200 for i in range(220)}
    assert kept["separated-pairs"].count() < 220


def test_mixing_reaches_targets(spark, odd, empty):
    rows = [(i, " ".join(prose(100 + i) + (["marker"] * 3 if i % 4 == 0 else []))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 120").select(
        F.col("doc_id").alias("id"), F.when(F.col("doc_id") % 4 == 0, "marked").otherwise("plain").alias("domain"))
    posteriors = mixing.domain_posteriors(docs, labels, ["plain", "marked"])
    total = sum(mixing.expected_tokens(posteriors, 2))
    rates = mixing.fit_rates(posteriors, [total / 2, total / 2]).collect()
    marked = sum(r["rate"] * r["n_tokens"] * r["posterior"][1] for r in rates)
    # Rates near 1 count for a little too.
    assert abs(marked - total / 2) < 0.005 * total and min(r["rate"] for r in rates) >= 0
    same = mixing.domain_posteriors(odd, labels.limit(0), ["plain", "marked"])
    assert ids(mixing.repeat_by_rate(odd, mixing.fit_rates(same, [1.0, 1.0]))) == []
    assert mixing.fit_rates(mixing.domain_posteriors(empty, labels, ["plain", "marked"]), [1.0, 1.0]).count() == 0


def test_fractions_of_rates_meet_totals(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    rates = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"),
                        F.element_at(F.array(*map(F.lit, [0.0, 0.25, 1.0, 1.5])), (F.col("doc_id") % 4 + 1).cast("int")).alias("rate"))
    times = {r[0]: r[1] for r in mixing.repeat_by_rate(docs, rates).groupBy(F.col("doc_id") % 4).count().collect()}
    assert 0 not in times and times[2] == 1000
    assert abs(times[1] - 250) < 60 and abs(times[3] - 1500) < 60


def test_mixing_tells_whole_words_from_their_beginnings(spark):
    toxic, clean = "worthless", "worthy"
    docs = spark.createDataFrame([(i, f"{toxic if i % 2 else clean} {' '.join(prose(i, 20))}") for i in range(80)], "doc_id long, text string")
    labels = docs.where("doc_id < 60").select(F.col("doc_id").alias("id"), F.when(F.col("doc_id") % 2 == 1, "toxic").otherwise("other").alias("domain"))
    found = mixing.domain_posteriors(docs, labels, ["other", "toxic"]).where("id >= 60").collect()
    assert len(found) == 20 and all((r["posterior"][1] > 0.5) == (r["id"] % 2 == 1) for r in found)


def test_mixing_learns_from_every_label(spark, monkeypatch):
    kept, store = {}, mixing.stored
    monkeypatch.setattr(mixing, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    docs = spark.range(20_500).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 1, "worthless").otherwise("worthy").alias("text"))
    labels = docs.select(F.col("doc_id").alias("id"), F.when(F.col("doc_id") % 2 == 1, "toxic").otherwise("other").alias("domain"))
    mixing.domain_posteriors(docs, labels, ["other", "toxic"])
    assert kept["labelled-documents"].count() == 20_500


def test_mixing_shuffles_only_texts_with_a_label(spark):
    texts = spark.range(4000).select("id", F.concat(F.lit("text "), "id").alias("text"))
    labels = texts.where("id % 100 = 0").select("id", F.lit(1.0).alias("label"))
    shuffled, before = [], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for limit in ("-1", "10m"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        found = mixing._labelled(texts, labels)
        shuffled.append(shuffled_rows(found))
        assert found.count() == 40
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Small tables take the way of large ones, so that disk grows evenly.
    assert shuffled[0] == shuffled[1] and 80 <= shuffled[0] < 200


def test_documents_that_stay_once_are_not_shuffled(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    rates = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"),
                        F.when(F.col("doc_id") % 100 == 0, 0.0).otherwise(1.0).alias("rate"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    kept = mixing.repeat_by_rate(docs, rates)
    shuffled = shuffled_rows(kept)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert kept.count() == 3960 and shuffled < 200


def test_quality_network_learns(spark, odd, empty):
    good = [" ".join(prose(300 + i)) for i in range(60)]
    poor = [re.sub(" ", "%% ", text) for text in good]
    net = quality_network.train(8 * (good[:40] + poor[:40]), 8 * ([1] * 40 + [0] * 40))
    assert all(quality_network.score(net, t) > 0.7 for t in good[40:])
    assert all(quality_network.score(net, t) < 0.3 for t in poor[40:])
    found = quality_network.scores(odd, net).collect()
    assert len(found) == odd.count() and all(0 <= r["score"] <= 1 for r in found)
    untrained = quality_network.fit(odd, spark.createDataFrame([], "id long, label int"))
    assert quality_network.scores(empty, untrained).count() == 0


def test_license_mentions(spark, odd, empty):
    rows = [(1, "Released under the MIT License. UNDER THE MIT license"), (2, "under the mit"), (3, None),
            (4, "x " + licenses.LICENSES[0].text), (5, "Permission granted to any person obtaining software")]
    got = [tuple(r)[:7] for r in licenses.mentions(
        spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got == [(1, 9, 2, 1, 5, "mit", "mit"), (2, 3, 0, None, None, "", ""), (3, 0, 0, None, None, "", ""),
                   (4, 30, 0, None, None, "", "mit"), (5, 7, 0, None, None, "", "")]
    assert licenses.mentions(odd).count() == odd.count()
    assert licenses.mentions(empty).count() == 0


def test_profiles_never_rule_out_shared_shingles():
    rng = np.random.default_rng(6)
    counts = lambda hashes: np.frombuffer(near_duplicates.profile(hashes), "<u2").astype(int)
    for size in (0, 1, 300, 20_000):
        a, b = (rng.integers(0, 2 * size + 1, size).astype(np.uint64) for _ in range(2))
        shared = len(np.intersect1d(a, b))
        assert shared <= np.minimum(counts(a), counts(b)).sum() <= min(len(np.unique(a)), len(np.unique(b)))
    crowded = np.arange(70_000, dtype=np.uint64) * np.uint64(near_duplicates.PROFILE)
    assert np.minimum(counts(crowded), counts(crowded[::2])).sum() >= 35_000
