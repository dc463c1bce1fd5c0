"""The text operators against brute force, exact round trips and held-out labels."""

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import (byte_pairs, fingerprints, jobs, keyword_search, license_notices, near_duplicates, packing, quality,
                            recurring_lines, secrets, token_ids, toxicity)
from ledgerlens.llm.components import connected_components
from tests.compare import data_dir

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "lan mer nis pod rut".split()]


def _made_up(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies and odd cases."""
    rng = random.Random(3)
    base = [_made_up(rng, rng.choice([1, 3, 12, 60, 400])) for _ in range(60)]
    near = []
    for text in base[:30]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    return [*base, *base[:10], *near, None, "", " ", "\n", "a  b\t c ", "\U0001f600 1234 é don't", "X" * 5000, _made_up(rng, 20_000)]


@pytest.fixture
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _ranks(name="byte_bpe_multi_50k.tiktoken"):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name)) as lines:
        return byte_pairs.read_ranks(list(lines))


def test_near_duplicate_groups_equal_brute_force(docs, texts, empty):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set())
    group = list(range(len(texts)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicate_groups(docs, words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_members_of_a_hub_are_linked_across_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, 40).astype(np.uint64)) for _ in range(30)]
    rows = [(i, i, s) for i, s in enumerate(sets)]
    expected = {(a, b) for a in range(30) for b in range(30) if a != b and 100 * len(np.intersect1d(sets[a], sets[b])) >= 50 * len(np.union1d(sets[a], sets[b]))}
    assert set(near_duplicates._block_links(rows, rows, 50)) == expected


def test_sketch_estimates_similarity():
    a, b = np.arange(1, 1001, dtype=np.uint64), np.arange(201, 1201, dtype=np.uint64)
    same = np.mean(near_duplicates.similarity_sketch(a, 2000) == near_duplicates.similarity_sketch(b, 2000))
    assert abs(same - 800 / 1200) < 0.05
    assert len(set(near_duplicates.similarity_sketch(a[:1], 50).tolist())) == 50


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(50, 60), (60, 50), (70, 70)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 60: 50}


def test_byte_pairs_round_trip(docs, texts, empty):
    ranks = _ranks()
    coder = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_pairs.encode(docs, ranks)
    rows = {r["doc_id"]: r for r in coded.withColumn("back", byte_pairs.decode(F.col("ids"), ranks)).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["ids"] == coder.encode_ordinary(text or "") and bytes(rows[i]["back"]).decode() == (text or "")
    assert byte_pairs.encode(empty, ranks).count() == 0


def test_packing_places_every_id_once(docs, texts, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        tokenizer = file.read()
    coder = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=token_ids.byte_ranks(tokenizer), special_tokens={})
    pieces = packing.pack_documents(docs, tokenizer).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        ids, at = np.array([*coder.encode_ordinary(texts[i] or ""), 1], "<u4"), 0
        for p in own.itertuples():
            assert p.start == at and p.ids_crc32 == token_ids.ids_checksum(ids[at:at + p.length])
            at += p.length
        assert at == len(ids)
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 2048
    assert pieces["length"].sum() > 2048 * (pieces["sequence_id"].nunique() - 1)
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_packing_keeps_related_documents_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCS", 80)
    rng = random.Random(2)
    topics = [[a + b for a, b in zip(rng.choices(WORDS, k=12), rng.choices(WORDS, k=12))] for _ in range(20)]
    rows = [(i, " ".join(rng.choices(topics[i % 20], k=40))) for i in range(800)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), file.read()).toPandas()
    topic = pieces["doc_id"] % 20
    assert (topic == topic.groupby(pieces["sequence_id"]).transform(lambda t: t.mode()[0])).mean() > 0.6


def test_fingerprints_follow_the_next_document(docs, texts, empty):
    rows = fingerprints.fingerprint_neighbours(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        text, following = texts[r["doc_id"]] or "", texts[(r["doc_id"] + 1) % len(texts)] or ""
        changed = fingerprints.edited(text, following)
        expected = fingerprints._last_bytes(fingerprints.minima(fingerprints.shingle_hashes(changed))).tobytes().hex()
        assert r["edited_fingerprint"] == expected and r["n_chars"] == len(text)
    assert fingerprints.fingerprint_neighbours(empty).count() == 0


def test_word_shingles_of_many_texts_equal_those_of_each(texts):
    hashes = near_duplicates._WordHashes()
    for words in (1, 2, 5):
        for text, found in zip(texts, fingerprints.shingle_sets(texts, words, hashes)):
            assert np.array_equal(found, near_duplicates.shingle_set(text, words, hashes))
    assert fingerprints.shingle_sets([None, ""], 5, hashes)[0].size == 0


def test_members_pass_the_bitmap(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"))
    members = docs.where("doc_id % 40 = 7")
    passed = {r[0] for r in fingerprints.only_members(docs, members).collect()}
    assert passed >= set(range(7, 20_000, 40)) and len(passed) < 5_000
    assert fingerprints.only_members(docs, members.limit(0)).count() == 0


def test_bands_find_pairs_at_the_threshold():
    equal = np.random.default_rng(1).random((20_000, fingerprints.PERMUTATIONS // fingerprints.BAND, fingerprints.BAND)) < 0.8
    assert equal.all(axis=2).any(axis=1).mean() > 0.9995


@pytest.mark.parametrize("block", [512, 3])
def test_similar_documents_equal_brute_force(spark, empty, block, monkeypatch):
    monkeypatch.setattr(fingerprints, "PEER_BLOCK", block)
    rng = random.Random(5)
    texts = [None, "", "", "X" * 500, "X" * 600, "X" * 600]
    for _ in range(6):
        # Made-up near copies: the first of a group is far from most others, which are near each other.
        words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(300)]
        tails = [[rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)] for n in (45, 45, 8, 8, 8, 30, 30)]
        near = [" ".join(words + tail) for tail in tails]
        texts += [*near, near[0], near[3], near[3]]
    sets = [near_duplicates.shingle_set(t, 5, near_duplicates._WordHashes()) for t in texts]
    expected = {}
    for a, s in enumerate(sets):
        alike = [b for b in range(a) if len(s) and 100 * len(np.intersect1d(s, sets[b])) >= 80 * len(np.union1d(s, sets[b]))]
        expected |= {a: alike[0]} if alike else {}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = fingerprints.fingerprint_neighbours(docs)
    assert {r["doc_id"]: r["similar_to"] for r in fingerprints.similar_documents(prints, docs).collect()} == expected
    assert fingerprints.similar_documents(fingerprints.fingerprint_neighbours(empty), empty).count() == 0


def test_license_places(spark):
    rows = [(1, "Under the MIT license, as said: under\nthe MIT License"), (2, "mit under the license"), (3, None),
            (4, "word " * 500 + "Licensed under the Apache License, Version 2.0"), (5, "CC-BY-NC")]
    found = {r["doc_id"]: r for r in license_notices.license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["labels"]) == (2, 0, 6, "mit")
    assert found[2]["base_labels"] == "" and found[2]["first_word"] is None and found[3]["n_words"] == 0
    assert found[4]["first_word"] == 503 and found[4]["base_labels"] == "apache-2" and found[5]["base_labels"] == "cc-by-nc"


def test_recurring_lines_keep_one_copy(spark):
    long = " ".join(WORDS[:24])
    rows = [(1, f"own first line here\n{long}"), (2, f"another line of mine\n{long.replace(WORDS[9], 'else')}\nPage 12 of 30"),
            (3, "Page 4 of 31\nok"), (4, "ok"), (5, None), (6, "")]
    found = {r["doc_id"]: (r["text"], r["lines_dropped"], r["tag"]) for r in recurring_lines.drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string").withColumn("tag", F.lit("x"))).collect()}
    assert found == {1: (rows[0][1], 0, "x"), 2: ("another line of mine\nPage 12 of 30", 1, "x"), 3: ("ok", 1, "x"),
                     4: ("ok", 0, "x"), 5: (None, 0, "x"), 6: ("", 0, "x")}


def _dropped(spark, lines):
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return [r["doc_id"] for r in recurring_lines.drop_recurring_lines(docs).where("lines_dropped > 0").orderBy("doc_id").collect()]


def test_short_templates_have_variable_fields(spark):
    # Made-up log lines and sentences.
    users = [f"Logged in by user {name} from {city}" for name, city in (("alice", "Berlin"), ("bob", "Paris"), ("carol", "Rome"))]
    assert _dropped(spark, [*users, "We went home by the old road", "We went home by a new road"]) == [1, 2]


def test_rows_of_numbers_stay_unless_equal(spark):
    assert _dropped(spark, ["12 45 78", "3 9 2024", "Sum 4 5 6", "Sum 7 8 9", " ".join(map(str, range(20))), " ".join(map(str, range(1, 21))), "12 45 78"]) == [6]


@pytest.mark.parametrize("shard_docs", [keyword_search.SHARD_DOCS, 40])
def test_search_equals_brute_force(docs, texts, empty, shard_docs, monkeypatch):
    monkeypatch.setattr(keyword_search, "SHARD_DOCS", shard_docs)
    counts = [Counter(license_notices.split_words(t)) for t in texts]
    df, mean = Counter(w for c in counts for w in c), sum(sum(c.values()) for c in counts) / len(texts)
    idf = lambda w: math.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5))
    found = keyword_search.search(docs, docs.where("doc_id % 20 = 0"), k=5).toPandas()
    for query in range(0, len(texts), 20):
        scores = [sum(idf(w) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in counts[query]) for c in counts]
        expected = sorted((s for s in scores if s), reverse=True)[:5]
        assert np.allclose(found[found["query_id"] == query].sort_values("rank")["score"], expected)
    assert max(len(c) for c in counts[::20]) > 32
    assert keyword_search.search(empty, empty).count() == 0


def test_index_needs_little_memory_beside_its_lists():
    rng = np.random.default_rng(4)
    term, doc = rng.permuted(np.tile(np.arange(800), (4_096, 1)), axis=1)[:, :200].ravel(), np.repeat(np.arange(4_096), 200)
    weight = np.ones(len(term))
    tracemalloc.start()
    index = keyword_search.ShardIndex(term, doc, weight, 800, 4_096)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert index.lengths.sum() == len(term) and peak < 48 * len(term)


def test_search_counts_words_that_one_document_holds(spark):
    docs = spark.createDataFrame([(1, "amber lantern"), (2, "amber kettle"), (3, "quartz")], "doc_id long, text string")
    asked = spark.createDataFrame([(7, "lantern"), (8, "quartz amber"), (9, "unheard")], "doc_id long, text string")
    found = keyword_search.search(docs, asked).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["doc_id"]) for r in found] == [(7, 1), (8, 3), (8, 1), (8, 2)]


def test_disguised_words_are_restored():
    plain = " ".join(["idiot", "moron", "pathetic", "hello there"] * 9)
    points = toxicity._CLASS[np.array(list(map(ord, f" {plain} ")))].tolist()
    reader = toxicity.Restorer(Counter((a << 16) | (b << 8) | c for a, b, c in zip(points, points[1:], points[2:])))
    assert {"idiot", "moron", "pathetic"} <= reader.words("an 1d10t, m0rooon! p@th3tic") and "idiot" in reader.words("you i d i o t")


def test_held_out_labels_are_predicted(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for scores, label, least in ((jobs.toxicity_scores(spark, folder), "toxic", 0.95), (jobs.quality_scores(spark, folder), "quality", 0.95)):
        held = scores.where("held_out").join(labels, "doc_id")
        assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least


def test_secrets_are_covered_and_numbers_stay(spark, empty):
    # Made-up credentials and numbers.
    rows = [(i, f"some words password=a{i:03d}f9c77b21d4 and more of them 40418949746{i:05d} end") for i in range(40)] + [(99, None), (100, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    covered = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert covered[7] == "some words password=[secret] and more of them 4041894974600007 end" and covered[99] is None and covered[100] == ""
    assert secrets.find_secrets(empty).count() == 0


def test_repeated_and_unnumbered_rows_are_covered(spark):
    # Made-up credentials in rows that occur twice or have no id, beside columns with clashing names.
    secret = "password=a1f9c77b21d4e and then the rest of this text stays as it is"
    rows = [(1, secret), (1, secret), (None, secret), (None, None), (2, "nothing 12345678901 here"), (3, "password=b7d2e9a04c5f1 too")]
    docs = spark.createDataFrame([(*r, 1, "p", 5) for r in rows], "doc_id long, text string, _spans int, source string, key int")
    covered = secrets.redact_secrets(docs, path="source")
    assert covered.columns == docs.columns
    expected = "password=[secret] and then the rest of this text stays as it is"
    assert Counter((r["doc_id"], r["text"]) for r in covered.collect()) == Counter(
        [(1, expected), (1, expected), (None, expected), (None, None), (2, rows[4][1]), (3, "password=[secret] too")])


def test_recurring_lines_beside_clashing_columns(spark):
    line = "the same long passage stands in all of these documents"
    docs = spark.createDataFrame([(1, line, 7, 8), (2, line, 7, 8), (2, line, 7, 8), (None, line, 7, 8)], "doc_id long, text string, recurring int, lines_dropped int")
    found = recurring_lines.drop_recurring_lines(docs)
    assert Counter((r["doc_id"], r["text"], r["recurring"], r["lines_dropped"]) for r in found.collect()) == Counter(
        [(1, line, 7, 0), (2, "", 7, 1), (2, "", 7, 1), (None, line, 7, 0)])
    assert recurring_lines.drop_recurring_lines(docs.limit(0)).count() == 0


def test_named_secrets_and_url_passwords_are_candidates(spark):
    # Made-up credentials.
    lines = {"DB_PASSWORD=hunter2!": "hunter2!", "db_password: correct-horse": "correct-horse", 'client_secret = "Qwertyuiopas"': "Qwertyuiopas",
             "auth_token=abcdefghijklmnop": "abcdefghijklmnop", "SECRET_KEY_BASE=plainwords": "plainwords", "postgres://bob:hunter2!@db/x": "hunter2!"}
    docs = spark.createDataFrame([(i, f"set {line} here") for i, line in enumerate(lines)], "doc_id long, text string")
    found = {(r["doc_id"], r["value"]) for r in secrets.find_secrets(docs).where("is_secret").collect()}
    assert found == set(enumerate(lines.values()))


def test_classifiers_without_labels(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.toxicity_scores(docs, labels).where("predicted = 1").count() == 0
    assert quality.quality_scores(docs, labels).where("score != 0.5").count() == 0
    assert toxicity.toxicity_scores(empty, labels).count() == 0


def test_pipeline_stages_take_odd_tables(spark):
    folder = data_dir("sf0.001")
    row = (1, "some plain words that stand here alone", "en", "web", 38)
    schema = "doc_id long, text string, lang string, source string, n_chars int, recurring int, lines_dropped int, row int, score double"
    odd = spark.createDataFrame([(*r, 1, 2, 3, 0.5) for r in (row, row, (None, *row[1:]), (2, None, None, None, None), (3, "", "en", "web", 0))], schema)
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder)
            assert kept.columns == docs.columns and (kept.count() > 0) == (docs.count() > 0), name
            docs = kept
        assert (corpus_pipeline.pack(spark, docs, folder).count() > 0) == (docs.count() > 0)


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes and docs.count() >= kept.count() > docs.count() // 2, name
        docs = kept
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 100
