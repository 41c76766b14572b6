"""Corpus operators against plain versions, over small rows made up for these tests."""

import base64
import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cabwork.llm import hash_forest, mixing, ngram_join, packing, repeats, sharding, threshold_topk, toxicity, warc

WORDS = [f"w{k}" for k in range(400)]
DOCS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    random = np.random.default_rng(1)
    long = [" ".join(random.choice(WORDS, 120)) for _ in range(6)]
    rows = [(k, t, f"s{k % 3}") for k, t in enumerate(long)]
    rows += [(10, long[0], None), (11, long[0] + " more", "s1"), (12, None, "s1"), (13, "", None), (14, " \n\t", "s0"),
             (15, "two words", "s0"), (16, "Two  words", "s2"), (17, long[1][:300] + " other " + long[2][100:400], "s2"),
             (18, "é" * 80, "s1"), (19, "é" * 90, "s1")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_similar_documents(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, 3, Fraction(9, 10)).collect()}
    assert got[10][1] == got[11][1] == got[0][1] == 0 and got[16] == (1, 15)
    assert got[12] == (0, 12) and got[13] == (0, 13) and got[14] == (0, 14)
    assert all(got[k][1] == k for k in (1, 2, 3, 4, 5, 17, 18, 19))


def test_similar_sets_share_a_key():
    random = np.random.default_rng(3)
    for similarity in (Fraction(4, 5), Fraction(9, 10)):
        bands = ngram_join.SizeBands(similarity)
        for size in [*range(2, 60), 200, 700]:
            both = random.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
            # As many differences as the similarity allows, dealt to both sides.
            spare = int(size / similarity) - size
            extra = random.integers(0, 1 << 63, spare, np.uint64) * np.uint64(2)
            cut = random.integers(0, spare + 1)
            sets = [np.sort(np.concatenate((both, x))) for x in (extra[:cut], extra[cut:])]
            if not spare:
                continue
            starts = np.array([0, len(sets[0]), len(sets[0]) + len(sets[1])])
            band = bands.of(np.diff(starts))
            found = [ngram_join.band_keys(np.concatenate(sets), starts, bands, step) for step in (0, 1)]
            keys = [set(found[band.max() - band[k]][0][found[band.max() - band[k]][1] == k].tolist()) for k in (0, 1)]
            assert keys[0] & keys[1]


def test_texts_that_share_a_few_lines_are_no_candidates(spark, monkeypatch):
    random = np.random.default_rng(4)
    lines = [" ".join(f"line{k}word{j}" for j in range(14)) for k in range(12)]
    rows = [(k, " ".join([*(f"own{x}" for x in random.integers(0, 1 << 40, 130)), *random.choice(lines, 3, False)]))
            for k in range(600)]
    rows.append((600, rows[0][1] + " more"))
    seen = []
    links = ngram_join.candidate_links
    monkeypatch.setattr(ngram_join, "candidate_links", lambda docs, classes, *rest: (
        seen.append(classes.groupBy("band", "class").count().agg(F.max("count")).first()[0]), links(docs, classes, *rest))[1])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, 5, Fraction(4, 5)).collect()}
    assert got == {k: k for k in range(600)} | {600: 0}
    assert seen[0] < 60


def test_repeated_rows_are_no_links(spark):
    text = " ".join(f"word{k}" for k in range(100))
    rows = spark.createDataFrame([(0, text), (0, text), (1, text + " more")], "doc_id long, text string")
    got = ngram_join.similar_documents(rows, 3, Fraction(9, 10)).collect()
    assert sorted((r.doc_id, r.component_id, r.n_links) for r in got) == [(0, 0, 1), (0, 0, 1), (1, 0, 1)]


def test_repeats_match_brute_force(docs):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    first = {}
    for doc_id in sorted(texts):
        for k in range(len(texts[doc_id]) - 49):
            first.setdefault(texts[doc_id][k:k + 50], doc_id)
    for row in repeats.without_repeats(docs, 50).collect():
        text = texts[row.doc_id]
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k:k + 50]] < row.doc_id:
                gone[k:k + 50] = b"1" * 50
        assert bytes(row.kept) == bytes(c for c, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed) == (len(text), sum(map(bool, gone)))


def test_rows_without_id_keep_their_text(spark):
    rows = [(1, "a" * 60), (None, "a" * 60), (None, "é"), (None, None)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 50).where("doc_id is null").collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == [
        (0, 0, 0, b""), (2, 0, 0, "é".encode()), (60, 0, 0, b"a" * 60)]


def test_different_runs_have_different_contents():
    letters = np.random.default_rng(5).integers(97, 123, (200_000, 50), np.uint8)
    runs = repeats.Windows(pa.array([bytes(x).decode() for x in letters]), 50)
    assert len(np.unique(runs.content)) == len(runs.content) == 200_000


def test_mix_meets_its_targets(docs):
    placed, taken = mixing.mix(docs.select("doc_id", "source", mixing.word_count("text").alias("size")))
    sums = dict(taken.groupBy("source_no").agg(F.sum(F.col("last") - F.col("first"))).collect())
    for row in placed.select("source_no", "target").distinct().collect():
        assert abs(sums.get(row.source_no, 0) - row.target) <= 0.5


def test_shards_keep_groups_and_have_no_gaps(docs):
    rows = docs.select("doc_id", F.lit(10).cast("long").alias("size"), F.coalesce(F.md5("text"), F.lit("")).alias("group"))
    got = sharding.assign_shards(rows, 4).toPandas()
    assert len(got) == docs.count() and (got.groupby("group").shard.nunique() == 1).all()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard").slot)
    assert sharding.assign_shards(rows.limit(0), 4).count() == 0


def test_packing_keeps_copies_apart():
    sizes, sources, clusters = [6, 6, 6, 4, 4, 3, 1], [0, 0, 1, 1, 0, 0, 0], [0, 0, 0, 1, 1, -1, -1]
    bins, offsets = packing.pack_pieces(sizes, sources, clusters, 10, 2)
    for b in set(bins):
        own = [k for k in range(7) if bins[k] == b]
        assert sum(sizes[k] for k in own) <= 10
        assert len({clusters[k] for k in own if clusters[k] >= 0}) == sum(clusters[k] >= 0 for k in own)
        assert sorted(offsets[k] for k in own)[0] == 0


def test_turns_of_a_document_lie_in_different_sequences(spark):
    turns = spark.createDataFrame([(1, "one two three", "a"), (1, "one two", "a"), (2, "four", "a")], DOCS)
    got = corpus_pipeline.pack_sequences(spark, turns, "").where("doc_id = 1").collect()
    assert len({r.bin_id for r in got}) == len(got) == 2


def test_vector_search(spark):
    random = np.random.default_rng(2)
    rows = [(k, [float(x) for x in random.standard_normal(8)]) for k in range(300)]
    rows += [(k, rows[20][1]) for k in range(300, 340)]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 8), (403, [0.0] * 8), (404, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    matrix, ids = np.array([v for _, v in rows] + [[0.0] * 8]), np.array([k for k, _ in rows] + [403])
    whole = np.floor(matrix * 1024).astype(int)
    exact = threshold_topk.highest_products(vectors, F.col("vec_id") % 20 == 0, 5).toPandas()
    near = hash_forest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 5).toPandas()
    found = []
    for query in [k for k in ids if k % 20 == 0]:
        scores = whole @ whole[ids == query][0]
        best = [int(k) for k in ids[np.lexsort((ids, -scores))] if k != query][:5]
        assert exact[exact.query_id == query].sort_values("rank").vec_id.tolist() == best
        scores = (matrix @ matrix[ids == query][0]).round(9)
        best = {int(k) for k in [k for k in ids[np.lexsort((ids, -scores))] if k not in (query, 403)][:5]}
        found.append(len(set(near[near.query_id == query].vec_id) & best) / 5)
    assert np.mean(found) >= 0.9


def test_forest_returns_only_the_best_it_meets():
    random = np.random.default_rng(6)
    columns = random.standard_normal((16, 3000))
    find, hits = hash_forest.hash_forest(columns), []
    for query in random.standard_normal((20, 16)):
        found = find(query, 10)
        assert 10 <= len(found) < 20
        hits.append(len(set(found) & set(np.argsort(-(query @ columns))[:10])) / 10)
    assert np.mean(hits) >= 0.9


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://b.org/x", "a\r\n\r\nb é"), (2, "http://a.org/ y", "a\r\n\r\nb é"), (3, None, None), (4, "http://a.org", "")]
    pages = spark.createDataFrame(rows, "capture_id long, url string, payload string").withColumn(
        "captured_at", F.timestamp_seconds("capture_id"))
    warc.write_archives(pages, str(tmp_path / "w"))
    got = {int(r.capture_id): r for r in warc.capture_index(warc.read_archives(spark, str(tmp_path / "w"))).collect()}
    for key, _, payload in rows:
        data = (payload or "").encode()
        assert got[key].payload_bytes == len(data)
        assert got[key].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {k: r.refers_to for k, r in got.items()} == {1: None, 2: "1", 3: None, 4: "3"}


def test_loser_tree_merges_runs():
    runs = [[1, 4, 4, 9], [], [0, 4], [2]]
    assert list(warc.LoserTree(runs)) == sorted(sum(runs, [])) and not list(warc.LoserTree([]))


@pytest.mark.parametrize("share", [0.05, 0.3, 0.5, 0.8])
def test_toxic_expressions_speak_at_any_share(share):
    common = 1e6 * np.array([1 - share, share])
    counts = np.array([[common[0], 0, 0, 0, 0], [common[1], 1, 4, 16, 64]])
    ratios = toxicity.log_ratio(*counts, counts.sum(1))
    assert abs(ratios[0]) < 1e-3 and (np.diff(ratios[1:]) > 0).all() and ratios[1] > 0 and ratios[4] > 2


def test_balanced_labels_part_the_classes(spark):
    # Texts made up for this test; "zorkig" stands for an insult.
    random = np.random.default_rng(3)
    rows = [(k, " ".join([*random.choice(WORDS, 30), *["zorkig"] * (k % 2)]), k % 2, k % 5 == 4) for k in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int, check boolean")
    got = toxicity.toxicity_scores(texts, texts, ["doc_id"]).collect()
    assert len(got) == 200 and all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in got)


def test_every_expression_has_its_own_count(spark):
    # 2500 texts of 1000 random letters have more distinct expressions than 2**21.
    letters = np.random.default_rng(4).integers(97, 123, (2500, 1000), np.uint8)
    texts = [bytes(x).decode() for x in letters]
    rows = spark.createDataFrame([(t, k % 2) for k, t in enumerate(texts)], "text string, toxic int")
    distinct = {t[k:k + 5] for t in (f"  {t}  " for t in texts) for k in range(len(t) - 4)}
    known, ratio = toxicity.expression_ratios(rows)
    assert len(distinct) > 1 << 21 and len(known) == len(ratio) == len(distinct) + 1
