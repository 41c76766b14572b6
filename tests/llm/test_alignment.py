"""Token alignment against a plain version, over small texts made up for these tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from cabwork.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_vocabularies = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
TEXTS = ["Taxi trips in New York", "Taxi trips", None, "", " ", "  two  spaces\n\nlines", "<|endoftext|> <s> </s>", "naïve café 東京 🚕",
         "é   x", "12345 + 678", "Taxi trips in New York", "a " * 50, "\x00\x01", "ﬁne ½"]


def test_common_ends_for_any_cut():
    random = np.random.default_rng(3)
    for work in (1, 2, 3, 7, 1000):
        for n, m in ((0, 0), (0, 5), (30, 1), (40, 60)):
            a, b = (np.sort(random.choice(100, k, replace=False)) for k in (n, m))
            x, y = alignment.common_ends(a, b, work)
            assert a[x].tolist() == b[y].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


@needs_vocabularies
def test_parts_have_the_tokens_of_the_whole():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    text = "It's 5 o'clock, the  cab left at noon 12 345 'tis late.\n New trips é à b " * 20
    cut = alignment.parts(text, 50)
    assert len(cut) > 10 and " ".join(cut) == text
    assert [k for p in cut for k in first.encode(" " + p).ids] == first.encode(" " + text).ids
    assert [k for p in cut for k in second.encode(p)] == second.encode(text)


@needs_vocabularies
def test_words_have_the_tokens_of_the_whole():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    random = np.random.default_rng(5)
    signs = [*"     ab1Z'.,{}é東\n\r\t\x0b\x1c\x85\xa0\u3000\u0301\u200b", "  ", "'s", "</s>", "<|endoftext|>"]
    for text in ("".join(random.choice(signs, n)) for n in random.integers(1, 15, 2000)):
        cut = alignment.parts(text)
        assert " ".join(cut) == text
        assert [k for p in cut for k in first.encode(" " + p).ids] == first.encode(" " + text).ids, text
        assert [k for p in cut for k in second.encode(p)] == second.encode(text), text


def test_links_are_counted_without_python_workers(spark):
    rows = [(1, None, [15, 15, 25]), (2, 7, [15, 3]), (3, 7, []), (4, 7, [15, 3])]
    counted = alignment.with_link_counts(spark.createDataFrame(rows, "row long, doc_id long, links array<long>"), 10, "row")
    assert "InArrow" not in counted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counted.collect()), key=str) == [(7, 0, 0), (7, 2, 6), (7, 2, 6), (None, 2, 9)]


@needs_vocabularies
def test_remembered_words_change_nothing(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS * 2)], "doc_id long, text string").coalesce(1)
    files = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    # One text at a time, so that words recur after they were learnt.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        kept, afresh = (alignment.aligned_tokens(docs, *files, ["doc_id"], known_chars=n).orderBy("doc_id").collect()
                        for n in (alignment.KNOWN_CHARS, 0))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert kept == afresh
    expected = plain_alignment(TEXTS * 2)
    assert [(r.n_a, r.n_b, len(r.links)) for r in kept] == [r[:3] for r in expected]
    assert [hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in kept] == [r[-1] for r in expected]


def plain_alignment(texts):
    """The same result from loops over tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    bytes_a, bytes_b = alignment.byte_level_tokens(first), alignment.piece_tokens(second)
    rows = []
    for text in texts:
        a, b = (first.encode(" " + text).ids, second.encode(text)) if text else ([], [])
        if text and not b"".join(bytes_a[k] for k in a) == (" " + text).encode() == b"".join(bytes_b[k] for k in b):
            a, b = [], []
        groups, links, i, j, left, right, at_a, at_b = [], [], 0, 0, [], [], 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                left.append(a[i])
                at_a, i = at_a + len(bytes_a[a[i]]), i + 1
            else:
                right.append(b[j])
                at_b, j = at_b + len(bytes_b[b[j]]), j + 1
            if at_a == at_b:
                links.append((left[-1], right[-1]))
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                left, right = [], []
        rows.append((len(a), len(b), links, ";".join(groups)))
    counts = Counter(link for row in rows for link in row[2])
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [(n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for n_a, n_b, links, groups in rows]


@needs_vocabularies
def test_alignment_matches_plain_version(spark, tmp_path):
    schema = "doc_id long, text string, links string, n_a string"
    spark.createDataFrame([(k, t, "x", None) for k, t in enumerate(TEXTS)], schema).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet"))
    got = alignment.aligned_documents_job(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain_alignment(TEXTS)
    assert sum(r.n_a > 0 for r in got) >= 8


@needs_vocabularies
def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment.aligned_documents_job(spark, str(tmp_path)).collect() == []
