"""Phrases against a plain count, over small texts made up for these tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cabwork.llm import phrases


def plain_phrases(rows, least):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, known in counts.items():
        frequent = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        for phrase, a in frequent.items():
            score, k = min((2000000 * a // (known[phrase[:k]] + known[phrase[k:]]), k) for k in range(1, len(phrase)))
            inside = any(100 * n >= 80 * a and any(other[k:k + len(phrase)] == phrase for k in range(len(other) - len(phrase) + 1))
                         for other, n in frequent.items() if len(other) > len(phrase))
            if not inside:
                out.append((lang, " ".join(phrase), a, known[phrase[:k]], known[phrase[k:]], score))
    return sorted(out), {lang: sum(n for p, n in known.items() if len(p) == 1) for lang, known in counts.items()}


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    words = ["New", "York", "taxi", "zone", "é", "a", "b", "東京", "O'Hare", "x y"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " - "]
    texts = ["".join(w + m for w, m in zip(random.choice(words, 60, p=[.2, .2, .2] + [.4 / 7] * 7), random.choice(marks, 60)))
             for _ in range(60)]
    made = [(t, ["en", "fr", None][k % 3]) for k, t in enumerate(texts)]
    return made + [("the red cab", "en")] * 40 + [("", "en"), (None, "de"), (" .,\n", None), ("cab " * 500, "fr"), ("New", "en"), ("York", "en")]


@pytest.mark.parametrize("least", [3, 30])
def test_phrases_match_plain_count(spark, rows, least):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, words int").repartition(3)
    want, _ = plain_phrases(rows, least)
    assert len(want) > 10
    assert sorted(tuple(r) for r in phrases.collocations(docs, least).collect()) == want


def test_ranked_phrases(spark, rows, tmp_path):
    spark.createDataFrame(rows, "text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    want, sizes = plain_phrases(rows, 30)
    got = phrases.document_phrases_job(spark, str(tmp_path)).collect()
    for lang in ("en", "fr", "und"):
        ranked = sorted((r for r in want if r[0] == lang), key=lambda r: (-r[5], -r[2], r[1].encode()))
        assert [(r.lang, r.phrase, r.a, r.l, r.r, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.lang == lang] == ranked
    assert all(r.n == sizes[r.lang] for r in got)


def test_shared_fingerprints_are_told_apart(spark, rows, monkeypatch):
    # Ten-bit fingerprints: almost every one stands for several phrases.
    docs = spark.createDataFrame(rows, "text string, lang string")
    whole = phrases.mixed
    monkeypatch.setattr(phrases, "mixed", lambda x: whole(x) & np.uint64(0x3FF << 54))
    assert sorted(tuple(r) for r in phrases.collocations(docs, 3).collect()) == plain_phrases(rows, 3)[0]


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
