"""Personal data in small texts; all names, addresses and numbers are made up for these tests."""

import hashlib
import re

import numpy as np

from cabwork.llm import disclosure

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def real(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return True


def plain_spans(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or "")
            if real(kind, m[0])]


def test_base_spans_match_plain_search(spark, tmp_path):
    random = np.random.default_rng(7)
    parts = ["a.b@c.d", "@", ".", "x@y", "_z@q.r", "1.2.3.4", "255.0.00.7", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 010-9999", "+", "12", "0", " ", "  ", "-", "é", "🚕", "\n", "mail", "378282246310005"]
    texts = ["".join(random.choice(parts, 14)) for _ in range(400)] + [None, "", "9" * 30000, "a@" * 20000, "1." * 20000, "a@b.c " * 3000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in disclosure.personal_data_job(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        want = plain_spans(text)
        assert [s for s in got[k].spans.split(",") if s and not s.startswith("term")] == want, text
        assert got[k].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [got[k][f"n_{kind}"] for kind in PLAIN] == [sum(s.startswith(kind) for s in want) for kind in PLAIN]


def test_terms_that_give_an_entity_away(spark):
    people = [(f"Notes {k}: Quillfeather wrote from q.f@example.org about trip {town}", "x")
              for k, town in enumerate(["Arden", "Brook", "Colby", "Delft", "Epsom"])]
    others = [(f"Trip {k} about the city wrote nothing from notes", "x") for k in range(60)]
    docs = spark.createDataFrame(people + others + [(None, "x"), ("", None)], "text string, spans string")
    got = disclosure.sanitised(docs.withColumnRenamed("spans", "row"), ["row", "text"]).collect()
    assert len(got) == 67
    for r in got:
        if r.text and "@" in r.text:
            assert "term" in {s.kind for s in r.spans} and "Quillfeather" not in r.clean_text
            assert "<email>" in r.clean_text and "about trip" in r.clean_text
        else:
            assert r.spans == [] and r.clean_text == r.text


def test_no_documents(spark):
    assert disclosure.sanitised(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).collect() == []
