"""Toxicity scores from the expressions that toxic and ordinary texts use at different rates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork.llm.grams import gram_hashes, sums_per_text
from cabwork.llm.storage import stored
from cabwork.llm.text_arrays import mixed, pieces
from cabwork.tables import read_table

GRAM = 5
#: Log of the odds, before any count, that an expression is as common in toxic as in ordinary texts.
DOUBT = 8
#: Labels that a model learns from at most.
MAX_LABELS = 100_000


def expression_counts(labelled: DataFrame) -> DataFrame:
    """How many ordinary and toxic texts have each expression: ``gram, ordinary, toxic``.

    ``labelled`` has ``text`` and ``toxic``, 0 or 1. ``gram`` is a 64-bit hash.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                grams, starts = gram_hashes(piece.column("text"), GRAM)
                text = np.repeat(np.arange(len(piece)), np.diff(starts))
                _, once = np.unique(grams ^ mixed(text.astype(np.uint64) + np.uint64(1)), return_index=True)
                found, at = np.unique(grams[once], return_inverse=True)
                toxic = np.bincount(at, piece.column("toxic").to_numpy()[text[once]], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.bincount(at, minlength=len(found)) - toxic), pa.array(toxic)],
                    ["gram", "ordinary", "toxic"])

    return (labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count, "gram long, ordinary long, toxic long")
            .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))


def log_ratio(ordinary: np.ndarray, toxic: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Expected log of toxic over ordinary probability of each expression.

    ``totals`` are the sums of ordinary and of toxic counts over all expressions.

    An expression either tells the classes apart or is as common in both. What its
    counts gain in likelihood by a rate for each class, against ``DOUBT``, says how
    far to believe the first. So few counts speak softly, more speak louder, and
    this holds for any share of toxic texts. Where a class is missing, nothing speaks.
    """
    if not totals.all():
        return np.zeros(len(toxic), np.float32)
    shares = totals / totals.sum()
    usual = [(ordinary + toxic) * share for share in shares]
    gain = sum(n * np.log(np.maximum(n, 1) / np.maximum(u, 1e-9)) for n, u in zip((ordinary, toxic), usual, strict=True))
    ratio = np.log((toxic / shares[1] + 0.5) / (ordinary / shares[0] + 0.5))
    return (ratio / (1 + np.exp(np.minimum(DOUBT - gain, 50)))).astype(np.float32)


def logistic_line(x: np.ndarray, positive: np.ndarray, total: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn ``x`` into the chance of a positive, from binned counts.

    A weak pull towards 0 keeps them finite where the classes part cleanly or
    one is missing.
    """
    x = np.append(x, 0.0)
    positive, total = np.append(positive, 0.5), np.append(total, 1.0)
    design = np.stack([x, np.ones_like(x)], 1)
    line = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        slope = design.T @ (positive - total * chance) - 1e-2 * line
        curve = (design * (total * chance * (1 - chance))[:, None]).T @ design + 1e-2 * np.eye(2)
        line = line + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(line[0]), float(line[1])


def expression_ratios(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all expressions of the labelled texts in rising order, and their log ratios.

    Both end with an entry that stands for no expression.
    """
    counts = stored(expression_counts(labelled), "expression-counts")
    totals = np.array([x or 0 for x in counts.agg(F.sum("ordinary"), F.sum("toxic")).first()], float)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratio = log_ratio(batch.column("ordinary").to_numpy(), batch.column("toxic").to_numpy(), totals)
            yield pa.RecordBatch.from_arrays([batch.column("gram"), pa.array(ratio)], ["gram", "ratio"])

    # 12 bytes for each distinct expression.
    table = counts.mapInArrow(weigh, "gram long, ratio float").toArrow()
    grams = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return (np.append(grams[order], np.uint64(2**64 - 1)), np.append(table["ratio"].to_numpy()[order], np.float32(0)))


def evidence(docs: DataFrame, ratios, keep: list[str]) -> DataFrame:
    """Add ``evidence``: the text's log-likelihood ratio for every hundred expressions.

    ``ratios`` is a broadcast of ``expression_ratios``; other expressions say nothing.
    A text without characters has evidence 0.
    """
    schema = docs.select(*keep).withColumn("evidence", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ratio = ratios.value
        for batch in batches:
            for piece in pieces(batch):
                grams, starts = gram_hashes(piece.column("text"), GRAM)
                at = np.searchsorted(known, grams)
                sums = sums_per_text(np.where(known[at] == grams, ratio[at], 0).astype(np.float64), starts)
                value = 100 * sums / np.maximum(np.diff(starts), 1)
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), pa.array(value)],
                                                 [*keep, "evidence"])

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(score, schema)


def toxicity_scores(docs: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """Score every row of ``docs`` from 0 to 1; 0.5 and more is likelier toxic.

    ``labelled`` has ``text``, ``toxic`` (0, 1 or null) and ``check``: rows
    where that is true don't count expressions but fix how evidence becomes a
    chance. All labelled rows take part. The model has one number for each
    distinct expression of the labelled texts, so it grows with them. Null and empty texts get
    the score of a text that says nothing. Without usable labels every score
    is below 0.5.
    """
    sc = docs.sparkSession.sparkContext
    known = labelled.where(F.col("toxic").isin(0, 1)).select(
        "text", F.col("toxic").cast("int").alias("toxic"), "check")
    ratios = sc.broadcast(expression_ratios(known.where("not check")))
    bins = (evidence(known.where("check"), ratios, ["toxic"])
            .groupBy(F.round(F.greatest(F.least("evidence", F.lit(100)), F.lit(-100)), 1).alias("x"))
            .agg(F.count("*").alias("total"), F.sum("toxic").alias("positive")).toPandas())
    slope, intercept = logistic_line(*(bins[c].to_numpy(float) for c in ("x", "positive", "total")))
    if not bins["total"].sum():
        slope, intercept = 1.0, -1.0
    return evidence(docs, ratios, keep).withColumn(
        "score", 1 / (1 + F.exp(-(F.col("evidence") * slope + intercept))))


def fold(doc_id: str, n: int):
    """A fixed share of the documents, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % n


def labelled_documents(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """Documents to learn from, with their label; one in five is left out for testing.

    At most ``max_labels`` labels take part, chosen by a hash of the id, so that they always fit a broadcast
    and no text is shuffled to meet its label.
    """
    docs = docs.select("doc_id", "text", fold("doc_id", 5).alias("part")).where("part != 0")
    chosen = (labels.select("doc_id", "toxic").where((fold("doc_id", 5) != 0) & F.col("toxic").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labels))
    return docs.join(F.broadcast(chosen), "doc_id").withColumn("check", F.col("part") == 4)


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labelled = labelled_documents(docs, read_table(spark, tables_dir, "labels"))
    return toxicity_scores(docs, labelled, ["doc_id"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
